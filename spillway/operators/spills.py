"""Which monitors are spilling, and where they sit on the drainage grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCOPE_CURRENT = "excl_48hrs"
SCOPE_RECENT = "incl_48hrs"
SCOPES = [SCOPE_CURRENT, SCOPE_RECENT]
RECENT_HOURS = 48

# Side of the square cells used to pair monitors with candidate tiles, in
# metres (the National Grid's 10 km squares). A tile is listed under every
# square it overlaps; since tiles of one company never overlap, a square
# holds a bounded number of tiles and the pairing is an equi-join.
PAIRING_SQUARE_M = 10_000.0


def is_current(state_col: str = "state") -> F.Column:
    return F.col(state_col) == "discharging"


def is_recent(hours: int = RECENT_HOURS) -> F.Column:
    """Discharging now, or the latest discharge stopped within ``hours`` before the snapshot."""
    lo = F.col("snapshot_ts") - F.expr(f"INTERVAL {int(hours)} HOURS")
    stopped = (F.col("last_stop_ts") >= lo) & (F.col("last_stop_ts") <= F.col("snapshot_ts"))
    return is_current() | F.coalesce(stopped, F.lit(False))


def current_spills(latest: DataFrame) -> DataFrame:
    return latest.filter(is_current()).select(
        "company", "monitor_id", "site_name", "x", "y", "snapshot_ts"
    )


def recent_spills(latest: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    return latest.filter(is_recent(hours)).select(
        "company", "monitor_id", "site_name", "x", "y", "last_stop_ts",
        is_current().alias("current"),
    )


def spill_scopes(rows: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """One row per (scope, monitor row) for rows spilling in that scope.

    A monitor in the current scope is in the recent scope too, so each
    spilling row gives one or two rows; the scope is a column, not a
    separate pass over the data.
    """
    scopes = F.when(is_current(), F.array(F.lit(SCOPE_CURRENT), F.lit(SCOPE_RECENT))).when(
        is_recent(hours), F.array(F.lit(SCOPE_RECENT))
    )
    return rows.filter(is_recent(hours)).select(F.explode(scopes).alias("scope"), "*")


def _tile_squares(tiles: DataFrame, square: float) -> DataFrame:
    w = F.col("n_cols") * F.col("cell_size_m")
    h = F.col("n_rows") * F.col("cell_size_m")
    sx = F.sequence(
        F.floor(F.col("origin_x") / square), F.floor((F.col("origin_x") + w) / square)
    )
    sy = F.sequence(
        F.floor((F.col("origin_y") - h) / square), F.floor(F.col("origin_y") / square)
    )
    return tiles.select(
        "tile_id", "company", "origin_x", "origin_y", "cell_size_m", "n_rows", "n_cols",
        F.explode(sx).alias("sq_x"),
        sy.alias("_sy"),
    ).select("*", F.explode("_sy").alias("sq_y")).drop("_sy")


def place_rows(rows: DataFrame, tiles: DataFrame, square: float = PAIRING_SQUARE_M) -> DataFrame:
    """Add tile_id, row, col to rows with company, x, y (inner: unplaced rows vanish).

    The cell is the tile cell containing the point with half-open bounds:
    col = floor((x - origin_x) / size), row = floor((origin_y - y) / size).
    """
    t = _tile_squares(tiles, square)
    m = rows.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).withColumn(
        "sq_x", F.floor(F.col("x") / square)
    ).withColumn("sq_y", F.floor(F.col("y") / square))
    j = m.join(t, ["company", "sq_x", "sq_y"])
    col = F.floor((F.col("x") - F.col("origin_x")) / F.col("cell_size_m"))
    row = F.floor((F.col("origin_y") - F.col("y")) / F.col("cell_size_m"))
    j = j.withColumn("col", col).withColumn("row", row)
    inside = (F.col("row") >= 0) & (F.col("row") < F.col("n_rows")) & (F.col("col") >= 0) & (
        F.col("col") < F.col("n_cols")
    )
    keep = [c for c in rows.columns]
    return j.filter(inside).select(
        *keep, "tile_id", F.col("row").cast("int").alias("row"), F.col("col").cast("int").alias("col")
    )


def snap_to_cells(latest: DataFrame, tiles: DataFrame) -> DataFrame:
    return place_rows(latest.select("company", "monitor_id", "x", "y"), tiles).select(
        "company", "monitor_id", "tile_id", "row", "col"
    )


def snap_rejects(latest: DataFrame, tiles: DataFrame) -> DataFrame:
    placed = snap_to_cells(latest, tiles).select("company", "monitor_id")
    return latest.join(placed, ["company", "monitor_id"], "left_anti").select(
        "company", "monitor_id", "x", "y",
        F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("no_position"))
        .otherwise(F.lit("off_grid"))
        .alias("reason"),
    )
