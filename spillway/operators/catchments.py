"""Catchment and network-wide measures built on the doubling tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.functions.timecols import utc_day_number
from spillway.operators.affected import river_segments
from spillway.operators.impact import IMPACT_KEY, upstream_count
from spillway.operators.network import CELL_KEY, DrainageNetwork, jump_to_roots
from spillway.operators.ordered import with_next
from spillway.operators.spills import SCOPE_CURRENT, SCOPE_RECENT, SCOPES, is_current, is_recent, place_rows
from spillway.session import as_utc, materialize
from spillway.sources.grid import flow_exit_flags
from spillway.sources.status import latest_status


def path_to_outlet(cells: DataFrame, max_rounds: int) -> DataFrame:
    """Per cell: outlet, hops and river length in km to it (null when cyclic)."""
    diag = (F.col("recv_row") != F.col("row")) & (F.col("recv_col") != F.col("col"))
    size = F.sqrt(F.col("area_km2") * F.lit(1.0e6))
    step = F.when(diag, size * F.sqrt(F.lit(2.0))).otherwise(size) / 1000.0
    return jump_to_roots(
        cells.withColumn("step_km", step), ["tile_id"], ["row", "col"], ["recv_row", "recv_col"],
        max_rounds, "step_km",
    )


def catchment_spill_summary(
    latest: DataFrame, tiles: DataFrame, cells: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Per outlet: cells, area, placed monitors and how many spill now or recently."""
    o = outlets.filter(~F.col("cyclic")).select(*CELL_KEY, "root_row", "root_col")
    sizes = cells.select("company", *CELL_KEY, "area_km2").join(o, CELL_KEY).groupBy(
        "company", "tile_id", "root_row", "root_col"
    ).agg(F.count(F.lit(1)).alias("n_cells"), F.sum("area_km2").alias("area_km2"))
    placed = place_rows(
        latest.select(
            "company", "monitor_id", "x", "y",
            is_current().alias("_cur"), is_recent().alias("_rec"),
        ),
        tiles,
    )
    mons = placed.join(o, CELL_KEY).groupBy("tile_id", "root_row", "root_col").agg(
        F.count(F.lit(1)).alias("n_monitors"),
        F.count(F.when(F.col("_cur"), True)).alias("n_current"),
        F.count(F.when(F.col("_rec"), True)).alias("n_recent"),
    )
    out = sizes.join(mons, ["tile_id", "root_row", "root_col"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "company", "tile_id",
        F.col("root_row").alias("outlet_row"), F.col("root_col").alias("outlet_col"),
        "n_cells", "area_km2",
        F.coalesce("n_monitors", zero).alias("n_monitors"),
        F.coalesce("n_current", zero).alias("n_current"),
        F.coalesce("n_recent", zero).alias("n_recent"),
    )


def daily_exposure(latest: DataFrame, tiles: DataFrame, outlets: DataFrame, daily: DataFrame) -> DataFrame:
    """Per outlet and UTC day with discharge: monitors discharging in the catchment and their summed minutes.

    ``daily`` has one row per monitor and day; monitors in no cell are left out.
    """
    placed = place_rows(latest.select("company", "monitor_id", "x", "y"), tiles)
    ends = outlets.filter(~F.col("cyclic")).select(
        *CELL_KEY, F.col("root_row").alias("outlet_row"), F.col("root_col").alias("outlet_col")
    )
    at = placed.join(ends, CELL_KEY).select("company", "monitor_id", "tile_id", "outlet_row", "outlet_col")
    return (
        daily.where("minutes > 0").join(at, ["company", "monitor_id"])
        .groupBy("company", "tile_id", "outlet_row", "outlet_col", "day")
        .agg(F.count(F.lit(1)).alias("n_monitors"), F.sum("minutes").alias("exposure_min"))
    )


def downstream_length_km(latest: DataFrame, tiles: DataFrame, paths: DataFrame) -> DataFrame:
    """Per recently spilling placed monitor: cells on its path to the outlet and length in km."""
    placed = place_rows(latest.filter(is_recent()).select("company", "monitor_id", "x", "y"), tiles)
    p = paths.filter(~F.col("cyclic")).select(*CELL_KEY, "hops", "length")
    return placed.join(p, CELL_KEY).select(
        "company", "monitor_id",
        (F.col("hops") + 1).cast("long").alias("n_cells"),
        F.col("length").alias("length_km"),
    )


def network_integrity_check(tiles: DataFrame, flow: DataFrame, paths: DataFrame) -> DataFrame:
    flags = flow_exit_flags(tiles, flow).groupBy("tile_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(F.col("null_dir"), True)).alias("n_null_dir"),
        F.count(F.when(F.col("exits"), True)).alias("n_exit"),
        F.count(F.when(F.col("unknown_dir"), True)).alias("n_unknown_dir"),
    )
    cyc = paths.groupBy("tile_id").agg(
        F.count(F.when(F.col("cyclic"), True)).alias("n_cyclic"),
        F.max(F.when(~F.col("cyclic"), F.col("hops"))).alias("longest_hops"),
    )
    t = tiles.select("tile_id", "company", (F.col("n_rows").cast("long") * F.col("n_cols")).alias("n_expected"))
    out = t.join(flags, "tile_id", "left").join(cyc, "tile_id", "left")
    zero = F.lit(0).cast("long")
    n_cells = F.coalesce("n_cells", zero)
    n_cyc = F.coalesce("n_cyclic", zero)
    return out.select(
        "tile_id", "company", n_cells.alias("n_cells"), "n_expected",
        F.coalesce("n_null_dir", zero).alias("n_null_dir"),
        F.coalesce("n_exit", zero).alias("n_exit"),
        F.coalesce("n_unknown_dir", zero).alias("n_unknown_dir"),
        n_cyc.alias("n_cyclic"),
        F.col("longest_hops").cast("int").alias("longest_hops"),
        ((n_cells == F.col("n_expected")) & (n_cyc == 0)).alias("ok"),
    )


def monitor_weights_downstream(
    placed: DataFrame, weights: list[str], network: DrainageNetwork
) -> DataFrame:
    """Sum monitor weights over every cell downstream of the monitors (flow accumulation).

    Weights are summed per cell first, then moved 2**k hops per round, so
    the work is one row per affected cell, never one per monitor and cell.
    """
    per_cell = placed.groupBy(*CELL_KEY).agg(*[F.sum(w).alias(w) for w in weights])
    return network.accumulate(per_cell, weights)


def monitor_density(latest: DataFrame, tiles: DataFrame, network: DrainageNetwork) -> DataFrame:
    placed = place_rows(latest.select("company", "monitor_id", "x", "y"), tiles).withColumn(
        "n_monitors", F.lit(1).cast("long")
    )
    acc = monitor_weights_downstream(placed, ["n_monitors"], network)
    area = network.upstream_area().select("company", *CELL_KEY, "upstream_km2")
    return acc.join(area, CELL_KEY, "left").select(
        "company", *CELL_KEY, "n_monitors",
        F.try_divide(F.col("n_monitors").cast("double"), F.col("upstream_km2")).alias("per_km2"),
    )


def cell_exposure_minutes(
    latest: DataFrame, tiles: DataFrame, totals: DataFrame, network: DrainageNetwork
) -> DataFrame:
    """Per cell: monitors upstream with discharge history and their summed minutes."""
    placed = place_rows(latest.select("company", "monitor_id", "x", "y"), tiles)
    w = placed.join(totals.select("company", "monitor_id", "total_min"), ["company", "monitor_id"]).filter(
        F.col("total_min") > 0
    ).select(*CELL_KEY, F.lit(1).cast("long").alias("n_monitors"), F.col("total_min").alias("exposure_min"))
    acc = monitor_weights_downstream(w, ["n_monitors", "exposure_min"], network)
    comp = network.cells.select("company", *CELL_KEY)
    return acc.join(comp, CELL_KEY, "left").select("company", *CELL_KEY, "n_monitors", "exposure_min")


def impact_change(
    clean: DataFrame, tiles: DataFrame, network: DrainageNetwork, as_of=None, minutes: int = 15
) -> DataFrame:
    after_t = as_utc(as_of)
    before_t = after_t - timedelta(minutes=minutes)
    after = upstream_count(latest_status(clean, after_t), tiles, network)
    before = upstream_count(latest_status(clean, before_t), tiles, network)
    j = before.withColumnRenamed("n_upstream", "n_before").join(
        after.withColumnRenamed("n_upstream", "n_after"), IMPACT_KEY, "full"
    )
    nb = F.coalesce("n_before", F.lit(0)).cast("long")
    na = F.coalesce("n_after", F.lit(0)).cast("long")
    return j.select(*IMPACT_KEY, nb.alias("n_before"), na.alias("n_after")).filter(
        F.col("n_before") != F.col("n_after")
    ).withColumn(
        "change",
        F.when(F.col("n_before") == 0, F.lit("appeared"))
        .when(F.col("n_after") == 0, F.lit("cleared"))
        .otherwise(F.lit("changed")),
    )


def impact_timeline(
    clean: DataFrame,
    tiles: DataFrame,
    companies: DataFrame,
    network: DrainageNetwork,
    max_rounds: int,
    as_of=None,
    steps: int = 192,
    step_minutes: int = 15,
) -> DataFrame:
    """Spilling monitors and impacted cells per scope at every poll time of the last two days.

    Each clean status row is the latest of its monitor from its own poll
    until the monitor's next poll, so it is expanded only to the poll times
    t = as_of - k * step inside that interval: an as-of join by generated
    ranges, without pairing every row with every time.

    Spills are counted per river segment, whose cells all have the same monitors
    upstream. What moves downstream is one list of counts per monitored cell.
    """
    end = as_utc(as_of)
    step_us = step_minutes * 60 * 1_000_000
    end_us = int(end.timestamp() * 1_000_000)
    first_us = end_us - (steps - 1) * step_us
    rows = clean.filter(F.col("snapshot_ts") <= F.lit(end).cast("timestamp")).withColumn(
        "_day", utc_day_number(F.col("snapshot_ts"))
    )
    rows = with_next(rows, ["company", "monitor_id"], "_day", ["snapshot_ts"], ["snapshot_ts"])
    s_us = F.unix_micros(F.col("snapshot_ts"))
    n_us = F.unix_micros(F.col("next_snapshot_ts"))
    k_max = F.least(F.floor((F.lit(end_us) - s_us) / step_us), F.lit(steps - 1))
    k_min = F.when(n_us.isNull(), F.lit(0)).otherwise(F.floor((F.lit(end_us) - n_us) / step_us) + 1)
    k_lo = F.greatest(k_min, F.lit(0))
    live = rows.filter((n_us.isNull() | (n_us > F.lit(first_us))) & (k_lo <= k_max))
    scopes = F.when(is_current(), F.array(F.lit(SCOPE_CURRENT), F.lit(SCOPE_RECENT))).when(
        is_recent(), F.array(F.lit(SCOPE_RECENT))
    )
    spilling = materialize(
        live.filter(is_recent()).select("company", "x", "y", scopes.alias("_scopes"), F.sequence(k_lo, k_max).alias("_ks"))
    )

    def each_poll(spills: DataFrame, *keep: str) -> DataFrame:
        return spills.select(*keep, "_ks", F.explode("_scopes").alias("scope")).select(*keep, "scope", F.explode("_ks").alias("_k"))

    n_spill = each_poll(spilling, "company").groupBy("_k", "company", "scope").agg(F.count(F.lit(1)).alias("n_spilling"))
    placed = each_poll(place_rows(spilling, tiles), *CELL_KEY).groupBy(*CELL_KEY, "scope", "_k").agg(F.count(F.lit(1)).alias("_n"))
    placed = materialize(placed.groupBy(*CELL_KEY, "scope").agg(F.collect_list(F.struct("_k", "_n")).alias("_polls")))
    segments = river_segments(placed, network, tiles, max_rounds, off_raster=True).network
    below = segments.downstream(placed).join(segments.cells.select("company", *CELL_KEY, "n_cells"), CELL_KEY)
    met = placed.withColumnsRenamed({"row": "src_row", "col": "src_col"}).join(below, ["tile_id", "src_row", "src_col"])
    # a segment's lists meet in one task before they become rows
    met = met.repartition(*CELL_KEY).select("company", "scope", *CELL_KEY, "n_cells", F.inline("_polls"))
    per_segment = met.groupBy("company", "scope", *CELL_KEY, "n_cells", "_k").agg(F.sum("_n").alias("_n"))
    per_co = per_segment.groupBy("_k", "company", "scope").agg(F.sum("n_cells").alias("n_cells"), F.max("_n").alias("max_upstream"))
    mapped = tiles.select("company").distinct().join(
        companies.filter(F.col("active")).select("company"), "company", "left_semi"
    )
    spine = mapped.select(
        "company",
        F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_k"),
    ).select("company", "_k", F.explode(F.array(*[F.lit(s) for s in SCOPES])).alias("scope"))
    out = spine.join(n_spill, ["_k", "company", "scope"], "left").join(per_co, ["_k", "company", "scope"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        F.timestamp_micros(F.lit(end_us) - F.col("_k").cast("long") * F.lit(step_us).cast("long")).alias("t"), "company", "scope",
        F.coalesce("n_spilling", zero).alias("n_spilling"),
        F.coalesce("n_cells", zero).alias("n_cells"),
        F.coalesce("max_upstream", zero).alias("max_upstream"),
    )
