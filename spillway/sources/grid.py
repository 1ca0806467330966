"""Drainage rasters: flow directions to one row per cell with its receiver.

Each cell drains to at most one of its eight neighbours (D8 routing). A null
direction, an unknown direction, or one that leaves the tile makes the cell
an outlet. Tiles never connect, so every edge stays inside one tile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["tile_id", "row", "col"]

# Row and column step of each compass direction; north is row - 1, east is col + 1.
DIRECTION_STEPS = {
    "N": (-1, 0),
    "NE": (-1, 1),
    "E": (0, 1),
    "SE": (1, 1),
    "S": (1, 0),
    "SW": (1, -1),
    "W": (0, -1),
    "NW": (-1, -1),
}


def _step(direction: Column, axis: int) -> Column:
    expr = None
    for name, step in DIRECTION_STEPS.items():
        expr = (F.when if expr is None else expr.when)(direction == name, F.lit(step[axis]))
    return expr


def is_known_direction(direction: Column) -> Column:
    return direction.isin(list(DIRECTION_STEPS))


def cell_centre_x(origin_x: Column, col: Column, size: Column) -> Column:
    return origin_x + (col + F.lit(0.5)) * size


def cell_centre_y(origin_y: Column, row: Column, size: Column) -> Column:
    return origin_y - (row + F.lit(0.5)) * size


def drainage_network_build(tiles: DataFrame, flow: DataFrame) -> DataFrame:
    """One row per flow_grid cell of a known tile, with receiver, centre and area."""
    t = tiles.select("tile_id", "company", "origin_x", "origin_y", "cell_size_m", "n_rows", "n_cols")
    g = flow.join(t, "tile_id", "inner")
    d = F.col("direction")
    r = F.col("row") + _step(d, 0)
    c = F.col("col") + _step(d, 1)
    inside = (
        is_known_direction(d)
        & (r >= 0) & (r < F.col("n_rows")) & (c >= 0) & (c < F.col("n_cols"))
    )
    return g.select(
        "company", "tile_id", "row", "col",
        F.when(inside, r).cast("int").alias("recv_row"),
        F.when(inside, c).cast("int").alias("recv_col"),
        cell_centre_x(F.col("origin_x"), F.col("col"), F.col("cell_size_m")).alias("x"),
        cell_centre_y(F.col("origin_y"), F.col("row"), F.col("cell_size_m")).alias("y"),
        (F.col("cell_size_m") * F.col("cell_size_m") / F.lit(1.0e6)).alias("area_km2"),
    )


def flow_exit_flags(tiles: DataFrame, flow: DataFrame) -> DataFrame:
    """Per cell: whether the direction is null, unknown, or leaves the tile."""
    t = tiles.select("tile_id", "n_rows", "n_cols")
    g = flow.join(t, "tile_id", "inner")
    d = F.col("direction")
    r = F.col("row") + _step(d, 0)
    c = F.col("col") + _step(d, 1)
    known = is_known_direction(d)
    leaves = known & ~((r >= 0) & (r < F.col("n_rows")) & (c >= 0) & (c < F.col("n_cols")))
    return g.select(
        "tile_id", "row", "col",
        d.isNull().alias("null_dir"),
        (d.isNotNull() & ~known).alias("unknown_dir"),
        leaves.alias("exits"),
    )
