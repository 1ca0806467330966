"""Impact queries over a folder of landed tables.

Each function takes the session and the folder and returns a DataFrame; the
reference time ``as_of`` defaults to the product's reference time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.functions.reproject import with_wgs84
from spillway.operators import impact as imp
from spillway.operators import spills
from spillway.operators.catchments import path_to_outlet
from spillway.operators.network import CELL_KEY
from spillway.plans.inputs import Inputs
from spillway.plans.publish import publish_root
from spillway.session import as_utc, materialize


def _latest_for(inp: Inputs, as_of) -> DataFrame:
    return inp.latest(as_of)


def latest_status(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Each monitor's latest clean status at or before as_of."""
    return _latest_for(Inputs(spark, root), as_of).select(
        "company", "monitor_id", "snapshot_ts", "site_name", "x", "y", "state", "last_stop_ts"
    )


def current_spills(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monitors discharging now, by their latest status."""
    return spills.current_spills(_latest_for(Inputs(spark, root), as_of))


def recent_spills(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monitors discharging now or stopped within 48 hours of their snapshot."""
    return spills.recent_spills(_latest_for(Inputs(spark, root), as_of))


def snap_to_cells(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The drainage cell of each latest-status monitor."""
    inp = Inputs(spark, root)
    return spills.snap_to_cells(_latest_for(inp, as_of), inp.tiles)


def snap_rejects(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest-status monitors that fall on no cell of their company, with the reason."""
    inp = Inputs(spark, root)
    return spills.snap_rejects(_latest_for(inp, as_of), inp.tiles)


def spill_trace(inp: Inputs, as_of=None) -> DataFrame:
    """The downstream trace of both scopes, computed once per job and reference time."""
    return inp.memo(
        ("trace", as_utc(as_of)), lambda: imp.spill_trace(_latest_for(inp, as_of), inp.tiles, inp.network())
    )


def spill_sections(inp: Inputs, as_of=None) -> imp.SpillSections:
    """The river below spills by sections with the same spills upstream, computed once per job and reference time."""
    return inp.memo(
        ("sections", as_utc(as_of)), lambda: imp.spill_sections(_latest_for(inp, as_of), inp.tiles, inp.network())
    )


def downstream_trace(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every cell downstream of each spilling monitor, with hops, for both scopes."""
    return imp.downstream_trace(spill_trace(Inputs(spark, root), as_of))


def upstream_count(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Spilling monitors upstream of each impacted cell, per scope."""
    inp = Inputs(spark, root)
    return imp.upstream_count(_latest_for(inp, as_of), inp.tiles, inp.network())


def upstream_sources(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Sorted names of the spilling monitors upstream of each impacted cell."""
    return imp.upstream_sources(spill_sections(Inputs(spark, root), as_of))


def spills_per_area(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Spilling monitors upstream per square kilometre of upstream area."""
    inp = Inputs(spark, root)
    counts = imp.upstream_count(_latest_for(inp, as_of), inp.tiles, inp.network())
    return imp.spills_per_area(counts, inp.network())


def impact_points(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per scope and impacted cell: spills upstream, per km2, their names and the centre."""
    inp = Inputs(spark, root)
    return imp.section_points(spill_sections(inp, as_of), inp.network()).select(*imp.POINT_COLUMNS)


def reach_vertices_for(inp: Inputs, as_of=None) -> DataFrame:
    """Vertices of the impacted reaches of both scopes, computed once per job."""

    def build() -> DataFrame:
        cells = spill_sections(inp, as_of).impacted_cells()
        return materialize(imp.reach_vertices(cells, inp.network(), inp.max_rounds))

    return inp.memo(("reach_vertices", as_utc(as_of)), build)


def impacted_reaches(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Impacted river sections as ordered polylines of cell centres."""
    return imp.impacted_reaches(reach_vertices_for(Inputs(spark, root), as_of))


def drainage_network_build(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One row per drainage cell with receiver, centre and area; fails on cycles.

    Writes the cell table (partitioned by tile) and returns it.
    """
    inp = Inputs(spark, root)
    out = publish_root(spark, out_root)
    cells = inp.network(strict=True).cells.select(
        "company", "tile_id", "row", "col", "recv_row", "recv_col", "x", "y", "area_km2"
    )
    cells.write.mode("overwrite").partitionBy("company").parquet(f"{out}/drainage_cells")
    return cells


def reproject_points(spark: SparkSession, root: str) -> DataFrame:
    """WGS84 longitude and latitude of every cell centre."""
    inp = Inputs(spark, root)
    return with_wgs84(inp.cells.select(*CELL_KEY, "x", "y")).select(*CELL_KEY, "lon", "lat")


def upstream_area(spark: SparkSession, root: str) -> DataFrame:
    """Area and cell count draining through each cell (flow accumulation)."""
    return Inputs(spark, root).network().upstream_area()


def outlet_catchments(spark: SparkSession, root: str) -> DataFrame:
    """For every cell, the outlet its flow reaches and the hops to it."""
    inp = Inputs(spark, root)
    r = path_to_outlet(inp.cells, inp.max_rounds)
    return r.filter(~F.col("cyclic")).select(
        "tile_id", "row", "col",
        F.col("root_row").alias("outlet_row"), F.col("root_col").alias("outlet_col"), "hops",
    )
