"""Downstream impact of spills: trace, counts, names, density and reaches.

All companies and both time scopes go through one plan: the scope is a
column, and paths are followed once from the distinct start cells of the
recent scope (a superset of the current one).

Cells with the same spills upstream have the same names and counts, so these are
worked out once per section of river (see ``spill_sections``) and joined to its
cells last. The trace has a row per spill and cell; only its own readers need it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.functions.reproject import with_wgs84
from spillway.operators.network import CELL_KEY, DrainageNetwork, jump_to_roots
from spillway.operators.spills import SCOPE_CURRENT, SCOPE_RECENT, SCOPES, is_current, is_recent, place_rows, spill_scopes
from spillway.session import materialize

IMPACT_KEY = ["scope", "company", "tile_id", "row", "col"]
SECTION_KEY = ["tile_id", "first_start", "n_starts"]


def source_label() -> F.Column:
    """The name shown for a spill: its site name, else its permit number."""
    name = F.col("site_name")
    return F.when(name.isNull() | (name == ""), F.col("permit_no")).otherwise(name)


def trace_from_placed(placed: DataFrame, network: DrainageNetwork) -> DataFrame:
    """Join placed rows (with tile_id, row, col) to every cell downstream of them.

    Rows keep all their columns except the cell, which becomes the
    downstream cell; ``hops`` counts receivers followed.
    """
    starts = placed.select(*CELL_KEY).distinct()
    d = network.downstream(starts)
    keep = [c for c in placed.columns if c not in CELL_KEY]
    p = placed.withColumnRenamed("row", "src_row").withColumnRenamed("col", "src_col")
    return p.join(d, ["tile_id", "src_row", "src_col"]).select(*keep, *CELL_KEY, "hops")


def placed_spills(latest: DataFrame, tiles: DataFrame) -> DataFrame:
    """(scope, company, monitor_id, label, tile_id, row, col): the spills of both scopes in their own cells."""
    rows = spill_scopes(latest).select(
        "scope", "company", "monitor_id", source_label().alias("label"), "x", "y"
    )
    return place_rows(rows, tiles).drop("x", "y")


def spill_trace(latest: DataFrame, tiles: DataFrame, network: DrainageNetwork) -> DataFrame:
    """(scope, company, monitor_id, label, tile_id, row, col, hops) for both scopes."""
    return trace_from_placed(placed_spills(latest, tiles), network)


@dataclass
class SpillSections:
    """`cells`: every cell below a spill with its section; `measures`: n_upstream and sorted source names per scope and section."""

    cells: DataFrame
    measures: DataFrame
    _measured: DataFrame | None = None

    def measured_cells(self, network: DrainageNetwork) -> DataFrame:
        """The cells with their upstream area and centre, stored once for all readers."""
        if self._measured is None:
            area = network.upstream_area().select(*CELL_KEY, "upstream_km2")
            centres = network.cells.select(*CELL_KEY, "x", "y")
            self._measured = materialize(self.cells.join(area, CELL_KEY, "left").join(centres, CELL_KEY, "left"))
        return self._measured

    def impacted_cells(self) -> DataFrame:
        return self.cells.join(self.measures.select("scope", "company", *SECTION_KEY), SECTION_KEY).select(*IMPACT_KEY)


def _cell_number(row: str, col: str) -> F.Column:
    return F.shiftleft(F.col(row).cast("long"), 32) + F.col(col)


def spill_sections(latest: DataFrame, tiles: DataFrame, network: DrainageNetwork) -> SpillSections:
    """Group the cells below spills by the start cells upstream of them, and the spills by these sections.

    All cells below one start lie on its path, and along a path starts are only
    ever added. So the lowest start above a cell and their number name the whole set.
    """
    placed = materialize(placed_spills(latest, tiles))
    paths = network.downstream(placed.select(*CELL_KEY))
    cells = materialize(
        paths.groupBy(*CELL_KEY).agg(F.min(_cell_number("src_row", "src_col")).alias("first_start"), F.count(F.lit(1)).alias("n_starts"))
    )
    one_each = cells.groupBy(*SECTION_KEY).agg(F.min(_cell_number("row", "col")).alias("cell"))
    starts = paths.withColumn("cell", _cell_number("row", "col")).join(one_each, ["tile_id", "cell"]).select(
        *SECTION_KEY, F.col("src_row").alias("row"), F.col("src_col").alias("col")
    )
    found = placed.join(starts, CELL_KEY).groupBy("scope", "company", *SECTION_KEY).agg(*_measures())
    return SpillSections(cells, materialize(found))


def downstream_trace(trace: DataFrame) -> DataFrame:
    return trace.select(
        "scope", "company", "monitor_id", "tile_id", "row", "col", F.col("hops").cast("int")
    )


def _measures() -> list[F.Column]:
    """n_upstream and sorted source names; a monitor without any name counts as an empty one."""
    return [F.count(F.lit(1)).alias("n_upstream"), F.array_sort(F.collect_list(F.coalesce("label", F.lit("")))).alias("sources")]


def upstream_measures(trace: DataFrame) -> DataFrame:
    """n_upstream and sorted source names per scope and impacted cell."""
    return trace.groupBy(*IMPACT_KEY).agg(*_measures())


def impacted_cells(trace: DataFrame) -> DataFrame:
    return trace.select(*IMPACT_KEY).distinct()


def upstream_count(latest: DataFrame, tiles: DataFrame, network: DrainageNetwork) -> DataFrame:
    """Number of spills upstream of each impacted cell, per scope.

    Spills are counted per cell and the counts flow down the network, both
    scopes side by side: one row per affected cell, never one per spill and cell.
    """
    rows = latest.filter(is_recent()).select("company", "x", "y", is_current().cast("long").alias(SCOPE_CURRENT), F.lit(1).cast("long").alias(SCOPE_RECENT))
    counts = network.accumulate(place_rows(rows, tiles).select(*CELL_KEY, *SCOPES), SCOPES)
    per_scope = F.explode(F.array(*[F.struct(F.lit(s).alias("scope"), F.col(s).alias("n_upstream")) for s in SCOPES]))
    found = counts.join(tiles.select("tile_id", "company"), "tile_id").select("company", *CELL_KEY, per_scope.alias("s"))
    return found.select("company", *CELL_KEY, "s.*").where("n_upstream > 0").select(*IMPACT_KEY, "n_upstream")


def upstream_sources(sections: SpillSections) -> DataFrame:
    return sections.cells.join(sections.measures, SECTION_KEY).select(*IMPACT_KEY, "sources")


def with_area(counts: DataFrame, network: DrainageNetwork) -> DataFrame:
    area = network.upstream_area().select(*CELL_KEY, "upstream_km2")
    return counts.join(area, CELL_KEY, "left").withColumn(
        "per_km2", F.try_divide(F.col("n_upstream").cast("double"), F.col("upstream_km2"))
    )


def spills_per_area(counts: DataFrame, network: DrainageNetwork) -> DataFrame:
    return with_area(counts, network).select(
        *IMPACT_KEY, "n_upstream", "upstream_km2", "per_km2"
    )


POINT_COLUMNS = ["scope", "company", "tile_id", "row", "col", "x", "y", "n_upstream", "upstream_km2", "per_km2", "sources"]


def impact_points(trace: DataFrame, network: DrainageNetwork) -> DataFrame:
    """One row per scope and impacted cell of a trace with the three measures and the centre."""
    centres = network.cells.select(*CELL_KEY, "x", "y")
    return with_area(upstream_measures(trace), network).join(centres, CELL_KEY, "left").select(*POINT_COLUMNS)


def section_points(sections: SpillSections, network: DrainageNetwork) -> DataFrame:
    """The impact points of both scopes with their section. Names join last, so they are dealt out once per section, not per cell."""
    per_km2 = F.try_divide(F.col("n_upstream").cast("double"), F.col("upstream_km2"))
    return sections.measured_cells(network).join(sections.measures, SECTION_KEY).withColumn("per_km2", per_km2).select(*POINT_COLUMNS, *SECTION_KEY[1:])


def reach_vertices(impacted: DataFrame, network: DrainageNetwork, max_rounds: int) -> DataFrame:
    """Vertices of the impacted reaches: (scope, company, tile_id, head_row, head_col, pos, x, y).

    A head is an impacted cell with zero or several impacted donors; every
    other impacted cell has exactly one, and pointer jumping up that donor
    chain finds its head and its position in the reach. A reach's vertices
    are its head and the receiver of each of its cells, so it runs through
    the next head or ends at the outlet, and every edge lies in one reach.
    """
    cells = network.cells.select(*CELL_KEY, "recv_row", "recv_col", "x", "y")
    imp = impacted.select("scope", "company", *CELL_KEY).join(cells, CELL_KEY)
    donors = (
        imp.filter(F.col("recv_row").isNotNull())
        .groupBy("scope", "tile_id", F.col("recv_row").alias("row"), F.col("recv_col").alias("col"))
        .agg(F.count(F.lit(1)).alias("n_donors"), F.min(F.struct("row", "col")).alias("_d"))
    )
    nodes = imp.join(donors, ["scope", *CELL_KEY], "left").select(
        "scope", "company", *CELL_KEY, "recv_row", "recv_col", "x", "y",
        F.when(F.col("n_donors") == 1, F.col("_d.row")).alias("up_row"),
        F.when(F.col("n_donors") == 1, F.col("_d.col")).alias("up_col"),
    )
    roots = jump_to_roots(
        nodes.select("scope", *CELL_KEY, "up_row", "up_col"),
        ["scope", "tile_id"], ["row", "col"], ["up_row", "up_col"], max_rounds,
    )
    members = nodes.join(roots, ["scope", *CELL_KEY])
    heads = members.filter(F.col("hops") == 0).select(
        "scope", "company", "tile_id",
        F.col("row").alias("head_row"), F.col("col").alias("head_col"),
        F.lit(0).alias("pos"), "x", "y",
    )
    centre = imp.select("scope", *CELL_KEY, F.col("x").alias("rx"), F.col("y").alias("ry"))
    tails = (
        members.filter(F.col("recv_row").isNotNull())
        .select(
            "scope", "company", "tile_id",
            F.col("root_row").alias("head_row"), F.col("root_col").alias("head_col"),
            (F.col("hops") + 1).alias("pos"),
            F.col("recv_row").alias("row"), F.col("recv_col").alias("col"),
        )
        .join(centre, ["scope", *CELL_KEY], "left")
        .select(
            "scope", "company", "tile_id", "head_row", "head_col", "pos",
            F.col("rx").alias("x"), F.col("ry").alias("y"),
        )
    )
    return heads.unionByName(tails)


def _collect_lines(vertices: DataFrame, a: str, b: str) -> DataFrame:
    pts = F.array_sort(F.collect_list(F.struct("pos", F.col(a).alias("a"), F.col(b).alias("b"))))
    g = vertices.groupBy("scope", "company", "tile_id", "head_row", "head_col").agg(pts.alias("_p"))
    return g.select(
        "scope", "company",
        F.col("tile_id").alias("head_tile_id"), "head_row", "head_col",
        F.size("_p").alias("n_vertices"),
        F.transform("_p", lambda p: F.array(p["a"], p["b"])).alias("coords"),
    ).filter(F.col("n_vertices") > 1)


def impacted_reaches(vertices: DataFrame) -> DataFrame:
    """Reaches as ordered British National Grid polylines [x, y]."""
    return _collect_lines(vertices, "x", "y")


def impacted_reaches_wgs84(vertices: DataFrame) -> DataFrame:
    """Reaches as ordered WGS84 polylines [lon, lat]."""
    return _collect_lines(with_wgs84(vertices), "lon", "lat")
