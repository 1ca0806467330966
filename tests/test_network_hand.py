"""A hand-worked drainage network: confluence, shared cell, 48-hour boundary, off-grid monitor.

Cells are 1 km squares of one tile (origin 400000, 304000; 4 rows x 6 cols):

    cell 1 (r0,c0) -> 3      cell 2 (r0,c2) -> 3      cell 3 (r1,c1) -> 4
    cell 4 (r2,c1) -> 5      cell 5 (r3,c1) outlet    cell 6 (r2,c2) -> 4
    cell 7 (r3,c5) outlet    every other cell is an isolated outlet
"""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from spillway.operators import impact as imp
from spillway.operators.network import CyclicNetworkError, DrainageNetwork, jump_to_roots, max_rounds_for
from spillway.operators.spills import spill_scopes
from spillway.sources.grid import drainage_network_build

AS_OF = datetime(2024, 1, 30, 0, 0, tzinfo=timezone.utc)
CELL = {1: (0, 0), 2: (0, 2), 3: (1, 1), 4: (2, 1), 5: (3, 1), 6: (2, 2), 7: (3, 5)}
DIRS = {1: "SE", 2: "SW", 3: "S", 4: "S", 6: "W"}


def centre(cell):
    r, c = CELL[cell]
    return 400000 + c * 1000 + 500.0, 304000 - r * 1000 - 500.0


@pytest.fixture(scope="module")
def grid(spark):
    tiles = spark.createDataFrame(
        [(1, "co", 400000.0, 304000.0, 1000.0, 4, 6, "EPSG:27700")],
        "tile_id long, company string, origin_x double, origin_y double, cell_size_m double, "
        "n_rows int, n_cols int, crs string",
    )
    by_pos = {v: DIRS.get(k) for k, v in CELL.items()}
    flow = spark.createDataFrame(
        [(1, r, c, by_pos.get((r, c))) for r in range(4) for c in range(6)],
        "tile_id long, row int, col int, direction string",
    )
    cells = drainage_network_build(tiles, flow)
    return tiles, cells, DrainageNetwork.build(cells, tiles)


def status_rows(spark):
    snap = AS_OF
    x6, y6 = centre(6)
    rows = [
        ("A", *centre(1), "discharging", None),
        ("C", *centre(1), "discharging", None),
        ("B", *centre(2), "dry", snap - timedelta(hours=48)),
        ("D", x6, y6, "dry", snap - timedelta(hours=48, seconds=1)),
        ("E", *centre(7), "discharging", None),
        ("F", 900000.0, 900000.0, "discharging", None),
        ("G", x6, y6, "offline", None),
    ]
    data = [("co", i, name, name, x, y, st, stop, snap) for i, (name, x, y, st, stop) in enumerate(rows)]
    return spark.createDataFrame(
        data,
        "company string, monitor_id long, site_name string, permit_no string, x double, y double, "
        "state string, last_stop_ts timestamp, snapshot_ts timestamp",
    )


def _cell_of(row, col):
    return next(k for k, v in CELL.items() if v == (row, col))


def test_upstream_counts_names_and_area(spark, grid):
    tiles, cells, net = grid
    trace = imp.spill_trace(status_rows(spark), tiles, net)
    pts = imp.impact_points(trace, net).collect()
    got = {(r.scope, _cell_of(r.row, r.col)): (r.sources, r.upstream_km2, r.per_km2) for r in pts}
    assert got[("excl_48hrs", 1)] == (["A", "C"], 1.0, 2.0)
    assert got[("excl_48hrs", 5)][0] == ["A", "C"] and got[("excl_48hrs", 5)][1] == 6.0
    assert got[("incl_48hrs", 2)] == (["B"], 1.0, 1.0)
    assert got[("incl_48hrs", 3)] == (["A", "B", "C"], 3.0, 1.0)
    assert got[("incl_48hrs", 4)] == (["A", "B", "C"], 5.0, pytest.approx(0.6))
    assert got[("incl_48hrs", 5)][2] == pytest.approx(0.5)
    assert got[("excl_48hrs", 7)] == (["E"], 1.0, 1.0)
    assert ("incl_48hrs", 6) not in got
    assert {k for k in got if k[0] == "excl_48hrs"} == {("excl_48hrs", c) for c in (1, 3, 4, 5, 7)}


def test_names_are_held_once_per_section(spark, grid):
    """Cells below the same spills share one list; their points are those of the trace."""
    tiles, cells, net = grid
    sections = imp.spill_sections(status_rows(spark), tiles, net)
    held = {(r.scope, tuple(r.sources)) for r in sections.measures.collect()}
    recent = {("incl_48hrs", names) for names in [("A", "C"), ("B",), ("A", "B", "C"), ("E",)]}
    assert held == recent | {("excl_48hrs", ("A", "C")), ("excl_48hrs", ("E",))}
    assert sections.measures.where("scope = 'incl_48hrs'").count() == 4
    points = imp.section_points(sections, net).select(*imp.POINT_COLUMNS)
    trace = imp.spill_trace(status_rows(spark), tiles, net)
    assert sorted(map(str, points.collect())) == sorted(map(str, imp.impact_points(trace, net).collect()))
    assert sorted(sections.impacted_cells().collect()) == sorted(imp.impacted_cells(trace).collect())


def test_reaches_split_at_confluence(spark, grid):
    tiles, cells, net = grid
    trace = imp.spill_trace(status_rows(spark), tiles, net)
    v = imp.reach_vertices(imp.impacted_cells(trace), net, max_rounds_for(tiles))
    reaches = imp.impacted_reaches(v).collect()
    lines = {}
    for r in reaches:
        lines.setdefault(r.scope, []).append([_cell_of(*_rc(x, y)) for x, y in r.coords])
    assert sorted(lines["excl_48hrs"]) == [[1, 3, 4, 5]]
    assert sorted(lines["incl_48hrs"]) == [[1, 3], [2, 3], [3, 4, 5]]


def _rc(x, y):
    return int((304000 - y) // 1000), int((x - 400000) // 1000)


def test_off_grid_monitor_rejected_and_offline_not_spilling(spark, grid):
    tiles, cells, net = grid
    scoped = spill_scopes(status_rows(spark))
    names = {(r.scope, r.site_name) for r in scoped.collect()}
    assert ("excl_48hrs", "F") in names
    assert ("incl_48hrs", "D") not in names and ("incl_48hrs", "G") not in names
    trace = imp.spill_trace(status_rows(spark), tiles, net)
    assert trace.filter(F.col("label") == "F").count() == 0


def test_upstream_area_sums_to_tile(spark, grid):
    tiles, cells, net = grid
    area = net.upstream_area()
    outlets = cells.filter(F.col("recv_row").isNull()).select("tile_id", "row", "col")
    total = area.join(outlets, ["tile_id", "row", "col"]).agg(F.sum("upstream_km2")).first()[0]
    assert total == pytest.approx(24.0)


def test_long_chain_and_cycle(spark):
    n = 5000
    tiles = spark.createDataFrame([(1, 1, n)], "tile_id long, n_rows int, n_cols int")
    cells = spark.range(n).select(
        F.lit("co").alias("company"), F.lit(1).cast("long").alias("tile_id"), F.lit(0).alias("row"),
        F.col("id").cast("int").alias("col"), F.when(F.col("id") < n - 1, F.lit(0)).alias("recv_row"),
        F.when(F.col("id") < n - 1, F.col("id") + 1).cast("int").alias("recv_col"),
        F.lit(0.0).alias("x"), F.lit(0.0).alias("y"), F.lit(1.0).alias("area_km2"),
    )
    net = DrainageNetwork.build(cells, tiles)
    start = spark.createDataFrame([(1, 0, 0)], "tile_id long, row int, col int")
    d = net.downstream(start)
    assert d.count() == n
    assert d.agg(F.max("hops")).first()[0] == n - 1
    area = net.upstream_area().filter(F.col("col") == n - 1).first()
    assert area.n_cells == n
    roots = jump_to_roots(cells, ["tile_id"], ["row", "col"], ["recv_row", "recv_col"], max_rounds_for(tiles))
    assert roots.filter(F.col("col") == 0).first().hops == n - 1

    loop = spark.createDataFrame(
        [("co", 1, 0, 0, 0, 1, 0.0, 0.0, 1.0), ("co", 1, 0, 1, 0, 0, 0.0, 0.0, 1.0)],
        "company string, tile_id long, row int, col int, recv_row int, recv_col int, x double, y double, area_km2 double",
    )
    small = spark.createDataFrame([(1, 1, 2)], "tile_id long, n_rows int, n_cols int")
    with pytest.raises(CyclicNetworkError):
        DrainageNetwork.build(loop, small)
    flags = jump_to_roots(loop, ["tile_id"], ["row", "col"], ["recv_row", "recv_col"], max_rounds_for(small))
    assert flags.filter(F.col("cyclic")).count() == 2
