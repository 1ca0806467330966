"""Doubling traversal on random forests against a brute-force walk, plus the reach laws."""

import random

import pytest
from pyspark.sql import functions as F

from spillway.operators import blocks
from spillway.operators import impact as imp
from spillway.operators.network import DrainageNetwork, jump_to_roots

N = 600


def random_forest(seed):
    """Receivers pointing to higher-numbered cells, so there is no cycle; some long chains."""
    rnd = random.Random(seed)
    recv = {}
    for c in range(N):
        if rnd.random() < 0.04 or c == N - 1:
            recv[c] = None
        elif rnd.random() < 0.7:
            recv[c] = c + 1
        else:
            recv[c] = rnd.randint(c + 1, min(N - 1, c + 40))
    return recv


def walk(recv, c):
    path = [c]
    while recv[path[-1]] is not None:
        path.append(recv[path[-1]])
    return path


@pytest.fixture(scope="module", params=[1, 2])
def forest(spark, request):
    recv = random_forest(request.param)
    rows = [("co", 1, 0, c, None if r is None else 0, r, float(c), 0.0, 1.0 + (c % 3)) for c, r in recv.items()]
    cells = spark.createDataFrame(
        rows, "company string, tile_id long, row int, col int, recv_row int, recv_col int, "
        "x double, y double, area_km2 double",
    )
    tiles = spark.createDataFrame([(1, 1, N)], "tile_id long, n_rows int, n_cols int")
    return recv, cells, tiles, DrainageNetwork.build(cells, tiles)


def test_trace_and_accumulation_match_brute_force(spark, forest):
    recv, cells, tiles, net = forest
    starts = [0, 5, 17, 300, N - 1]
    sdf = spark.createDataFrame([(1, 0, c) for c in starts], "tile_id long, row int, col int")
    got = {(r.src_col, r.col): r.hops for r in net.downstream(sdf).collect()}
    want = {(s, c): h for s in starts for h, c in enumerate(walk(recv, s))}
    assert got == want

    area = {r.col: (r.n_cells, r.upstream_km2) for r in net.upstream_area().collect()}
    up = {c: [] for c in recv}
    for c in recv:
        for d in walk(recv, c):
            up[d].append(c)
    for c, members in up.items():
        assert area[c] == (len(members), pytest.approx(sum(1.0 + (m % 3) for m in members)))

    roots = {r.col: (r.root_col, r.hops) for r in jump_to_roots(
        cells, ["tile_id"], ["row", "col"], ["recv_row", "recv_col"], 12).collect()}
    for c in recv:
        p = walk(recv, c)
        assert roots[c] == (p[-1], len(p) - 1)


def test_reach_laws(spark, forest):
    recv, cells, tiles, net = forest
    rnd = random.Random(5)
    spots = rnd.sample(range(N), 12)
    trace = net.downstream(spark.createDataFrame([(1, 0, c) for c in spots], "tile_id long, row int, col int"))
    impacted = trace.select(F.lit("incl_48hrs").alias("scope"), F.lit("co").alias("company"),
                            "tile_id", "row", "col").distinct()
    lines = imp.impacted_reaches(imp.reach_vertices(impacted, net, 12)).collect()
    cells_hit = {r.col for r in impacted.collect()}
    edges = [(c, recv[c]) for c in cells_hit if recv[c] is not None]
    seen = []
    for line in lines:
        cols = [int(x) for x, _ in line.coords]
        assert all(recv[a] == b for a, b in zip(cols, cols[1:]))
        seen.extend(zip(cols, cols[1:]))
    assert sorted(seen) == sorted(edges)


@pytest.mark.parametrize("side", [3, 8, 64])
def test_paths_across_blocks_match_brute_force(spark, monkeypatch, side):
    """A grid of 24 x 24 cells in blocks of several sizes, with winding paths and cells that have no row."""
    monkeypatch.setattr(blocks, "BLOCK_SIDE", side)
    rnd, size = random.Random(side), 24
    recv = {(r, c): (r, c + 1) if r % 2 == 0 and c < size - 1 else (r, c - 1) if r % 2 and c else (r + 1, c) if r < size - 1 else None for r in range(size) for c in range(size)}
    for cell in rnd.sample(sorted(recv), 40):
        recv[cell] = (cell[0] + 1, cell[1]) if cell[0] < size - 1 else None
    for cell in rnd.sample(sorted(recv), 5):
        del recv[cell]
    rows = [("co", 1, r, c, *(to or (None, None)), float(c), float(r), 0.25) for (r, c), to in recv.items()]
    cells = spark.createDataFrame(rows, "company string, tile_id long, row int, col int, recv_row int, recv_col int, x double, y double, area_km2 double")
    tiles = spark.createDataFrame([(1, size, size)], "tile_id long, n_rows int, n_cols int")
    net = DrainageNetwork.build(cells, tiles)
    assert net.exits.isEmpty() == (side == 64)

    def path(cell):
        while cell:
            yield cell
            cell = recv.get(cell)

    starts = rnd.sample(sorted(recv), 15)
    got = {((r.src_row, r.src_col), (r.row, r.col)): r.hops for r in net.downstream(spark.createDataFrame([(1, *s) for s in starts], "tile_id long, row int, col int")).collect()}
    assert got == {(s, c): h for s in starts for h, c in enumerate(path(s))}
    above = {}
    for cell in recv:
        for below in path(cell):
            above[below] = above.get(below, 0) + 1
    area = {(r.row, r.col): (r.n_cells, r.upstream_km2) for r in net.upstream_area().collect()}
    assert area == {c: (above[c], above[c] / 4) for c in recv}
    roots = {(r.row, r.col): (r.root_row, r.root_col, r.hops) for r in jump_to_roots(cells, ["tile_id"], ["row", "col"], ["recv_row", "recv_col"], 11).collect()}
    assert roots == {c: (*list(path(c))[-1], len(list(path(c))) - 1) for c in recv}
