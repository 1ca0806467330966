"""Affected river times on random forests against a cell-by-cell, minute-by-minute replay."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from test_network_random import N, forest, walk

from spillway.operators import affected as af
from spillway.operators.network import DrainageNetwork

START = datetime(2024, 1, 1, 18, tzinfo=timezone.utc)
MINUTES = 4000


@pytest.fixture(scope="module")
def case(spark, forest):
    """Monitors at 25 cells, two of them in one cell with equal discharges, the others at random minutes of three days."""
    recv, _, tiles, net = forest
    rnd = random.Random(9)
    spots = {m: rnd.randrange(N) for m in range(24)} | {24: 3, 25: 3}
    runs = {m: [] for m in spots}
    for m in range(25):
        t = rnd.randrange(600)
        while t < MINUTES - 300 and len(runs[m]) < 5:
            end = t + rnd.choice([0, 1, 30, 200, 1500])
            runs[m].append((t, min(end, MINUTES)))
            t = end + rnd.randrange(1, 900)
    runs[25] = runs[24]
    at = lambda minute: START + timedelta(minutes=minute)
    rows = [("co", m, n, at(a), at(b)) for m in runs for n, (a, b) in enumerate(runs[m])]
    discharges = spark.createDataFrame(rows, "company string, monitor_id long, start_seq long, start_ts timestamp, stop_ts timestamp")
    placed = spark.createDataFrame([("co", m, 1, 0, c, m) for m, c in spots.items()], "company string, monitor_id long, tile_id long, row int, col int, who long")
    wet = af.discharge_pieces(discharges).join(placed, ["company", "monitor_id"])
    placed = placed.join(wet.select("who").distinct(), "who", "left_semi")
    on = {}  # cell -> minute -> monitors discharging upstream
    for m, c in spots.items():
        for cell in walk(recv, c):
            for a, b in runs[m]:
                for t in range(a, b):
                    on.setdefault(cell, {}).setdefault(t, []).append(m)
    return recv, spots, runs, on, placed, wet, af.river_segments(placed, net, tiles, 12)


def test_affected_time_matches_replay(case):
    *_, on, _, wet, segments = case
    want = {}
    for cell, minutes in on.items():
        times = sorted(minutes)
        starts = [t for t in times if t - 1 not in minutes]
        lengths = [next(e for e in range(s, MINUTES + 1) if e not in minutes) - s for s in starts]
        want[cell] = (len(times), len(starts), max(lengths), START + timedelta(minutes=times[-1] + 1))
    got = {r.col: (r.affected_min, r.n_spells, r.longest_min, r.last_end_ts.astimezone(timezone.utc)) for r in af.river_affected_time(wet, segments).collect()}
    assert got == want


def test_relief_matches_replay(case):
    recv, spots, runs, on, placed, wet, segments = case
    got = {r.monitor_id: (r.n_cells, r.caused_cell_hours, r.relieved_cell_hours) for r in af.overflow_repair_priority(placed, wet, segments, 12).collect()}
    assert set(got) == {m for m in spots if any(b > a for a, b in runs[m])}
    for m, (n_cells, caused, relieved) in got.items():
        path = walk(recv, spots[m])
        assert n_cells == len(path)
        assert caused == pytest.approx(len(path) * sum(b - a for a, b in runs[m]) / 60)
        assert relieved == pytest.approx(sum(who == [m] for c in path for who in on[c].values()) / 60)
    assert got[24][2] == got[25][2] == 0


def test_daily_extent_matches_replay(case):
    *_, on, _, wet, segments = case
    extent = {}
    for minutes in on.values():
        for t in minutes:
            extent[t] = extent.get(t, 0) + 1
    days = {}
    for t, n in sorted(extent.items()):
        days.setdefault((START + timedelta(minutes=t)).date(), []).append((t, n))
    want = {d: (max(n for _, n in s), START + timedelta(minutes=min(s, key=lambda x: (-x[1], x[0]))[0]), round(sum(n for _, n in s) / 60, 6)) for d, s in days.items()}
    got = {r.day: (r.peak_cells, r.peak_ts.astimezone(timezone.utc), round(r.affected_cell_hours, 6)) for r in af.affected_river_daily(wet, segments).collect()}
    assert got == want


def test_no_discharge_affects_nothing(spark, case):
    *_, placed, wet, segments = case
    none = wet.where(F.lit(False))
    assert af.river_affected_time(none, segments).count() == 0
    assert af.affected_river_daily(none, segments).count() == 0


def test_pieces_within_a_block_are_laid_over_once(spark, monkeypatch):
    """A river of 40 cells with four monitors: all discharge reaches the mouth in one step."""
    cells = spark.createDataFrame([("co", 1, 0, c, None if c == 39 else 0, None if c == 39 else c + 1) for c in range(40)], "company string, tile_id long, row int, col int, recv_row int, recv_col int")
    tiles = spark.createDataFrame([(1, 1, 40)], "tile_id long, n_rows int, n_cols int")
    pieces = spark.createDataFrame([(1, 0, c, 0, c, c + 5, c) for c in (0, 10, 20, 30)], "tile_id long, row int, col int, day long, t0 long, t1 long, who long")
    segments = af.river_segments(pieces, DrainageNetwork.build(cells, tiles), tiles, 8)
    calls, lay_over = [], af.lay_over
    monkeypatch.setattr(af, "lay_over", lambda p: calls.append(1) or lay_over(p))
    found = {(r.col, r.t0, r.t1, r.who) for r in af.affected_pieces(pieces, segments).collect()}
    assert found == {(at, c, c + 5, c) for at in (0, 10, 20, 30) for c in (0, 10, 20, 30) if c <= at}
    assert len(calls) == 1
