"""Spills and impacted cells per poll on a river of five cells, the last of which has no row in the raster."""

from datetime import datetime, timedelta, timezone

from spillway.operators.catchments import impact_timeline
from spillway.operators.network import DrainageNetwork
from spillway.sources.grid import drainage_network_build

AS_OF = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)


def test_timeline_counts_by_river_segment(spark, monkeypatch):
    tiles = spark.createDataFrame(
        [(1, "co", 0.0, 50.0, 50.0, 1, 5)], "tile_id long, company string, origin_x double, origin_y double, cell_size_m double, n_rows int, n_cols int"
    )
    flow = spark.createDataFrame([(1, 0, c, "E") for c in range(4)], "tile_id long, row int, col int, direction string")
    companies = spark.createDataFrame([("co", True)], "company string, active boolean")
    ago = lambda minutes: AS_OF - timedelta(minutes=minutes)
    polls = [  # (monitor, x, poll, state, last stop)
        (1, 25.0, ago(30), "discharging", None), (1, 25.0, ago(15), "dry", ago(16)), (1, 25.0, ago(0), "discharging", ago(16)),
        (2, 225.0, ago(15), "discharging", None), (3, None, ago(0), "discharging", None),
    ]
    clean = spark.createDataFrame(
        [("co", m, t, x, x and 25.0, state, stop) for m, x, t, state, stop in polls],
        "company string, monitor_id long, snapshot_ts timestamp, x double, y double, state string, last_stop_ts timestamp",
    )
    network = DrainageNetwork.build(drainage_network_build(tiles, flow), tiles)
    traced = []
    downstream = DrainageNetwork.downstream
    monkeypatch.setattr(DrainageNetwork, "downstream", lambda self, starts: traced.append(self.cells.count()) or downstream(self, starts))
    rows = impact_timeline(clean, tiles, companies, network, 4, AS_OF, steps=4).collect()
    got = {((AS_OF.replace(tzinfo=None) - r.t.replace(tzinfo=None)).seconds // 60, r.scope): (r.n_spilling, r.n_cells, r.max_upstream) for r in rows}
    assert got == {
        (45, "excl_48hrs"): (0, 0, 0), (45, "incl_48hrs"): (0, 0, 0), (30, "excl_48hrs"): (1, 5, 1), (30, "incl_48hrs"): (1, 5, 1),
        (15, "excl_48hrs"): (1, 1, 1), (15, "incl_48hrs"): (2, 5, 2), (0, "excl_48hrs"): (3, 5, 2), (0, "incl_48hrs"): (3, 5, 2),
    }
    assert traced == [2]  # two segments, not every cell
