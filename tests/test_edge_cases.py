"""Hand-worked cases: late runs, empty geometry parts, nameless monitors."""

import json
from datetime import datetime

from spillway.operators import freshness, impact


def test_stale_companies_ignores_runs_after_the_default_time(spark):
    runs = spark.createDataFrame(
        [
            (1, "a", "reaches", "incl_48hrs", datetime(2024, 1, 29, 22), datetime(2024, 1, 29, 22), True),
            (2, "a", "reaches", "incl_48hrs", datetime(2024, 1, 31, 0), datetime(2024, 1, 31, 0), True),
        ],
        "run_id long, company string, product string, scope string, as_of timestamp, data_ts timestamp, succeeded boolean",
    )
    companies = spark.createDataFrame([("a", True, True)], "company string, active boolean, in_global_marker boolean")
    row = freshness.stale_companies(runs, companies).first()
    assert (row["lag_min"], row["stale"]) == (120.0, True)


def test_nameless_monitors_count_among_the_sources(spark):
    trace = spark.createDataFrame([("current", "a", 1, 0, 0, "x"), ("current", "a", 1, 0, 0, None)], "scope string, company string, tile_id long, row int, col int, label string")
    row = impact.upstream_measures(trace).first()
    assert (row["n_upstream"], row["sources"]) == (2, ["", "x"])
