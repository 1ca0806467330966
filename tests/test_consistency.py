"""Queries without reference SQL checked against the queries they are defined by."""

import json
import math
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from spillway.plans import history_jobs, impact_jobs, network_jobs

AS_OF = datetime(2024, 1, 30, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_timeline_matches_upstream_count(spark, root):
    tl = {(r.t, r.company, r.scope): r for r in network_jobs.impact_timeline(spark, root).collect()}
    for back in (0, 15):
        t = AS_OF - timedelta(minutes=back)
        cnt = impact_jobs.upstream_count(spark, root, t)
        per = {(r.company, r.scope): r for r in cnt.groupBy("company", "scope").agg(
            F.count(F.lit(1)).alias("n"), F.max("n_upstream").alias("m")).collect()}
        for (company, scope), r in per.items():
            row = tl[(t.replace(tzinfo=None), company, scope)]
            assert (row.n_cells, row.max_upstream) == (r.n, r.m)
    assert len({k[0] for k in tl}) == 192


def test_quantiles_are_actual_values_near_the_rank(spark, root):
    q = {r.company: r for r in history_jobs.approx_duration_quantiles(spark, root).collect()}
    d = history_jobs.discharge_events(spark, root).select("company", "duration_min").collect()
    by = {}
    for r in d:
        by.setdefault(r.company, []).append(r.duration_min)
    for company, values in by.items():
        values.sort()
        n = len(values)
        assert q[company].n_events == n
        for p, got in ((0.5, q[company].p50), (0.9, q[company].p90), (0.99, q[company].p99)):
            assert got in values
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
