"""Yearly spill counts, restated history and boundary reports on small inputs worked out by hand or one by one."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from spillway.operators import restatement, spill_counting
from spillway.operators.history import discharge_events, state_periods
from spillway.operators.history_stats import company_daily_summary, daily_discharge_minutes

HOUR = timedelta(hours=1)
DISCHARGES = "company string, monitor_id long, start_seq long, start_ts timestamp, stop_ts timestamp"


def _at(day, hour=0.0):
    return datetime(2023, 12, day, tzinfo=timezone.utc) + hour * HOUR


def _counted(runs):
    """Blocks of one monitor, laid one after the other: start times in hours."""
    blocks, end = [], None
    for a, b in sorted(runs):
        if a == b:
            continue
        if end is None or a >= end + 24:  # a whole block stayed dry before this discharge
            blocks.append(a)
            end = a + 12
        while end < b or (a >= end and a < end + 24):
            blocks.append(end)
            end += 24
    return blocks


def test_spill_counts(spark):
    rnd = random.Random(4)
    runs = {1: [(0, 40)], 2: [(i, i + 0.5) for i in range(10)], 3: [(0, 1), (36, 37)], 4: [(0, 1), (35.5, 36), (60, 61)], 5: [(5, 5)], 6: [(0, 12), (12, 13)]}
    for m in range(10, 40):
        t, runs[m] = 0, []
        for _ in range(40):
            t += rnd.choice([1, 5, 11, 12, 23, 24, 25, 36, 48, 60])
            length = rnd.choice([0, 1, 6, 12, 30])
            runs[m].append((t, t + length))
            t += length
    assert len(_counted(runs[1])) == 3 and len(_counted(runs[2])) == 1 and len(_counted(runs[3])) == 2 and len(_counted(runs[4])) == 3
    rows = [("co", m, n, _at(10, a), _at(10, b)) for m in runs for n, (a, b) in enumerate(runs[m])]
    found = spill_counting.annual_spill_return(spark.createDataFrame(rows, DISCHARGES), "2025-01-01T00:00:00Z").collect()
    want = {}
    for m, own in runs.items():
        for start in _counted(own):
            want.setdefault((m, _at(10, start).year), [0, 0.0])[0] += 1
        for a, b in own:
            for h in range(a if isinstance(a, int) else 0, b if isinstance(a, int) and isinstance(b, int) else 0):
                want.setdefault((m, _at(10, h).year), [0, 0.0])[1] += 1
    assert {(r.monitor_id, r.year): r.n_spills for r in found} == {k: n for k, (n, _) in want.items()}
    assert {k: h for k, (_, h) in want.items() if k[0] >= 10} == {(r.monitor_id, r.year): r.discharge_hours for r in found if r.monitor_id >= 10}
    assert {y for m, y in want if m >= 10} == {2023, 2024}


def _restated(spark, rows):
    clean = spark.createDataFrame([("co", *r) for r in rows], "company string, monitor_id long, seq long, ts timestamp, alert string, received_ts timestamp")
    as_of = "2023-12-06T12:00:00Z"
    daily = company_daily_summary(daily_discharge_minutes(discharge_events(state_periods(clean, as_of)), as_of))
    return {r.day.day: (r.first_hours, r.final_hours) for r in restatement.discharge_restatement(clean, daily, as_of).collect()}


def test_late_stop_restates_the_days_it_was_unknown(spark):
    rows = [(1, 1, _at(1, 20), "start", _at(1, 20)), (1, 2, _at(2, 6), "stop", _at(4, 9)), (1, 3, _at(5, 1), "start", _at(9)), (2, 1, _at(3, 5), "stop", _at(3, 5))]
    assert _restated(spark, rows) == {1: (4.0, 4.0), 2: (24.0, 6.0), 3: (24.0, 0.0), 5: (0.0, 23.0)}


def test_nothing_is_restated_when_alerts_arrive_in_time(spark):
    rnd = random.Random(6)
    rows = []
    for m in range(5):
        for seq, minute in enumerate(sorted(rnd.sample(range(6 * 1440), 30))):
            t = _at(1, minute / 60)
            rows.append((m, seq, t, rnd.choice(["start", "stop", "offline_start", "offline_stop"]), t))
    assert all(first == pytest.approx(final) for first, final in _restated(spark, rows).values())


def _square(x, y, size, turn=1):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]][::turn]
