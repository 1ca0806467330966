"""Work on long alert and status logs: few rows are moved, and no task gets all of them."""

from datetime import datetime, timedelta, timezone
from spillway.operators import history as h
from spillway.sources.status import latest_candidates

START = datetime(2023, 10, 1, 12, tzinfo=timezone.utc)


def test_only_polls_that_may_be_the_latest_are_resolved(spark):
    """Monitor 2 stopped reporting early; monitor 3 belongs to a company that is not active."""
    polls = [("co", m, START + timedelta(hours=n)) for m, last in ((1, 50), (2, 20)) for n in range(last + 1)] + [("old", 3, START)]
    status = spark.createDataFrame(polls, "company string, monitor_id long, snapshot_ts timestamp")
    companies = spark.createDataFrame([("co", True), ("old", False)], "company string, active boolean")
    found = {(r.monitor_id, r.snapshot_ts.astimezone(timezone.utc)) for r in latest_candidates(status, companies, START + timedelta(hours=40)).collect()}
    assert found == {(1, START + timedelta(hours=40)), (2, START + timedelta(hours=20))}


def test_daily_alerts_are_summed_up_in_few_spans(spark):
    """One alert a day for 80 days; every 30th day the other way round."""
    names = ["stop" if n % 30 == 29 else "start" for n in range(80)]
    rows = spark.createDataFrame([("co", 1, n, START + timedelta(days=n), name) for n, name in enumerate(names)], "company string, monitor_id long, seq long, ts timestamp, alert string")
    assert h._alert_states(rows, None).select("_span").distinct().count() <= 11
    periods = h.state_periods(rows, START + timedelta(days=80)).orderBy("start_seq").collect()
    assert [(r.state, r.start_seq, r.duration_min) for r in periods] == [
        ("discharging", 0, 29 * 1440), ("dry", 29, 1440), ("discharging", 30, 29 * 1440), ("dry", 59, 1440), ("discharging", 60, 20 * 1440)
    ]
