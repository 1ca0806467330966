"""Hand-worked alert sequences, all on one day with the reference time at 12:00."""

from datetime import datetime, timezone

import pytest

from spillway.operators import history as h
from spillway.operators import history_stats as hs
from spillway.sources.alerts import split_alerts

AS_OF = datetime(2024, 1, 1, 12, 0, tzinfo=timezone.utc)
SCHEMA = (
    "seq long, company string, monitor_id long, permit_no string, ts timestamp, alert string, "
    "received_ts timestamp"
)

CASES = {
    1: [(1, "01:00", "start"), (2, "01:30", "stop")],
    2: [(1, "01:00", "start"), (2, "01:10", " Start"), (3, "02:00", "STOP")],
    3: [(1, "01:00", "stop")],
    4: [(1, "11:00", "start")],
    5: [(1, "01:00", "start"), (2, "01:20", "Offline Start"), (3, "03:00", "offline-stop")],
    6: [(1, "10:00", "offline_start")],
    7: [(1, "01:00", "start"), (2, "01:00", "stop")],
}


def _t(hhmm):
    hh, mm = map(int, hhmm.split(":"))
    return datetime(2024, 1, 1, hh, mm, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def periods(spark):
    rows = []
    for monitor, alerts in CASES.items():
        for seq, hhmm, name in alerts:
            rows.append((seq, "co", monitor, "P", _t(hhmm), name, _t(hhmm)))
    # made-up junk and a re-delivery for the test: rejected names and an exact copy
    rows.append((9, "co", 1, "P", _t("05:00"), "heartbeat", _t("05:00")))
    rows.append((10, "co", 1, "P", _t("05:00"), "ＳＴＡＲＴ", _t("05:00")))
    rows.append((2, "co", 1, "P", _t("01:30"), "stop", _t("01:30")))
    clean, rejects = split_alerts(spark.createDataFrame(rows, SCHEMA))
    return h.state_periods(clean, AS_OF), rejects


def _minutes(periods, state):
    out = {}
    for r in periods.filter(f"state = '{state}'").collect():
        out.setdefault(r.monitor_id, []).append((r.start_ts.strftime("%H:%M"), r.duration_min, r.ongoing))
    return out


def test_discharge_periods(periods):
    got = _minutes(periods[0], "discharging")
    assert got[1] == [("01:00", 30.0, False)]
    assert got[2] == [("01:00", 60.0, False)]
    assert 3 not in got
    assert got[4] == [("11:00", 60.0, True)]
    assert got[5] == [("01:00", 20.0, False)]
    assert got[7] == [("01:00", 0.0, False)]


def test_offline_periods(periods):
    got = _minutes(periods[0], "offline")
    assert got[5] == [("01:20", 100.0, False)]
    assert got[6] == [("10:00", 120.0, True)]


def test_rejects_and_redelivery(periods):
    rej = {(r.seq, r.reason) for r in periods[1].collect()}
    assert rej == {(9, "unknown"), (10, "unknown")}


def test_close_open_intervals(periods):
    closed = h.close_open_intervals(h.tagged_periods(periods[0]), AS_OF).collect()
    assert all(r.stop_ts is not None and r.stop_ts <= AS_OF.replace(tzinfo=None) for r in closed)
    assert {r.monitor_id for r in closed if r.ongoing} == {4, 6}


def test_daily_minutes_sum_to_total(periods):
    d = h.discharge_events(periods[0])
    daily = hs.daily_discharge_minutes(d, AS_OF).groupBy("monitor_id").sum("minutes").collect()
    totals = {r.monitor_id: r.total_min for r in hs.monitor_discharge_summary(d).collect()}
    for r in daily:
        assert r["sum(minutes)"] == pytest.approx(totals[r.monitor_id])


def test_periods_cross_midnights_and_read_alerts_once(spark):
    """Days that only repeat the state before them neither begin nor end a period."""
    alerts = [
        (1, "2024-01-01 10:00", "start"), (2, "2024-01-02 09:00", "start"), (3, "2024-01-04 00:00", "start"), (4, "2024-01-04 05:00", "stop"),
        (5, "2024-01-05 01:00", "stop"), (6, "2024-01-07 02:00", "offline_start"), (7, "2024-01-07 03:00", "start"),
    ]
    when = lambda text: datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    rows = spark.createDataFrame([("co", 1, seq, when(ts), name) for seq, ts, name in alerts], "company string, monitor_id long, seq long, ts timestamp, alert string")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(len(b))
            yield b

    periods = h.state_periods(rows.mapInPandas(counted, rows.schema), when("2024-01-08"))
    got = [(r.state, r.start_seq, r.ongoing, r.duration_min) for r in periods.orderBy("start_seq").collect()]
    assert got == [("discharging", 1, False, 67 * 60), ("dry", 4, False, 69 * 60), ("offline", 6, False, 60), ("discharging", 7, True, 21 * 60)]
    assert read.value == len(alerts)
