"""Tables that one job derives for several products."""

from datetime import datetime, timezone

from spillway.plans.inputs import Inputs
from spillway.sources.tables import SCHEMAS


def test_latest_status_comes_from_the_stored_clean_table(spark, tmp_root, monkeypatch):
    at = lambda hour: datetime(2024, 1, 1, hour, tzinfo=timezone.utc)
    polls = [("co", 1, "P", "Site", 1.0, 2.0, state, None, None, None, at(hour)) for hour, state in [(1, "discharging"), (2, "dry"), (3, "offline")]]
    spark.createDataFrame(polls, SCHEMAS["edm_status"]).write.parquet(f"{tmp_root}/edm_status.parquet")
    spark.createDataFrame([("co", "Company", "words", True, True)], SCHEMAS["water_companies"]).write.parquet(f"{tmp_root}/water_companies.parquet")
    inp = Inputs(spark, tmp_root)
    assert inp.status_clean.count() == 3
    monkeypatch.setattr(inp, "status_rows", None)  # the polls are not read again
    assert [(r.monitor_id, r.snapshot_ts.hour) for r in inp.latest(at(2)).collect()] == [(1, 2)]
