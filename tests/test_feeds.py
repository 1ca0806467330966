"""Differently shaped feeds give one clean status table."""

from datetime import datetime, timezone

from spillway.sources.feeds import union_feeds
from spillway.sources.status import status_feed_ingest

SNAP = datetime(2024, 1, 29, 23, 45, tzinfo=timezone.utc)


def test_two_feed_shapes_one_table(spark):
    # made-up feeds for the test: one with words and one with numeric codes
    words = spark.createDataFrame(
        [(1, "Site A ", "Discharging", 450000.0, 200000.0, SNAP)],
        "Id long, Name string, Status string, E double, N double, Polled timestamp",
    )
    codes = spark.createDataFrame(
        [("7", "B\tSite", 1.0, SNAP, "P-7")],
        "site string, label string, code double, at timestamp, permit string",
    )
    mappings = {
        "alpha": {"monitor_id": "Id", "site_name": "Name", "state": "Status", "x": "E", "y": "N",
                  "snapshot_ts": "Polled"},
        "beta": {"monitor_id": "site", "site_name": "label", "state": "cast(code as string)",
                 "snapshot_ts": "at", "permit_no": "permit"},
    }
    feeds = union_feeds({"alpha": words, "beta": codes}, mappings)
    companies = spark.createDataFrame(
        [("alpha", "A", "words", True, True), ("beta", "B", "codes", True, True)],
        "company string, display_name string, status_format string, in_global_marker boolean, active boolean",
    )
    rows = {r.company: r for r in status_feed_ingest(feeds, companies).collect()}
    assert rows["alpha"].state == rows["beta"].state == "discharging"
    assert rows["alpha"].site_name == "Site A" and rows["beta"].site_name == "B Site"
    assert rows["beta"].monitor_id == 7 and rows["beta"].x is None and rows["beta"].permit_no == "P-7"
