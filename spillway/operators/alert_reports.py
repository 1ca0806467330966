"""Delivery-quality reports over the raw alert log and feed/alert agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillway.functions.timecols import minutes_between, utc_date, utc_day_number
from spillway.session import ts_lit
from spillway.sources.alerts import ALERT_KEY, earliest_deliveries

MONITOR_KEY = ["company", "monitor_id"]
LATE_AFTER_US = 3600 * 1_000_000


def _late(col_received: str = "received_ts", col_ts: str = "ts") -> F.Column:
    return (F.unix_micros(F.col(col_received)) - F.unix_micros(F.col(col_ts))) > LATE_AFTER_US


def alert_quality_report(raw_alerts: DataFrame, rejects: DataFrame, replayed: DataFrame) -> DataFrame:
    """Per monitor: rows, distinct alerts, re-deliveries, rejects, repeated starts, stray stops, late alerts.

    ``replayed`` holds the accepted alerts up to the reference time with the
    state before each (see ``history.replayed_alerts``).
    """
    per_key = raw_alerts.groupBy(*ALERT_KEY).agg(F.count(F.lit(1)).alias("_r"))
    counts = per_key.groupBy(*MONITOR_KEY).agg(
        F.sum("_r").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_alerts")
    )
    rej = rejects.groupBy(*MONITOR_KEY).agg(F.count(F.lit(1)).alias("n_rejected"))
    rep = replayed.groupBy(*MONITOR_KEY).agg(
        F.count(F.when((F.col("alert") == "start") & (F.col("prev_state") == "discharging"), True)).alias(
            "n_repeat_start"
        ),
        F.count(F.when((F.col("alert") == "stop") & (F.col("prev_state") == "dry"), True)).alias(
            "n_stray_stop"
        ),
        F.count(F.when(_late(), True)).alias("n_late"),
    )
    out = counts.join(rej, MONITOR_KEY, "left").join(rep, MONITOR_KEY, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        *MONITOR_KEY, "n_rows", "n_alerts",
        (F.col("n_rows") - F.col("n_alerts")).alias("n_redelivered"),
        F.coalesce("n_rejected", zero).alias("n_rejected"),
        F.coalesce("n_repeat_start", zero).alias("n_repeat_start"),
        F.coalesce("n_stray_stop", zero).alias("n_stray_stop"),
        F.coalesce("n_late", zero).alias("n_late"),
    )


def late_alert_report(raw_alerts: DataFrame, as_of=None) -> DataFrame:
    """Arrival delays per company and UTC day of the event, unknown alerts included."""
    first = earliest_deliveries(raw_alerts)
    delay_us = F.unix_micros(F.col("received_ts")) - F.unix_micros(F.col("ts"))
    a = ts_lit(as_of)
    return first.withColumn("day", utc_date(F.col("ts"))).groupBy("company", "day").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count(F.when(delay_us > LATE_AFTER_US, True)).alias("n_late"),
        (F.max(delay_us).cast("double") / 3.6e9).alias("max_delay_h"),
        F.count(F.when((F.col("ts") <= a) & (F.col("received_ts") > a), True)).alias("n_after_as_of"),
    )


def status_alert_agreement(latest: DataFrame, replayed: DataFrame) -> DataFrame:
    """The feed's latest state beside the state the alert log implies at the same instant.

    An as-of join: each monitor has one latest row, so joining its alerts
    and keeping those at or before the snapshot is linear in the alerts; the
    small side is broadcast by the planner when its measured size allows.
    """
    snap = latest.select(*MONITOR_KEY, "snapshot_ts", F.col("state").alias("feed_state"))
    a = replayed.select(*MONITOR_KEY, "ts", "seq", F.col("state").alias("_s"))
    j = a.join(snap.select(*MONITOR_KEY, F.col("snapshot_ts").alias("_snap")), MONITOR_KEY).filter(
        F.col("ts") <= F.col("_snap")
    )
    last = j.groupBy(*MONITOR_KEY).agg(F.max_by("_s", F.struct("ts", "seq")).alias("_as"))
    out = snap.join(last, MONITOR_KEY, "left").withColumn(
        "alert_state", F.coalesce(F.col("_as"), F.lit("dry"))
    )
    return out.select(
        *MONITOR_KEY, "snapshot_ts", "feed_state", "alert_state",
        (F.col("feed_state") == F.col("alert_state")).alias("agree"),
    )


def monitor_state_timeline(status: DataFrame, replayed: DataFrame) -> DataFrame:
    """Every poll's state beside the state that the alert log implies at that instant, and how long the feed is behind.

    Polls and alerts are put in one order per monitor and UTC day, where each
    poll takes up the latest alert before it. What a day begins with comes from
    a summary of one row per monitor and day, so a busy monitor is spread out.
    """
    changed = F.when(F.col("state") != F.col("prev_state"), F.col("ts"))
    alerts = replayed.select(*MONITOR_KEY, F.col("ts").alias("at"), F.lit(0).alias("poll"), "seq", F.col("state").alias("alert_state"), changed.alias("since"), F.lit(None).cast("string").alias("feed_state"))
    polls = status.select(
        *MONITOR_KEY, F.col("snapshot_ts").alias("at"), F.lit(1).alias("poll"), F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("string").alias("alert_state"), F.lit(None).cast("timestamp").alias("since"), F.col("state").alias("feed_state"),
    )
    rows = alerts.unionByName(polls).withColumn("day", utc_day_number(F.col("at")))
    so_far = Window.partitionBy(*MONITOR_KEY, "day").orderBy("at", "poll", "seq").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.select(*MONITOR_KEY, "day", "at", "poll", "feed_state", *(F.last(c, True).over(so_far).alias(c) for c in ("alert_state", "since"))).where("poll = 1")
    latest = F.max_by("alert_state", F.when(F.col("poll") == 0, F.struct("at", "seq")))
    before = Window.partitionBy(*MONITOR_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*MONITOR_KEY, "day").agg(latest.alias("alert_state"), F.max("since").alias("since"))
    days = days.select(*MONITOR_KEY, "day", F.last("alert_state", True).over(before).alias("old_state"), F.last("since", True).over(before).alias("old_since"))
    state, since = F.coalesce("alert_state", "old_state", F.lit("dry")), F.coalesce("since", "old_since")
    agree = F.col("feed_state") == F.col("alert_state")
    out = within.join(days, [*MONITOR_KEY, "day"]).select(*MONITOR_KEY, F.col("at").alias("snapshot_ts"), "feed_state", state.alias("alert_state"), since.alias("alert_since_ts"))
    behind = F.when(agree, 0.0).when(F.col("feed_state") != "unknown", minutes_between(F.col("alert_since_ts"), F.col("snapshot_ts")))
    return out.withColumn("agree", agree).withColumn("behind_min", behind)
