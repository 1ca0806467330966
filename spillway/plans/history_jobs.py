"""Alert-history and monitor queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.operators import alert_reports as ar
from spillway.operators import history as h
from spillway.operators import history_stats as hs
from spillway.operators import monitors as mon
from spillway.operators import restatement, spill_counting
from spillway.functions.timecols import utc_date
from spillway.plans.inputs import Inputs
from spillway.plans.publish import publish_root
from spillway.session import ts_lit
from spillway.sources.alerts import CLEAN_ALERT_COLUMNS
from spillway.sources.status import CLEAN_STATUS_COLUMNS, status_quarantine


def _periods(inp: Inputs, as_of) -> DataFrame:
    return h.state_periods(inp.alert_rows, as_of)


def _discharges(inp: Inputs, as_of) -> DataFrame:
    return h.discharge_events(_periods(inp, as_of))


def alert_log_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Clean alert table: one row per key, earliest delivery, known alert names.

    Writes the clean table (partitioned by company) and the quarantine of
    rejected alerts, and returns the stored clean table.
    """
    inp = Inputs(spark, root)
    out = publish_root(spark, out_root)
    inp.alerts_clean.write.mode("overwrite").partitionBy("company").parquet(f"{out}/alerts_clean")
    inp.alerts_rejected.write.mode("overwrite").partitionBy("company").parquet(f"{out}/alerts_quarantine")
    return spark.read.parquet(f"{out}/alerts_clean").select(*CLEAN_ALERT_COLUMNS)


def alert_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Alert keys whose earliest delivery has an unknown, empty or null name."""
    return Inputs(spark, root).alerts_rejected


def status_feed_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Clean status table of the active companies.

    Writes the clean table (partitioned by company and UTC day of the poll)
    and the quarantine of rows with an unknown state or no position, and
    returns the stored clean table.
    """
    inp = Inputs(spark, root)
    out = publish_root(spark, out_root)
    clean = inp.status_clean.withColumn("day", utc_date(F.col("snapshot_ts")))
    clean.write.mode("overwrite").partitionBy("company", "day").parquet(f"{out}/status_clean")
    status_quarantine(inp.status_clean).write.mode("overwrite").parquet(f"{out}/status_quarantine")
    return spark.read.parquet(f"{out}/status_clean").select(*CLEAN_STATUS_COLUMNS)


def discharge_events(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One row per discharge period of each monitor."""
    return _discharges(Inputs(spark, root), as_of)


def offline_periods(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One row per period in which a monitor reported itself offline."""
    return h.offline_periods(_periods(Inputs(spark, root), as_of))


def reporting_gaps(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Runs of scheduled polls in which a monitor did not report, telling a silent monitor from a silent feed."""
    inp = Inputs(spark, root)
    return mon.reporting_gaps(inp.table("feed_polls"), inp.table("edm_status"), as_of)


def tagged_periods(inp: Inputs, as_of=None) -> DataFrame:
    return h.tagged_periods(_periods(inp, as_of))


def event_durations(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Minutes of every discharge and offline period, to as_of while ongoing."""
    return h.event_durations(tagged_periods(Inputs(spark, root), as_of))


def close_open_intervals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Periods with the stop time of ongoing ones filled with as_of."""
    return h.close_open_intervals(tagged_periods(Inputs(spark, root), as_of), as_of)


def monitor_discharge_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per monitor: number, total and longest discharge over the whole history."""
    return hs.monitor_discharge_summary(_discharges(Inputs(spark, root), as_of))


def daily_discharge_minutes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Discharge minutes per monitor and UTC day, periods split at midnight."""
    return hs.daily_discharge_minutes(_discharges(Inputs(spark, root), as_of), as_of)


def company_daily_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per company and UTC day: monitors discharging, hours and starts."""
    return hs.company_daily_summary(
        hs.daily_discharge_minutes(_discharges(Inputs(spark, root), as_of), as_of)
    )


def monitor_offline_share(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Share of the observation window each monitor spent offline and discharging."""
    return hs.monitor_offline_share(tagged_periods(Inputs(spark, root), as_of), as_of)


def concurrent_discharges_peak(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per company and UTC day, the most monitors discharging at one instant."""
    return hs.concurrent_discharges_peak(_discharges(Inputs(spark, root), as_of), as_of)


def top_discharging_monitors(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Ten monitors per company with most discharge in the 30 days before as_of."""
    return hs.top_discharging_monitors(_discharges(Inputs(spark, root), as_of), as_of)


def cumulative_discharge_hours(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Running total of discharge hours per monitor in start order."""
    return hs.cumulative_discharge_hours(_discharges(Inputs(spark, root), as_of))


def discharge_gap_stats(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per monitor: dry gaps between discharges (count, shortest, mean hours)."""
    return hs.discharge_gap_stats(_discharges(Inputs(spark, root), as_of))


def spill_start_hour_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Discharge starts and hours over the 24 UTC hours, per company."""
    return hs.spill_start_hour_profile(_discharges(Inputs(spark, root), as_of), as_of)


def rolling_30d_spill_count(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per monitor and day, discharges started in the trailing 30 days."""
    return hs.rolling_30d_spill_count(_discharges(Inputs(spark, root), as_of), as_of)


def receiving_water_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per receiving watercourse: monitors, discharges and hours."""
    inp = Inputs(spark, root)
    return hs.receiving_water_summary(inp.latest(as_of), _discharges(inp, as_of))


def approx_duration_quantiles(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Approximate median, 90th and 99th percentile discharge duration per company."""
    return hs.approx_duration_quantiles(_discharges(Inputs(spark, root), as_of))


def approx_daily_spilling_monitors(spark: SparkSession, root: str) -> DataFrame:
    """Monitors raising a start alert per company and UTC day."""
    return hs.daily_spilling_monitors(Inputs(spark, root).alert_rows)


def alert_quality_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per monitor: delivery and sequence problems in its alert log."""
    inp = Inputs(spark, root)
    return ar.alert_quality_report(
        inp.table("edm_alerts"), inp.alerts_rejected, h.replayed_alerts(inp.alerts_clean, as_of)
    )


def late_alert_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How late alerts arrive, per company and UTC day of the event."""
    return ar.late_alert_report(Inputs(spark, root).table("edm_alerts"), as_of)


def status_alert_agreement(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest feed state against the state the alert log implies at that time."""
    inp = Inputs(spark, root)
    return ar.status_alert_agreement(
        inp.latest(as_of), h.replayed_alerts(inp.alert_rows, as_of)
    )


def monitor_state_timeline(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every poll's state against the state the alert log implies at that time, and how far the feed is behind."""
    inp = Inputs(spark, root)
    polls = inp.status_rows.where(F.col("snapshot_ts") <= ts_lit(as_of))
    return ar.monitor_state_timeline(polls, h.replayed_alerts(inp.alert_rows, as_of))


def annual_spill_return(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per monitor and year: spills by the 12/24-hour count, and hours of discharge."""
    return spill_counting.annual_spill_return(_discharges(Inputs(spark, root), as_of), as_of)


def discharge_restatement(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per company and day: discharge hours as known at the day's end, and as known now."""
    inp = Inputs(spark, root)
    daily = hs.company_daily_summary(hs.daily_discharge_minutes(h.discharge_events(h.state_periods(inp.alerts_clean, as_of)), as_of))
    return restatement.discharge_restatement(inp.alerts_clean, daily, as_of)


def current_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One row per monitor: its newest clean poll (the upserted current-state table)."""
    return mon.current_state(Inputs(spark, root).status_rows)


def monitor_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every monitor seen in the feeds or alerts, with latest attributes and activity."""
    inp = Inputs(spark, root)
    return mon.monitor_registry(inp.status_clean, inp.table("edm_status"), inp.table("edm_alerts"))


def status_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change log of monitor states between successive polls."""
    return mon.status_state_changes(Inputs(spark, root).status_rows)


def site_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity ranges of each monitor's name, permit, position and receiving water."""
    return mon.site_attribute_history(Inputs(spark, root).status_rows)


def feed_poll_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per company and poll: monitors reported, missed and repeated."""
    return mon.feed_poll_coverage(Inputs(spark, root).table("edm_status"))


def silent_monitor_alarm(spark: SparkSession, root: str, as_of=None, k: int = 4) -> DataFrame:
    """Monitors missing from their company's last k polls."""
    return mon.silent_monitors(Inputs(spark, root).table("edm_status"), as_of, k)
