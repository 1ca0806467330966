"""Discharge and offline periods from the alert log.

Replaying a monitor's accepted alerts in (ts, seq) order: ``start`` sets
discharging, ``offline_start`` sets offline, ``stop`` and ``offline_stop``
set dry, and a monitor begins dry. A period opens at an alert that changes
the state and lasts until the next alert that changes it; repeats change
nothing. The state an alert sets depends on the alert alone, so the replay
needs only the previous alert's state and the next change. Both are looked up
within spans of a few days of each monitor; one row per monitor and span tells
what crosses from one to the next (see ``ordered``), instead of a sequential scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillway.functions.timecols import minutes_between, utc_day_number
from spillway.operators.ordered import with_previous
from spillway.session import dealt_out, materialize, ts_lit
from spillway.sources.alerts import with_alert_state

MONITOR_KEY = ["company", "monitor_id"]
PERIOD_COLUMNS = ["company", "monitor_id", "start_seq", "start_ts", "stop_ts", "ongoing", "duration_min"]
KIND_COLUMNS = ["kind", *PERIOD_COLUMNS]
# Most monitors raise one or two alerts a day: days on their own would have nearly as many rows as alerts.
SPAN_DAYS = 8


def _alert_states(clean_alerts: DataFrame, as_of: datetime | str | None) -> DataFrame:
    """Accepted alerts up to as_of with the state each sets and its span of days."""
    return with_alert_state(clean_alerts).filter(F.col("ts") <= ts_lit(as_of)).withColumn(
        "_span", F.floor(utc_day_number(F.col("ts")) / SPAN_DAYS)
    )


def replayed_alerts(clean_alerts: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Accepted alerts up to as_of with the state each sets and the state before it."""
    a = with_previous(_alert_states(clean_alerts, as_of), MONITOR_KEY, "_span", ["ts", "seq"], ["state"])
    return a.withColumn("prev_state", F.coalesce(F.col("prev_state"), F.lit("dry")))


def state_periods(clean_alerts: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Every period of every state: (company, monitor_id, state, start_seq, start_ts, stop_ts, ongoing, duration_min).

    The alerts are read once: a span's first alert and the changes after it are
    stored, and all that crosses its end comes from these rows.
    """
    span = Window.partitionBy("monitor_id", "_span", "company").orderBy("ts", "seq")
    alerts = dealt_out(_alert_states(clean_alerts, as_of).select(*MONITOR_KEY, "_span", "seq", "ts", "state"), *MONITOR_KEY, "_span")
    alerts = alerts.select("*", F.lag("state").over(span).alias("before"))
    turns = materialize(alerts.where("before is null or before <> state").withColumn("next_ts", F.lead("ts").over(span)))
    first, last = F.col("before").isNull(), F.col("next_ts").isNull()
    spans = turns.groupBy(*MONITOR_KEY, "_span").agg(
        F.max(F.when(first, F.col("state"))).alias("first_state"), F.max(F.when(last, F.col("state"))).alias("last_state"),
        F.max(F.when(first, F.col("ts"))).alias("first_ts"), F.max(F.when(first, F.col("next_ts"))).alias("second_ts"),
    )
    onward = Window.partitionBy(*MONITOR_KEY).orderBy("_span")
    later = Window.partitionBy(*MONITOR_KEY).orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("at_start", F.coalesce(F.lag("last_state").over(onward), F.lit("dry")))
    spans = spans.withColumn("change_ts", F.when(F.col("first_state") != F.col("at_start"), F.col("first_ts")).otherwise(F.col("second_ts")))
    spans = spans.select(*MONITOR_KEY, "_span", "at_start", F.last("change_ts", ignorenulls=True).over(later).alias("later_ts"))
    changes = turns.join(spans, [*MONITOR_KEY, "_span"]).where(~first | (F.col("state") != F.col("at_start")))
    changes = changes.withColumn("next_ts", F.coalesce("next_ts", "later_ts"))
    end = F.coalesce(F.col("next_ts"), ts_lit(as_of))
    return changes.select(
        "company", "monitor_id", "state",
        F.col("seq").alias("start_seq"),
        F.col("ts").alias("start_ts"),
        F.col("next_ts").alias("stop_ts"),
        F.col("next_ts").isNull().alias("ongoing"),
        minutes_between(F.col("ts"), end).alias("duration_min"),
    )


def discharge_events(periods: DataFrame) -> DataFrame:
    return periods.filter(F.col("state") == "discharging").select(*PERIOD_COLUMNS)


def offline_periods(periods: DataFrame) -> DataFrame:
    return periods.filter(F.col("state") == "offline").select(*PERIOD_COLUMNS)


def tagged_periods(periods: DataFrame) -> DataFrame:
    """Discharge and offline periods in one table, tagged by ``kind``."""
    kind = F.when(F.col("state") == "discharging", F.lit("discharge")).otherwise(F.lit("offline"))
    return periods.filter(F.col("state").isin("discharging", "offline")).select(
        kind.alias("kind"), *PERIOD_COLUMNS
    )


def event_durations(tagged: DataFrame) -> DataFrame:
    return tagged.select("kind", "company", "monitor_id", "start_seq", "duration_min")


def close_open_intervals(tagged: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Fill the missing stop time of ongoing periods with as_of, touching nothing else."""
    return tagged.withColumn("stop_ts", F.coalesce(F.col("stop_ts"), ts_lit(as_of))).select(
        *KIND_COLUMNS
    )


def period_end(as_of: datetime | str | None = None) -> F.Column:
    """The end of a period: its stop, or as_of while ongoing."""
    return F.coalesce(F.col("stop_ts"), ts_lit(as_of))
