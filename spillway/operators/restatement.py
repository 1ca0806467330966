"""Each day's discharge hours as known when the day ended, beside those known now.

An alert sets a state on its own, whatever came before. What was known of a day
therefore needs only the alerts of that day which had arrived by its end, and the
latest earlier alert that had arrived by then. The first are replayed within their
day; the second is a running maximum over one row per monitor and day. The log is
read once, not once for every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillway.operators.history_stats import US_PER_DAY, US_PER_HOUR
from spillway.session import as_utc
from spillway.sources.alerts import with_alert_state

MONITOR_KEY = ["company", "monitor_id"]


def hours_when_published(clean_alerts: DataFrame, as_of=None) -> DataFrame:
    """(company, day, first_hours) for every whole day before as_of with known discharge."""
    last_day = int(as_utc(as_of).timestamp() // 86400) - 1
    t = F.unix_micros("ts")
    alerts = with_alert_state(clean_alerts).select(
        *MONITOR_KEY, "seq", "state", t.alias("t"), F.floor(t / US_PER_DAY).alias("day"),
        (F.ceil(F.unix_micros("received_ts") / US_PER_DAY) - 1).alias("known"),  # the first day that ended with the alert at hand
    ).where(F.col("day") <= last_day)
    wet = F.col("state") == "discharging"
    end = (F.col("day") + 1) * US_PER_DAY

    line = Window.partitionBy(*MONITOR_KEY, "day").orderBy("t", "seq")
    own = alerts.where("known <= day").withColumn("until", F.coalesce(F.lead("t").over(line), end))
    own = own.groupBy(*MONITOR_KEY, "day").agg(F.sum(F.when(wet, F.col("until") - F.col("t")).otherwise(0)).alias("within"), F.min("t").alias("first"))

    # an alert decides how later days begin, from the day after its own or the one it arrived in
    newest = alerts.groupBy(*MONITOR_KEY, F.greatest(F.col("day") + 1, "known").alias("day")).agg(F.max(F.struct("t", "seq", "state")).alias("newest"))
    days = Window.partitionBy(*MONITOR_KEY).orderBy("day")
    begun = newest.select(*MONITOR_KEY, "day", F.max("newest").over(days).alias("newest"), F.coalesce(F.lead("day").over(days) - 1, F.lit(last_day)).alias("upto"))
    upto = F.least("upto", F.lit(last_day))
    carried = begun.where((F.col("newest.state") == "discharging") & (F.col("day") <= upto)).select(*MONITOR_KEY, F.explode(F.sequence("day", upto)).alias("day"), F.lit(True).alias("carried"))

    before = F.when(F.col("carried"), F.coalesce("first", end) - F.col("day") * US_PER_DAY).otherwise(0)
    known = own.join(carried, [*MONITOR_KEY, "day"], "full").withColumn("wet", F.coalesce("within", F.lit(0)) + before)
    return known.groupBy("company", F.date_from_unix_date(F.col("day").cast("int")).alias("day")).agg((F.sum("wet") / US_PER_HOUR).alias("first_hours"))


def discharge_restatement(clean_alerts: DataFrame, company_daily: DataFrame, as_of=None) -> DataFrame:
    """Per company and whole day: hours published at its end and hours known now, where either is positive."""
    day_end = F.unix_date(F.date_add("day", 1)) * 86400
    final = company_daily.where(day_end <= int(as_utc(as_of).timestamp())).select("company", "day", F.col("total_hours").alias("final_hours"))
    both = hours_when_published(clean_alerts, as_of).join(final, ["company", "day"], "full")
    zero = F.lit(0.0)
    return both.select("company", "day", F.coalesce("first_hours", zero).alias("first_hours"), F.coalesce("final_hours", zero).alias("final_hours")).where("first_hours > 0 or final_hours > 0")
