"""Statistics over discharge and offline periods.

Periods are split by UTC day or hour with generated sequences (one row per
day a period touches), never by joining to a calendar; per-key orderings use
the day-bucketed helpers of ``ordered`` so a hot monitor is spread out.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillway.functions.clean import strip_ws
from spillway.functions.timecols import utc_date, utc_day_number
from spillway.operators.ordered import with_next, with_running_totals
from spillway.session import as_utc, ts_lit

MONITOR_KEY = ["company", "monitor_id"]
US_PER_DAY = 86400 * 1_000_000
US_PER_HOUR = 3600 * 1_000_000
US_PER_MIN = 60 * 1_000_000


def _us(col: F.Column) -> F.Column:
    return F.unix_micros(col)


def _end(as_of) -> F.Column:
    return F.coalesce(F.col("stop_ts"), ts_lit(as_of))


def monitor_discharge_summary(discharges: DataFrame) -> DataFrame:
    last = F.max_by(F.col("ongoing"), F.struct("start_ts", "start_seq"))
    return discharges.groupBy(*MONITOR_KEY).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("duration_min").alias("total_min"),
        F.max("duration_min").alias("longest_min"),
        F.min("start_ts").alias("first_start_ts"),
        F.max("start_ts").alias("last_start_ts"),
        last.alias("ongoing"),
    )


def _day_pieces(periods: DataFrame, as_of) -> DataFrame:
    """One row per period and UTC day it touches, with the overlap in microseconds."""
    s, e = _us(F.col("start_ts")), _us(_end(as_of))
    d0 = F.floor(s / US_PER_DAY)
    d1 = F.floor(e / US_PER_DAY)
    p = periods.select("*", s.alias("_s"), e.alias("_e"), F.explode(F.sequence(d0, d1)).alias("_d"))
    lo = F.greatest(F.col("_s"), F.col("_d") * US_PER_DAY)
    hi = F.least(F.col("_e"), (F.col("_d") + 1) * US_PER_DAY)
    return p.withColumn("_ov", F.greatest(hi - lo, F.lit(0))).withColumn(
        "_started", (F.col("_d") == d0).cast("long")
    )


def daily_discharge_minutes(discharges: DataFrame, as_of=None) -> DataFrame:
    p = _day_pieces(discharges, as_of)
    g = p.groupBy(*MONITOR_KEY, "_d").agg(
        (F.sum("_ov").cast("double") / US_PER_MIN).alias("minutes"),
        F.sum("_started").alias("n_started"),
    )
    return g.filter((F.col("minutes") > 0) | (F.col("n_started") > 0)).select(
        *MONITOR_KEY, F.date_from_unix_date(F.col("_d").cast("int")).alias("day"), "minutes", "n_started"
    )


def company_daily_summary(daily: DataFrame) -> DataFrame:
    return daily.groupBy("company", "day").agg(
        F.count(F.when(F.col("minutes") > 0, True)).alias("n_monitors"),
        (F.sum("minutes") / 60.0).alias("total_hours"),
        F.sum("n_started").cast("long").alias("n_started"),
    )


def _clipped_minutes(lo_us: int, hi_us: int, as_of) -> F.Column:
    s = F.greatest(_us(F.col("start_ts")), F.lit(lo_us))
    e = F.least(_us(_end(as_of)), F.lit(hi_us))
    return F.greatest(e - s, F.lit(0)).cast("double") / US_PER_MIN


def monitor_offline_share(
    tagged: DataFrame, as_of=None, window_start: datetime | str = "2023-07-01T00:00:00+00:00"
) -> DataFrame:
    lo = int(as_utc(window_start).timestamp() * 1_000_000)
    hi = int(as_utc(as_of).timestamp() * 1_000_000)
    win_min = (hi - lo) / US_PER_MIN
    m = tagged.withColumn("_m", _clipped_minutes(lo, hi, as_of))
    g = m.groupBy(*MONITOR_KEY).agg(
        F.sum(F.when(F.col("kind") == "offline", F.col("_m")).otherwise(0.0)).alias("offline_min"),
        F.sum(F.when(F.col("kind") == "discharge", F.col("_m")).otherwise(0.0)).alias("discharge_min"),
    )
    return g.select(
        *MONITOR_KEY, "offline_min", "discharge_min",
        (F.col("offline_min") / F.lit(win_min)).alias("offline_share"),
        (F.col("discharge_min") / F.lit(win_min)).alias("discharge_share"),
    )


def concurrent_discharges_peak(discharges: DataFrame, as_of=None) -> DataFrame:
    """Largest number of a company's periods covering one instant, per UTC day.

    Periods are cut at midnight, so each (company, day) is an independent
    sweep over its own +1/-1 events. They are summed per instant first: periods
    are half-open, and the sweep then holds one row per second of a day at most.
    """
    p = _day_pieces(discharges.filter(F.col("start_ts") < _end(as_of)), as_of).filter(F.col("_ov") > 0)
    lo = F.greatest(F.col("_s"), F.col("_d") * US_PER_DAY)
    hi = F.least(F.col("_e"), (F.col("_d") + 1) * US_PER_DAY)
    ev = p.select(
        "company", "_d",
        F.explode(
            F.array(
                F.struct(lo.alias("t"), F.lit(1).alias("delta")),
                F.struct(hi.alias("t"), F.lit(-1).alias("delta")),
            )
        ).alias("_ev"),
    ).groupBy("company", "_d", F.col("_ev.t").alias("t")).agg(F.sum("_ev.delta").alias("delta"))
    w = Window.partitionBy("company", "_d").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("n", F.sum("delta").over(w))
    g = ev.groupBy("company", "_d").agg(
        F.max("n").alias("peak"),
        F.min_by(F.col("t"), F.struct((-F.col("n")).alias("k"), F.col("t"))).alias("_t"),
    )
    return g.select(
        "company",
        F.date_from_unix_date(F.col("_d").cast("int")).alias("day"),
        F.col("peak").cast("long").alias("peak"),
        F.timestamp_micros(F.col("_t")).alias("peak_ts"),
    )


def top_discharging_monitors(discharges: DataFrame, as_of=None, days: int = 30, k: int = 10) -> DataFrame:
    """The k monitors per company with most discharge in the window [as_of - days, as_of).

    The filter on the row number lets Spark keep only the top k per
    partition before the shuffle (window group limit).
    """
    hi = as_utc(as_of)
    lo = hi - timedelta(days=days)
    m = discharges.withColumn(
        "_m", _clipped_minutes(int(lo.timestamp() * 1e6), int(hi.timestamp() * 1e6), as_of)
    )
    per = m.groupBy(*MONITOR_KEY).agg(F.sum("_m").alias("minutes")).filter(F.col("minutes") > 0)
    w = Window.partitionBy("company").orderBy(F.col("minutes").desc(), F.col("monitor_id").asc())
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "company", F.col("rank").cast("int"), "monitor_id", "minutes"
    )


def cumulative_discharge_hours(discharges: DataFrame) -> DataFrame:
    d = discharges.withColumn("_day", utc_day_number(F.col("start_ts"))).withColumn(
        "_h", F.col("duration_min") / 60.0
    )
    r = with_running_totals(d, MONITOR_KEY, "_day", ["start_ts", "start_seq"], "_h", "cum_hours", "event_no")
    return r.select(*MONITOR_KEY, "start_seq", "event_no", "cum_hours")


def discharge_gap_stats(discharges: DataFrame) -> DataFrame:
    d = discharges.withColumn("_day", utc_day_number(F.col("start_ts")))
    n = with_next(d, MONITOR_KEY, "_day", ["start_ts", "start_seq"], ["start_ts"])
    gaps = n.filter(F.col("next_start_ts").isNotNull() & F.col("stop_ts").isNotNull()).withColumn(
        "_g", (_us(F.col("next_start_ts")) - _us(F.col("stop_ts"))).cast("double") / US_PER_HOUR
    )
    return gaps.groupBy(*MONITOR_KEY).agg(
        F.count(F.lit(1)).alias("n_gaps"), F.min("_g").alias("min_gap_h"), F.avg("_g").alias("mean_gap_h")
    )


def spill_start_hour_profile(discharges: DataFrame, as_of=None) -> DataFrame:
    """Starts and discharge hours per UTC hour of day, all 24 hours per company.

    The time a period [s, e) spends in hour h over all days is C_h(e) - C_h(s)
    with C_h(t) = whole days before t plus the part of hour h already passed
    on t's own day, so each period yields exactly 24 rows.
    """
    s, e = _us(F.col("start_ts")), _us(_end(as_of))

    def cum(t: F.Column, h: F.Column) -> F.Column:
        day = F.floor(t / US_PER_DAY)
        into = t - day * US_PER_DAY
        part = F.least(F.greatest(into - h * US_PER_HOUR, F.lit(0)), F.lit(US_PER_HOUR))
        return day * US_PER_HOUR + part

    p = discharges.select(
        "company", s.alias("_s"), e.alias("_e"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    h = F.col("hour")
    start_hour = F.floor(F.pmod(F.col("_s"), F.lit(US_PER_DAY)) / US_PER_HOUR)
    p = p.withColumn("_ov", cum(F.col("_e"), h) - cum(F.col("_s"), h)).withColumn(
        "_st", (start_hour == h).cast("long")
    )
    return p.groupBy("company", "hour").agg(
        F.sum("_st").alias("n_started"),
        (F.sum("_ov").cast("double") / US_PER_HOUR).alias("hours_discharging"),
    ).select("company", F.col("hour").cast("int"), "n_started", "hours_discharging")


def rolling_30d_spill_count(discharges: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per monitor and day (first start day to the day before as_of): starts in the trailing window."""
    last_day = int(as_utc(as_of).timestamp() // 86400) - 1
    d = discharges.withColumn("_d", utc_day_number(F.col("start_ts")))
    daily = d.groupBy(*MONITOR_KEY, "_d").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("duration_min").alias("_m")
    )
    span = daily.groupBy(*MONITOR_KEY).agg(F.min("_d").alias("_first")).filter(
        F.col("_first") <= last_day
    )
    grid = span.select(*MONITOR_KEY, F.explode(F.sequence(F.col("_first"), F.lit(last_day))).alias("_d"))
    g = grid.join(daily, [*MONITOR_KEY, "_d"], "left")
    w = Window.partitionBy(*MONITOR_KEY).orderBy("_d").rangeBetween(-(days - 1), 0)
    return g.select(
        *MONITOR_KEY,
        F.date_from_unix_date(F.col("_d")).alias("day"),
        F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("long").alias("n_30d"),
        F.coalesce(F.sum("_m").over(w), F.lit(0.0)).alias("minutes_30d"),
    )


def receiving_water_summary(latest: DataFrame, discharges: DataFrame) -> DataFrame:
    rw = strip_ws(F.col("receiving_water"))
    mon = latest.select(
        *MONITOR_KEY,
        F.when(F.col("receiving_water").isNull() | (rw == ""), F.lit("unknown")).otherwise(rw).alias(
            "receiving_water"
        ),
    )
    per = discharges.groupBy(*MONITOR_KEY).agg(
        F.count(F.lit(1)).alias("_n"), (F.sum("duration_min") / 60.0).alias("_h")
    )
    j = mon.join(per, MONITOR_KEY, "left")
    return j.groupBy("company", "receiving_water").agg(
        F.count(F.lit(1)).alias("n_monitors"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_events"),
        F.coalesce(F.sum("_h"), F.lit(0.0)).alias("total_hours"),
    )


def approx_duration_quantiles(discharges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of duration per company (rank error about 1/accuracy)."""
    q = F.percentile_approx("duration_min", [0.5, 0.9, 0.99], accuracy)
    g = discharges.groupBy("company").agg(F.count(F.lit(1)).alias("n_events"), q.alias("_q"))
    return g.select(
        "company", "n_events",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def daily_spilling_monitors(clean_alerts: DataFrame) -> DataFrame:
    """Distinct monitors raising a start alert per company and UTC day, and the alert count.

    The distinct count is taken over (company, day, monitor) groups made by
    a two-phase aggregation; they are few next to the alerts themselves.
    """
    s = clean_alerts.filter(F.col("alert") == "start").withColumn("day", utc_date(F.col("ts")))
    per = s.groupBy("company", "day", "monitor_id").agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy("company", "day").agg(
        F.count(F.lit(1)).alias("n_monitors"), F.sum("_n").cast("long").alias("n_alerts")
    )
