"""Monitor-level views of the status feeds: current state, history, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillway.functions.timecols import utc_day_number
from spillway.operators.ordered import with_next, with_previous
from spillway.session import ts_lit

MONITOR_KEY = ["company", "monitor_id"]
TRACKED = ["site_name", "permit_no", "x", "y", "receiving_water"]


def current_state(clean: DataFrame) -> DataFrame:
    """One row per monitor: its newest clean poll, poll count and first poll."""
    g = clean.groupBy(*MONITOR_KEY).agg(
        F.max_by(F.struct("snapshot_ts", "state", "x", "y"), F.col("snapshot_ts")).alias("_l"),
        F.count(F.lit(1)).alias("n_polls"),
        F.min("snapshot_ts").alias("first_seen_ts"),
    )
    return g.select(
        *MONITOR_KEY, "_l.snapshot_ts", "_l.state", "_l.x", "_l.y", "n_polls", "first_seen_ts"
    )


def monitor_registry(clean: DataFrame, raw_status: DataFrame, raw_alerts: DataFrame) -> DataFrame:
    attrs = clean.groupBy(*MONITOR_KEY).agg(
        F.max_by(F.struct(*TRACKED), F.col("snapshot_ts")).alias("_a")
    )
    polls = raw_status.groupBy(*MONITOR_KEY).agg(
        F.count_distinct("snapshot_ts").alias("n_polls"),
        F.min("snapshot_ts").alias("_p0"),
        F.max("snapshot_ts").alias("_p1"),
    )
    per_seq = raw_alerts.groupBy(*MONITOR_KEY, "seq").agg(F.min("ts").alias("_t0"), F.max("ts").alias("_t1"))
    alerts = per_seq.groupBy(*MONITOR_KEY).agg(
        F.count(F.lit(1)).alias("n_alerts"), F.min("_t0").alias("_a0"), F.max("_t1").alias("_a1")
    )
    keys = polls.select(*MONITOR_KEY).unionByName(alerts.select(*MONITOR_KEY)).distinct()
    j = keys.join(polls, MONITOR_KEY, "left").join(alerts, MONITOR_KEY, "left").join(attrs, MONITOR_KEY, "left")
    return j.select(
        *MONITOR_KEY,
        *[F.col(f"_a.{c}").alias(c) for c in ["permit_no", "site_name", "x", "y", "receiving_water"]],
        F.least("_p0", "_a0").alias("first_seen_ts"),
        F.greatest("_p1", "_a1").alias("last_seen_ts"),
        F.coalesce("n_polls", F.lit(0)).cast("long").alias("n_polls"),
        F.coalesce("n_alerts", F.lit(0)).cast("long").alias("n_alerts"),
    )


def _with_day(clean: DataFrame) -> DataFrame:
    return clean.withColumn("_day", utc_day_number(F.col("snapshot_ts")))


def status_state_changes(clean: DataFrame) -> DataFrame:
    p = with_previous(_with_day(clean), MONITOR_KEY, "_day", ["snapshot_ts"], ["state", "snapshot_ts"])
    first = F.col("prev_snapshot_ts").isNull()
    return p.filter(first | (F.col("state") != F.col("prev_state"))).select(
        *MONITOR_KEY, "snapshot_ts", F.when(~first, F.col("prev_state")).alias("prev_state"), "state"
    )


def site_attribute_history(clean: DataFrame) -> DataFrame:
    """Validity ranges of each monitor's tracked attributes (null equals null)."""
    p = with_previous(_with_day(clean), MONITOR_KEY, "_day", ["snapshot_ts"], [*TRACKED, "snapshot_ts"])
    changed = F.col("prev_snapshot_ts").isNull()
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    versions = p.filter(changed).select(*MONITOR_KEY, "snapshot_ts", "_day", *TRACKED)
    v = with_next(versions, MONITOR_KEY, "_day", ["snapshot_ts"], ["snapshot_ts"])
    return v.select(
        *MONITOR_KEY,
        F.col("snapshot_ts").alias("valid_from"),
        F.col("next_snapshot_ts").alias("valid_to"),
        *TRACKED,
    )


def feed_poll_coverage(raw_status: DataFrame) -> DataFrame:
    known = raw_status.groupBy("company").agg(F.count_distinct("monitor_id").alias("_known"))
    per_mon = raw_status.groupBy("company", "snapshot_ts", "monitor_id").agg(F.count(F.lit(1)).alias("_r"))
    polls = per_mon.groupBy("company", "snapshot_ts").agg(
        F.sum("_r").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_reported")
    )
    return polls.join(known, "company").select(
        "company", "snapshot_ts", "n_rows", "n_reported",
        (F.col("_known") - F.col("n_reported")).alias("n_missing"),
        (F.col("n_rows") - F.col("n_reported")).alias("n_repeated"),
    )


def silent_monitors(raw_status: DataFrame, as_of=None, k: int = 4) -> DataFrame:
    """Monitors absent from their company's last k polls although seen before.

    A company's polls are few (one per quarter hour), so ranking them per
    company is a small window; each monitor then needs only the rank of its
    own last poll: the polls after it are ``rank - 1``.
    """
    rows = raw_status.filter(F.col("snapshot_ts") <= ts_lit(as_of))
    polls = rows.select("company", "snapshot_ts").distinct()
    w = Window.partitionBy("company").orderBy(F.col("snapshot_ts").desc())
    ranked = polls.withColumn("_rank", F.row_number().over(w))
    last = rows.groupBy(*MONITOR_KEY).agg(F.max("snapshot_ts").alias("last_seen_ts"))
    j = last.join(ranked, (last.company == ranked.company) & (last.last_seen_ts == ranked.snapshot_ts)).select(
        last.company, "monitor_id", "last_seen_ts", (F.col("_rank") - 1).cast("long").alias("missed")
    )
    return j.filter(F.col("missed") >= k)


def reporting_gaps(polls: DataFrame, raw_status: DataFrame, as_of=None) -> DataFrame:
    """Unbroken runs of due polls that a monitor did not answer, and how many of them no monitor answered.

    A status row answers its company's earliest due poll at or after its
    snapshot. Windows over a company hold its poll times only, whatever the
    number of monitors; windows over a monitor hold one row per answered poll.
    """
    due = polls.where(F.col("due_ts") <= ts_lit(as_of)).select("company", "due_ts").distinct()
    in_time = Window.partitionBy("company").orderBy("ts")
    times = due.select("company", F.col("due_ts").alias("ts"), "due_ts").unionByName(
        raw_status.select("company", F.col("snapshot_ts").alias("ts")).distinct(), allowMissingColumns=True
    )
    answers = (
        times.withColumn("answered", F.min("due_ts").over(in_time.rangeBetween(Window.currentRow, Window.unboundedFollowing)))
        .where("due_ts is null and answered is not null")
        .select("company", F.col("ts").alias("snapshot_ts"), F.col("answered").alias("due_ts"))
    )
    in_order = Window.partitionBy("company").orderBy("due_ts")
    numbered = (
        due.join(answers.select("company", "due_ts", F.lit(0).alias("silent")).distinct(), ["company", "due_ts"], "left")
        .withColumn("number", F.row_number().over(in_order))
        .withColumn("silent_so_far", F.sum(F.coalesce("silent", F.lit(1))).over(in_order))
        .drop("silent")
    )
    # every monitor ends with a number past the last poll, so that its last gap is closed too
    past = numbered.groupBy("company").agg((F.max("number") + 1).alias("number"))
    answered = raw_status.join(answers, ["company", "snapshot_ts"]).join(numbered, ["company", "due_ts"])
    marks = answered.select("company", "monitor_id", "number").distinct().unionByName(
        raw_status.select("company", "monitor_id").distinct().join(past, "company")
    )
    before = F.lag("number", 1, 0).over(Window.partitionBy("company", "monitor_id").orderBy("number"))
    gaps = marks.withColumn("first", before + 1).withColumn("last", F.col("number") - 1).where("first <= last").drop("number")
    starts = numbered.select("company", F.col("number").alias("first"), F.col("due_ts").alias("gap_start_ts"),
                             F.lag("silent_so_far", 1, 0).over(in_order).alias("_before"))
    ends = numbered.select("company", F.col("number").alias("last"), F.col("due_ts").alias("gap_end_ts"), "silent_so_far")
    return gaps.join(starts, ["company", "first"]).join(ends, ["company", "last"]).select(
        "company", "monitor_id", "gap_start_ts", "gap_end_ts",
        (F.col("last") - F.col("first") + 1).cast("long").alias("n_missed"),
        (F.col("silent_so_far") - F.col("_before")).cast("long").alias("n_feed_silent"),
    )
