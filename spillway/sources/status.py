"""Status feeds: one clean status table for all companies, and the latest view.

The feeds land as rows of ``edm_status`` (words or codes vocabularies, dirty
padding, repeated and missing polls). Cleaning is per row; resolving repeats
is one aggregation on (company, monitor_id, snapshot_ts) whose groups are at
most a handful of rows, so it never concentrates a hot monitor in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.functions.clean import clean_position, collapse_ws, normalize_state
from spillway.session import ts_lit

STATUS_KEY = ["company", "monitor_id", "snapshot_ts"]
MONITOR_KEY = ["company", "monitor_id"]
LATEST_GROUPS = 100_000
CLEAN_STATUS_COLUMNS = [
    "company", "monitor_id", "snapshot_ts", "permit_no", "site_name", "x", "y",
    "state", "state_since_ts", "last_stop_ts", "receiving_water",
]


def active_companies(companies: DataFrame) -> DataFrame:
    return companies.filter(F.col("active")).select("company")


def _cleaned_rows(status: DataFrame) -> DataFrame:
    x, y = clean_position(F.col("x"), F.col("y"))
    return status.select(
        "company", "monitor_id", "snapshot_ts", "permit_no",
        collapse_ws(F.col("site_name")).alias("site_name"),
        x.alias("x"), y.alias("y"),
        normalize_state(F.col("state")).alias("state"),
        F.col("state").alias("raw_state"),
        "state_since_ts", "last_stop_ts", "receiving_water",
    )


def cleaned_rows(status: DataFrame) -> DataFrame:
    """Row-level cleaning; keeps ``raw_state`` for resolving repeats."""
    return _cleaned_rows(status)


def resolve_status_rows(cleaned: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One row per (company, monitor_id, snapshot_ts) from cleaned rows.

    The row with a position wins, then the greatest raw state; the remaining
    columns only make the choice deterministic. Exact copies collapse.

    Rows are dealt out by key before they are grouped. Grouping sorts them, and
    a task that reads a file may hold far more rows than one after a shuffle.
    """
    rest = [c for c in CLEAN_STATUS_COLUMNS if c not in STATUS_KEY]
    pick = F.max(
        F.struct(
            F.col("x").isNotNull().alias("_has_pos"),
            F.col("raw_state").alias("raw_state"),
            *[F.col(c) for c in rest],
        )
    ).alias("_w")
    out = cleaned.repartition(*STATUS_KEY).groupBy(*reversed(STATUS_KEY)).agg(pick).select(
        *STATUS_KEY, *[F.col(f"_w.{c}").alias(c) for c in [*rest, "raw_state"]]
    )
    return out.select(*CLEAN_STATUS_COLUMNS, *(["raw_state"] if keep_raw else []))


def status_feed_ingest(status: DataFrame, companies: DataFrame) -> DataFrame:
    """Clean status table: active companies, normalised states, positions and names."""
    rows = status.join(active_companies(companies), "company", "left_semi")
    return resolve_status_rows(_cleaned_rows(rows))


def status_quarantine(clean: DataFrame) -> DataFrame:
    """Clean rows that cannot be used for mapping: unknown state or no position."""
    return clean.filter((F.col("state") == "unknown") | F.col("x").isNull()).withColumn(
        "reason",
        F.when(F.col("state") == "unknown", F.lit("unknown_state")).otherwise(F.lit("no_position")),
    )


def latest_candidates(status: DataFrame, companies: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Raw rows of active companies among which each monitor's latest at as_of are, with few others.

    Monitors are put in a fixed number of groups. A row older than the latest
    of every monitor in its group cannot be anyone's latest, so most polls are
    left out before any row is moved. The bounds are one small row per group.
    """
    polls = status.join(active_companies(companies), "company", "left_semi").filter(F.col("snapshot_ts") <= ts_lit(as_of))
    group = F.pmod(F.xxhash64(*MONITOR_KEY), F.lit(LATEST_GROUPS)).alias("_group")
    newest = polls.groupBy(*MONITOR_KEY).agg(F.max("snapshot_ts").alias("_newest"))
    bounds = newest.groupBy(group).agg(F.min("_newest").alias("_bound"))
    return polls.select("*", group).join(F.broadcast(bounds), "_group").filter(F.col("snapshot_ts") >= F.col("_bound")).drop("_group", "_bound")


def latest_status(clean: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Each monitor's latest clean row at or before as_of.

    ``max_by`` is an ordinary aggregate with a partial (map-side) phase, so a
    monitor with many polls is reduced before the shuffle.
    """
    return latest_rows(clean.filter(F.col("snapshot_ts") <= ts_lit(as_of)))


def latest_rows(clean: DataFrame) -> DataFrame:
    """Each monitor's newest clean row."""
    rest = [c for c in CLEAN_STATUS_COLUMNS if c not in MONITOR_KEY]
    return (
        clean.groupBy(*MONITOR_KEY)
        .agg(F.max_by(F.struct(*rest), F.col("snapshot_ts")).alias("_l"))
        .select(*MONITOR_KEY, *[F.col(f"_l.{c}").alias(c) for c in rest])
    )
