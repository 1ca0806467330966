"""Alert log: declared-schema load, alert-name normalisation, re-delivery removal.

Every delivered row of ``edm_alerts`` is keyed by (company, monitor_id, seq).
The earliest received copy of a key decides it: its alert is either one of
the four known names (the clean table) or is set aside with a reason (the
quarantine). Keys are almost unique, so the de-duplicating aggregation is
evenly spread however hot a monitor is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.functions.clean import alert_is_known, alert_state, normalize_alert, reject_reason
from spillway.session import dealt_out

ALERT_KEY = ["company", "monitor_id", "seq"]
CLEAN_ALERT_COLUMNS = ["company", "monitor_id", "seq", "permit_no", "ts", "alert", "received_ts"]


def earliest_deliveries(alerts: DataFrame, with_permit: bool = True) -> DataFrame:
    """One row per alert key: the copy received first (ties broken by content).

    Rows are dealt out by key first, so that no task sorts all rows of a file,
    and are grouped by number before name, which sorts much faster. Without
    permits, the last to break a tie, less is moved and all else is the same.
    """
    permit = ["permit_no"] if with_permit else []
    first = F.min(F.struct("received_ts", "ts", F.col("alert").alias("raw_alert"), *permit)).alias("_f")
    return dealt_out(alerts, *ALERT_KEY).groupBy(*reversed(ALERT_KEY)).agg(first, F.count(F.lit(1)).alias("n_copies")).select(
        *ALERT_KEY,
        *[F.col(f"_f.{c}").alias(c) for c in permit],
        F.col("_f.ts").alias("ts"),
        F.col("_f.raw_alert").alias("raw_alert"),
        F.col("_f.received_ts").alias("received_ts"),
        "n_copies",
    ).withColumn("alert", normalize_alert(F.col("raw_alert")))


def alert_times(alerts: DataFrame) -> DataFrame:
    """The clean alerts without their permits, for replaying them."""
    return earliest_deliveries(alerts, with_permit=False).filter(alert_is_known(F.col("alert"))).select(
        *[c for c in CLEAN_ALERT_COLUMNS if c != "permit_no"]
    )


def split_alerts(alerts: DataFrame, store=None) -> tuple[DataFrame, DataFrame]:
    """(clean, rejects) from raw alert rows, each one row per key.

    ``store``, when given, materialises the de-duplicated deliveries so both
    outputs (and every later reader) share one shuffle of the log.
    """
    first = earliest_deliveries(alerts)
    if store is not None:
        first = store(first)
    known = alert_is_known(F.col("alert"))
    clean = first.filter(known).select(*CLEAN_ALERT_COLUMNS)
    rejects = first.filter(~known | F.col("alert").isNull()).select(
        *ALERT_KEY, "raw_alert", reject_reason(F.col("raw_alert")).alias("reason")
    )
    return clean, rejects


def alert_log_ingest(alerts: DataFrame) -> DataFrame:
    return split_alerts(alerts)[0]


def alert_rejects(alerts: DataFrame) -> DataFrame:
    return split_alerts(alerts)[1]


def with_alert_state(clean: DataFrame) -> DataFrame:
    """Add the state each accepted alert sets (discharging, offline or dry)."""
    return clean.withColumn("state", alert_state(F.col("alert")))
