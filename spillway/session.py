"""Session helpers: time zone, reference time and lineage checkpoints."""

from __future__ import annotations

import math
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The reference time the published products are computed for, unless a job
# is given another one.
DEFAULT_AS_OF = datetime(2024, 1, 30, 0, 0, 0, tzinfo=timezone.utc)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName("spillway")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every product is defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def as_utc(value: datetime | str | None) -> datetime:
    """Parse a reference time; naive values and strings are taken as UTC."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value: datetime | str | None) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    return F.lit(as_utc(value)).cast("timestamp")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage.

    The cluster names it in ``spark.checkpoint.dir``; it is only invented
    here when the session runs in local mode without one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative network jobs need a shared checkpoint folder"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spillway-ckpt-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iteration step with a reliable checkpoint.

    The step is computed once and written under the shared checkpoint
    folder, so it survives the loss of an executor, and its output
    partitioning is kept for the joins of the next round.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Stored bytes of an event log that one task sorts: about a million alerts, which take some 300 MB in memory.
BYTES_PER_TASK = 16_000_000
# Spark's estimate for rows of unknown origin is far above this.
KNOWN_BYTES = 10**15


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out by key over as many tasks as Spark's estimate of their size needs, so that no task outgrows its memory.

    Up to ``spark.sql.shuffle.partitions`` tasks this is left to Spark, which joins small ones.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n = math.ceil(size / BYTES_PER_TASK) if size < KNOWN_BYTES else 0
    if n > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")):
        return df.repartition(n, *keys)
    return df.repartition(*keys)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
