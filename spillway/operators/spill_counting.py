"""The regulators' 12/24-hour count of spills, and discharge hours, per monitor and year.

A discharge outside every block opens a block of 12 hours; blocks of 24 hours follow
until one stays dry, so each block depends on the one before. Only a dry gap of 24
hours or more can end such a sequence. A monitor has at most one such gap a day:
the discharges between two of them become one wet run, and the blocks are laid over
the runs. No task holds all discharges of a monitor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.operators.history_stats import US_PER_DAY, US_PER_HOUR
from spillway.operators.ordered import with_previous
from spillway.session import ts_lit

MONITOR_KEY = ["company", "monitor_id"]
FIRST_BLOCK = 12 * US_PER_HOUR


def _closed(discharges: DataFrame, as_of) -> DataFrame:
    """Discharges of positive length as (company, monitor_id, start_seq, t0, t1) in microseconds; ongoing ones end at as_of."""
    t1 = F.unix_micros(F.coalesce(F.col("stop_ts"), ts_lit(as_of)))
    return discharges.select(*MONITOR_KEY, "start_seq", F.unix_micros("start_ts").alias("t0"), t1.alias("t1")).where("t1 > t0")


def _later_blocks(t0: Column, t1: Column) -> Column:
    """How many blocks follow the first one of a sequence that began at t0 and was last wet just before t1."""
    return F.ceil(F.greatest(t1 - t0 - FIRST_BLOCK, F.lit(0)) / US_PER_DAY)


def block_sequences(discharges: DataFrame, as_of=None) -> DataFrame:
    """(company, monitor_id, t0, n_blocks): where each unbroken sequence of counted blocks begins, and their number."""
    wet = _closed(discharges, as_of).withColumn("_day", F.floor(F.col("t0") / US_PER_DAY))
    ordered = with_previous(wet, MONITOR_KEY, "_day", ["t0", "start_seq"], ["t1"])
    firsts = ordered.where("prev_t1 is null or t0 - prev_t1 >= %d" % US_PER_DAY)
    runs = firsts.groupBy(*MONITOR_KEY).agg(F.sort_array(F.collect_list(F.struct("t0", F.col("prev_t1").alias("dry_from")))).alias("runs"))
    ends = wet.groupBy(*MONITOR_KEY).agg(F.max("t1").alias("last"))
    none = F.array().cast("array<struct<t0:bigint,t1:bigint>>")

    def add(state: Column, run: Column) -> Column:
        """Either the dry block before this run ended the sequence, or it goes on."""
        dry_block = state["t0"] + FIRST_BLOCK + _later_blocks(state["t0"], run["dry_from"]) * US_PER_DAY
        done = F.concat(state["done"], F.array(F.struct(state["t0"].alias("t0"), run["dry_from"].alias("t1"))))
        return (
            F.when(state["t0"].isNull(), F.struct(run["t0"].alias("t0"), state["done"].alias("done")))
            .when(dry_block + US_PER_DAY <= run["t0"], F.struct(run["t0"].alias("t0"), done.alias("done")))
            .otherwise(state)
        )

    start = F.struct(F.lit(None).cast("bigint").alias("t0"), none.alias("done"))
    sequences = F.aggregate("runs", start, add, lambda s: F.concat(s["done"], F.array(F.struct(s["t0"].alias("t0"), F.col("last").alias("t1")))))
    found = runs.join(ends, MONITOR_KEY).select(*MONITOR_KEY, F.explode(sequences).alias("s"))
    return found.select(*MONITOR_KEY, F.col("s.t0").alias("t0"), (1 + _later_blocks(F.col("s.t0"), F.col("s.t1"))).alias("n_blocks"))


def annual_spill_return(discharges: DataFrame, as_of=None) -> DataFrame:
    """Per monitor and UTC year: counted blocks that start in it, and hours of discharge within it."""
    year_of = lambda t: F.year(F.date_from_unix_date(F.floor(t / US_PER_DAY).cast("int")))
    begin = lambda year: F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("bigint") * US_PER_DAY
    number = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)).alias("number")
    start = F.when(F.col("number") == 0, F.col("t0")).otherwise(F.col("t0") + FIRST_BLOCK + (F.col("number") - 1) * US_PER_DAY)
    blocks = block_sequences(discharges, as_of).select(*MONITOR_KEY, "t0", number)
    spills = blocks.groupBy(*MONITOR_KEY, year_of(start).alias("year")).agg(F.count("*").alias("n_spills"))
    years = _closed(discharges, as_of).select(*MONITOR_KEY, "t0", "t1", F.explode(F.sequence(year_of(F.col("t0")), year_of(F.col("t1") - 1))).alias("year"))
    within = F.least("t1", begin(F.col("year") + 1)) - F.greatest("t0", begin(F.col("year")))
    hours = years.groupBy(*MONITOR_KEY, "year").agg((F.sum(within) / US_PER_HOUR).alias("discharge_hours"))
    return hours.join(spills, [*MONITOR_KEY, "year"], "full").select(
        *MONITOR_KEY, "year", F.coalesce("n_spills", F.lit(0)).cast("bigint").alias("n_spills"), F.coalesce("discharge_hours", F.lit(0.0)).alias("discharge_hours")
    )
