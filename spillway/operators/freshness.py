"""Publication bookkeeping: freshness markers, success rates and the archive index.

``refresh_runs`` has one row per scheduled run, company and product; a run
counts for a company only when every one of its rows succeeded (a crash,
with null ``succeeded``, counts as failure).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.functions.timecols import archive_stamp, iso_second, minutes_between
from spillway.session import as_utc, ts_lit


def _run_outcomes(runs: DataFrame) -> DataFrame:
    """One row per (run_id, company): whether all its rows succeeded, its time and data time."""
    return runs.groupBy("run_id", "company").agg(
        F.bool_and(F.coalesce(F.col("succeeded"), F.lit(False))).alias("ok"),
        F.max("as_of").alias("as_of"),
        F.max("data_ts").alias("data_ts"),
    )


def company_freshness(runs: DataFrame, companies: DataFrame, as_of=None) -> DataFrame:
    """Per active company: data time of its latest fully successful run."""
    if as_of is not None:
        runs = runs.filter(F.col("as_of") <= ts_lit(as_of))
    ok = _run_outcomes(runs).filter(F.col("ok"))
    best = ok.groupBy("company").agg(
        F.max_by(F.struct("as_of", "data_ts"), F.struct("as_of", "data_ts")).alias("_b")
    )
    act = companies.filter(F.col("active")).select("company")
    out = act.join(best, "company", "left")
    return out.select(
        "company",
        F.col("_b.data_ts").alias("marker_ts"),
        F.col("_b.as_of").alias("last_as_of"),
        iso_second(F.col("_b.data_ts")).alias("marker_text"),
    )


def global_freshness(runs: DataFrame, companies: DataFrame) -> DataFrame:
    """The latest run time at which every marker company published everything."""
    markers = companies.filter(F.col("active") & F.col("in_global_marker")).select("company")
    n_markers = markers.count()
    per = _run_outcomes(runs.join(markers, "company", "left_semi"))
    runs_ok = per.groupBy("run_id").agg(
        F.count(F.when(F.col("ok"), True)).alias("_n_ok"), F.max("as_of").alias("as_of")
    ).filter(F.col("_n_ok") == F.lit(n_markers))
    return runs_ok.agg(
        F.max("as_of").alias("global_as_of"), F.count(F.lit(1)).alias("n_runs_qualifying")
    )


def run_success_rate(runs: DataFrame) -> DataFrame:
    g = runs.groupBy("company", "product", "scope").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("succeeded"), True)).alias("n_ok"),
        F.count(F.when(~F.col("succeeded"), True)).alias("n_failed"),
        F.count(F.when(F.col("succeeded").isNull(), True)).alias("n_crashed"),
        F.avg(minutes_between(F.col("as_of"), F.col("finished_ts"))).alias("mean_minutes"),
    )
    return g.select(
        "company", "product", "scope", "n_rows", "n_ok", "n_failed", "n_crashed",
        (F.col("n_ok") / F.col("n_rows")).alias("success_rate"), "mean_minutes",
    )


def stale_companies(runs: DataFrame, companies: DataFrame, as_of=None, threshold_min: float = 60) -> DataFrame:
    # runs after the reference time must not count, also at its default
    as_of = as_utc(as_of)
    f = company_freshness(runs, companies, as_of)
    lag = minutes_between(F.col("marker_ts"), ts_lit(as_of))
    return f.select(
        "company", "marker_ts", lag.alias("lag_min"),
        (F.col("marker_ts").isNull() | (lag > F.lit(float(threshold_min)))).alias("stale"),
    )


def archive_index(runs: DataFrame, company: str = "northvale") -> DataFrame:
    """Archive entries past/yyMMdd_HHmmss.geojson, one per distinct successful run time."""
    r = runs.filter(
        (F.col("company") == company)
        & (F.col("product") == "reaches")
        & (F.col("scope") == "incl_48hrs")
        & F.coalesce(F.col("succeeded"), F.lit(False))
    )
    return r.select("company", "as_of").distinct().select(
        "company", "as_of", F.concat(F.lit("past/"), archive_stamp(F.col("as_of")), F.lit(".geojson")).alias("path")
    )
