"""Publication bookkeeping queries over the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spillway.operators import freshness as fr
from spillway.plans.inputs import Inputs


def company_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per active company: data time of its latest fully successful run."""
    inp = Inputs(spark, root)
    return fr.company_freshness(inp.table("refresh_runs"), inp.companies)


def global_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest run time at which every marker company published everything."""
    inp = Inputs(spark, root)
    return fr.global_freshness(inp.table("refresh_runs"), inp.companies)


def run_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per company, product and scope: successful, failed and crashed publications."""
    return fr.run_success_rate(Inputs(spark, root).table("refresh_runs"))


def stale_companies(spark: SparkSession, root: str, as_of=None, threshold_min: float = 60) -> DataFrame:
    """Companies whose published data is older than the threshold at as_of."""
    inp = Inputs(spark, root)
    return fr.stale_companies(inp.table("refresh_runs"), inp.companies, as_of, threshold_min)


def archive_snapshot(spark: SparkSession, root: str, company: str = "northvale") -> DataFrame:
    """Archive entries of a company's successful 48-hour reach publications."""
    return fr.archive_index(Inputs(spark, root).table("refresh_runs"), company)
