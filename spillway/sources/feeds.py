"""Bringing differently shaped per-company status feeds into one status table.

Each company's landed feed has its own column names and vocabulary. A
mapping names, for each column of the status table, the column or SQL
expression of that feed that supplies it; missing columns become nulls.
The mapped feeds are unioned by name, so one plan covers every company.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.sources.tables import SCHEMAS

STATUS_FIELDS = [(f.name, f.dataType) for f in SCHEMAS["edm_status"].fields]


def map_feed(feed: DataFrame, company: str, mapping: dict[str, str]) -> DataFrame:
    """One company's feed in the status-table shape; ``mapping`` is target -> SQL expression."""
    cols = []
    for name, dtype in STATUS_FIELDS:
        if name == "company":
            cols.append(F.lit(company).alias("company"))
        elif name in mapping:
            cols.append(F.expr(mapping[name]).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return feed.select(*cols)


def union_feeds(feeds: dict[str, DataFrame], mappings: dict[str, dict[str, str]]) -> DataFrame:
    """All companies' feeds as one status table (unioned by column name)."""
    parts = [map_feed(df, company, mappings.get(company, {})) for company, df in sorted(feeds.items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
