"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm.tables import stored


def connected(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of a link; component is its smallest reachable node.

    Each round gives a node the smallest label around it, then the label of
    that label, so that long chains shorten by half. Only changed tables are
    written; no link ever leaves the cluster.
    """
    spark = links.sparkSession
    edges = stored(
        links.select(F.col(left).alias("node"), F.col(right).alias("other")).unionByName(links.select(F.col(right).alias("node"), F.col(left).alias("other"))).distinct(),
        "edges",
    )
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    changed = True
    while changed:
        around = edges.join(labels.select(F.col("node").alias("other"), "component"), "other").groupBy("node").agg(F.min("component").alias("near"))
        nearest = labels.join(around, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("near"))
        ahead = labels.select(F.col("node").alias("near"), F.col("component").alias("jump"))
        moved = stored(nearest.join(ahead, "near").select("node", "before", F.least("near", "jump").alias("component")), "labels")
        changed = not moved.where("before <> component").isEmpty()
        labels = moved.select("node", "component")
    return labels
