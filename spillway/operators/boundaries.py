"""Which points lie inside which stored polygons.

Polygons are listed under every grid square that their bounding box meets, so a
point is paired by an equi-join with the polygons near it and no others. Ray casting
then needs just the edges at the point's own height: edges are listed under narrow
horizontal bands. A large polygon or a crowd of points is thereby spread over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.operators.geometry import FEATURE_KEY, nested_coordinates

SQUARE_M = 10_000.0
BAND_M = 500.0
RING_KEY = [*FEATURE_KEY, "part", "ring"]


def _span(low: Column, high: Column, size: float) -> Column:
    """Numbers of all strips of the given size between two ordinates."""
    return F.sequence(F.floor(low / size), F.floor(high / size))


def polygon_edges(features: DataFrame) -> DataFrame:
    """(doc_id, feature_no, part, ring, x1, y1, x2, y2) of Polygon and MultiPolygon features; ring 0 is a part's outer one.

    A ring whose last position differs from its first is closed.
    """
    parts = features.where(F.col("geom_type").isin("Polygon", "MultiPolygon")).select(*FEATURE_KEY, F.posexplode(nested_coordinates()).alias("part", "rings"))
    rings = parts.select(*FEATURE_KEY, "part", F.posexplode("rings").alias("ring", "at"))
    follower = lambda i: F.get("at", F.pmod(i + 1, F.size("at")))
    edges = F.transform("at", lambda p, i: F.struct(p[0].alias("x1"), p[1].alias("y1"), follower(i)[0].alias("x2"), follower(i)[1].alias("y2")))
    return rings.select(*RING_KEY, F.explode(edges).alias("e")).select(*RING_KEY, "e.*")


def points_inside(points: DataFrame, edges: DataFrame) -> DataFrame:
    """(point_id, doc_id, feature_no) for every polygon feature that holds a point (point_id, x, y).

    A point is inside a part when it lies in its outer ring and in none of its holes, and
    inside a feature when it is inside any part. The direction of rings does not matter.
    """
    box = edges.groupBy(*FEATURE_KEY).agg(F.min("x1").alias("west"), F.max("x1").alias("east"), F.min("y1").alias("south"), F.max("y1").alias("north"))
    squares = box.select("*", F.explode(_span(F.col("west"), F.col("east"), SQUARE_M)).alias("sq_x"))
    squares = squares.select("*", F.explode(_span(F.col("south"), F.col("north"), SQUARE_M)).alias("sq_y"))
    placed = points.select("point_id", "x", "y", F.floor(F.col("x") / SQUARE_M).alias("sq_x"), F.floor(F.col("y") / SQUARE_M).alias("sq_y"))
    near = placed.join(squares, ["sq_x", "sq_y"]).where("x between west and east and y between south and north")
    near = near.select("point_id", "x", "y", *FEATURE_KEY, F.floor(F.col("y") / BAND_M).alias("band"))
    banded = edges.where("y1 <> y2").select("*", F.explode(_span(F.least("y1", "y2"), F.greatest("y1", "y2"), BAND_M)).alias("band"))
    # an edge is crossed by the ray from the point to the east
    crossed = ((F.col("y1") > F.col("y")) != (F.col("y2") > F.col("y"))) & (
        F.col("x") < F.col("x1") + (F.col("y") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    )
    rings = near.join(banded, [*FEATURE_KEY, "band"]).where(crossed).groupBy("point_id", *RING_KEY).agg((F.count("*") % 2 == 1).alias("inside"))
    parts = rings.where("inside").groupBy("point_id", *FEATURE_KEY, "part").agg(F.min("ring").alias("first"), F.count("*").alias("n"))
    return parts.where("first = 0 and n = 1").select("point_id", *FEATURE_KEY).distinct()


def boundary_spill_report(features: DataFrame, latest: DataFrame, summary: DataFrame) -> DataFrame:
    """Per polygon feature: the monitors inside, how many discharge now, and their hours of discharge; zeros without monitors."""
    polygons = features.where(F.col("geom_type").isin("Polygon", "MultiPolygon")).select(*FEATURE_KEY)
    monitors = latest.where("x is not null and y is not null").select(F.struct("company", "monitor_id").alias("point_id"), "x", "y", "state")
    hours = summary.select(F.struct("company", "monitor_id").alias("point_id"), (F.col("total_min") / 60).alias("hours"))
    inside = points_inside(monitors, polygon_edges(features)).join(monitors.select("point_id", "state"), "point_id").join(hours, "point_id", "left")
    totals = inside.groupBy(*FEATURE_KEY).agg(F.count("*").alias("n_monitors"), F.count_if(F.col("state") == "discharging").alias("n_discharging"), F.sum("hours").alias("hours"))
    zero = F.lit(0).cast("bigint")
    return polygons.join(totals, FEATURE_KEY, "left").select(
        *FEATURE_KEY, F.coalesce("n_monitors", zero).alias("n_monitors"), F.coalesce("n_discharging", zero).alias("n_discharging"), F.coalesce("hours", F.lit(0.0)).alias("discharge_hours")
    )
