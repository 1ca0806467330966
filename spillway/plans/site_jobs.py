"""The published site of one company: its river map, an archive of maps, and its event history.

Objects of a site, each one file at its path under the output folder:

* ``now/now.geojson``: reaches downstream of spills of the last 48 hours;
* ``past/<yyMMdd_HHmmss>.geojson``: that map as of each run, kept for good;
* ``info_now/info_now.geojson``: the impact points of the same scope;
* ``discharges_to_date/``: discharge and offline periods;
* ``timestamp.txt`` in every folder but the archive, written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.functions.timecols import archive_stamp, iso_second
from spillway.operators import geometry as geo
from spillway.operators import history as h
from spillway.operators.spills import SCOPE_RECENT
from spillway.plans import publish as pub
from spillway.plans.geo_jobs import impact_points_wgs84, reaches_wgs84
from spillway.plans.inputs import Inputs
from spillway.plans.publish_jobs import HISTORY_DATASET, REPLACE_FIRST_AS_OF, history_documents
from spillway.session import materialize, ts_lit
from spillway.sources.alerts import split_alerts

ARCHIVE = "past"
FOLDERS = ["now", "info_now", HISTORY_DATASET]
SITE = "site"


def _maps(inp: Inputs, reaches: DataFrame, as_of) -> DataFrame:
    """(folder, name, n_items, document): the map, its copy for the archive, and the impact points."""
    lines = geo.reach_collection(reaches, inp.companies, [SCOPE_RECENT]).select(F.col("n_lines").alias("n_items"), "document")
    points = geo.impact_point_collection(impact_points_wgs84(inp, as_of), inp.companies, [SCOPE_RECENT])
    places = F.array(
        F.struct(F.lit("now").alias("folder"), F.lit("now.geojson").alias("name")),
        F.struct(F.lit(ARCHIVE).alias("folder"), F.concat(archive_stamp(ts_lit(as_of)), F.lit(".geojson")).alias("name")),
    )
    return lines.select(F.explode(places).alias("at"), "n_items", "document").select("at.*", "n_items", "document").unionByName(
        points.select(F.lit("info_now").alias("folder"), F.lit("info_now.geojson").alias("name"), F.col("n_features").alias("n_items"), "document")
    )


def _publish(docs: DataFrame, as_of, out: str, long_documents=None, long_items: DataFrame | None = None) -> None:
    """Archive first, then replace every other folder by its documents and their marker, and note what was written.

    ``long_documents`` are passed on to ``publish.publish_folders``; ``long_items`` (folder, name, n_items) notes them.
    """
    docs = materialize(docs)
    pub.publish_files(docs.where(F.col("folder") == ARCHIVE), out)
    latest = docs.where(F.col("folder") != ARCHIVE)
    noted = docs.select("folder", "name", "n_items")
    if long_items is not None:
        noted = noted.unionByName(long_items)
    markers = noted.where(F.col("folder") != ARCHIVE).select("folder").distinct().select("folder", F.lit(pub.MARKER_SUFFIX).alias("name"), iso_second(ts_lit(as_of)).alias("document"))
    failed = pub.publish_folders(latest.select("folder", "name", "document").unionByName(markers), out, long_documents=long_documents)
    if failed:
        raise pub.PublishError(failed)
    written = noted.unionByName(markers.select("folder", "name", F.lit(None).alias("n_items")))
    pub.write_manifest(written.select("folder", "name", F.col("n_items").cast("bigint").alias("n_items"), ts_lit(as_of).alias("as_of")), out, SITE, ["folder", "name"])


def single_company_impact_archive(
    spark: SparkSession, root: str, company: str = "northvale", as_of=None, out_root: str | None = None
) -> DataFrame:
    """Publish one company's map and impact points, archive the map under the run's time, and return its reaches."""
    inp = Inputs(spark, root, company)
    reaches = materialize(reaches_wgs84(inp, as_of).where(F.col("scope") == SCOPE_RECENT))
    _publish(_maps(inp, reaches, as_of), as_of, pub.publish_root(spark, out_root))
    return reaches.select(
        "company", "head_tile_id", "head_row", "head_col", "n_vertices", "coords", archive_stamp(ts_lit(as_of)).alias("archive_name")
    )


def refresh_site(spark: SparkSession, root: str, company: str, as_of, out: str) -> None:
    """One run of the whole job; repeating it with the same as_of leaves the same objects."""
    inp = Inputs(spark, root, company)
    clean, unknown = split_alerts(inp.table("edm_alerts").where(F.col("company") == company), materialize)
    unknown.write.mode("overwrite").parquet(f"{out}/quarantine/alerts")
    closed = h.close_open_intervals(h.tagged_periods(h.state_periods(clean, as_of)), as_of)
    history, listed = history_documents(materialize(closed))
    items = listed.select(F.lit(HISTORY_DATASET).alias("folder"), F.substring_index("path", "/", -1).alias("name"), F.col("n_rows").alias("n_items"))
    _publish(_maps(inp, reaches_wgs84(inp, as_of), as_of), as_of, out, history, items)


def site_objects(spark: SparkSession, out: str) -> DataFrame:
    """Every object of a site that is there now: path, as_of of the run that wrote it, number of items, and a marker's text."""
    found = None
    for folder in [*FOLDERS, ARCHIVE]:
        docs = pub.list_documents(spark, out, folder)
        found = docs if found is None else found.unionByName(docs)
    noted = pub.read_manifest(spark, out, SITE).select(F.concat_ws("/", "folder", "name").alias("path"), "as_of", "n_items")
    return found.join(noted, "path", "left").select("path", "as_of", "n_items", "content")


def one_company_site_refresh(spark: SparkSession, root: str, company: str = "northvale", out_root: str | None = None) -> DataFrame:
    """Refresh one company's site at noon and again at midnight; return every object then present."""
    out = pub.publish_root(spark, out_root)
    refresh_site(spark, root, company, REPLACE_FIRST_AS_OF, out)
    refresh_site(spark, root, company, None, out)
    return site_objects(spark, out)
