"""One company's published site, opened at its paths."""

import json
import os

import pytest

from spillway.plans import publish as pub
from spillway.plans import site_jobs
from spillway.plans.inputs import Inputs


def _files(root):
    found = {}
    for folder in [*site_jobs.FOLDERS, site_jobs.ARCHIVE]:
        for name in os.listdir(os.path.join(root, folder)):
            if not name.endswith(".crc"):
                with open(os.path.join(root, folder, name)) as file:
                    found[f"{folder}/{name}"] = file.read().rstrip("\n")
    return found


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_listing_reads_markers_only(spark, tmp_root):
    docs = [("now", "now.geojson", "made up for the test"), ("now", "timestamp.txt", "2024-01-30T00:00:00")]
    pub.publish_folders(spark.createDataFrame(docs, "folder string, name string, document string"), tmp_root)
    listed = {r.path: r.content for r in pub.list_documents(spark, tmp_root, "now").collect()}
    assert listed == {"now/now.geojson": None, "now/timestamp.txt": "2024-01-30T00:00:00"}


def test_only_the_company_s_own_rasters_are_followed(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    cells = Inputs(spark, root, "northvale").network().cells
    assert {r.company for r in cells.select("company").distinct().collect()} == {"northvale"}
    assert 0 < cells.count() < Inputs(spark, root).cells.count()
