"""Published documents opened at their paths: whole sets replaced, failures contained, exported history."""

import json
import os

import pytest

from spillway.plans import publish as pub


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _text(root, path):
    with open(os.path.join(root, path)) as file:
        return file.read().rstrip("\n")


def _present(root, folder):
    return sorted(n for n in os.listdir(os.path.join(root, folder)) if not n.endswith(".crc"))


def _sets(spark, version, folders=("maps/a", "maps/b")):
    rows = [(f, n, f"{version} {f} {n}") for f in folders for n in ("1.json", "2.json", "a_timestamp.txt")]
    return spark.createDataFrame(rows, "folder string, name string, document string")


def test_folders_are_replaced_whole(spark, tmp_root):
    assert pub.publish_folders(_sets(spark, "old"), tmp_root) == {}
    with open(f"{tmp_root}/maps/a/stale.json", "w") as file:
        file.write("left by an older run")
    assert pub.publish_folders(_sets(spark, "new", ["maps/a"]), tmp_root) == {}
    assert _present(tmp_root, "maps/a") == ["1.json", "2.json", "a_timestamp.txt"]
    assert _text(tmp_root, "maps/a/2.json") == "new maps/a 2.json"
    assert _text(tmp_root, "maps/b/2.json") == "old maps/b 2.json"


def test_failing_folder_keeps_its_old_set(spark, tmp_root):
    pub.publish_folders(_sets(spark, "old"), tmp_root)
    order = []

    def stop(folder, name):
        order.append((folder, name))
        if (folder, name) == ("maps/a", "2.json"):
            raise RuntimeError("made up for the test")

    assert pub.publish_folders(_sets(spark, "new"), tmp_root, stop) == {"maps/a": "made up for the test"}
    assert [n for f, n in order if f == "maps/b"] == ["1.json", "2.json", "a_timestamp.txt"]
    read = {r.path: r.document for r in pub.read_documents(spark, tmp_root, "maps").collect()}
    assert len(read) == 6
    assert all(d.startswith("old" if p.startswith("maps/a/") else "new") for p, d in read.items())


def test_first_set_that_fails_leaves_nothing(spark, tmp_root):
    def stop(folder, name):
        raise RuntimeError("made up for the test")

    assert set(pub.publish_folders(_sets(spark, "new"), tmp_root, stop)) == {"maps/a", "maps/b"}
    assert not os.path.exists(f"{tmp_root}/maps")
