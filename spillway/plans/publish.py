"""Publishing documents as single files at fixed paths, one folder at a time.

Documents are rows (folder, name, document). Spark writes them all to a
staging folder first; then each folder's files get their published names and
the folder takes the place of its predecessor with one rename. Readers find a
folder's old set or its new one, never a mixture, and nothing of an older run
stays in it. A folder that fails keeps its old set and holds up no other.

Predecessors are moved to ``_superseded/<run>/`` under the same root, not
deleted; how long they are kept is up to the operator of the store.

A manifest beside the documents records path, as_of and feature count.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.session import scratch_path

PUBLISH_ROOT_CONF = "spillway.publish.root"
MARKER_SUFFIX = "timestamp.txt"

log = logging.getLogger(__name__)


class PublishError(RuntimeError):
    """Some folders kept their old documents; ``failed`` maps them to the reasons."""

    def __init__(self, failed: dict[str, str]):
        super().__init__("not published: " + "; ".join(f"{k} ({v})" for k, v in sorted(failed.items())))
        self.failed = failed


def publish_root(spark: SparkSession, out_root: str | None) -> str:
    """The folder to publish into: the argument, the session setting, or a fresh shared folder."""
    if out_root:
        return out_root.rstrip("/")
    configured = spark.conf.get(PUBLISH_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return scratch_path(spark, "published")


class _Files:
    """The few file operations publishing needs, on whatever storage Spark writes to."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, folder: str) -> list[str]:
        return sorted(f.getPath().getName() for f in self._fs.listStatus(self._path(folder)))

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def move(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def replace(self, ready: str, current: str, old: str) -> None:
        """Put ``ready`` in the place of ``current``, which moves to ``old``; on failure ``current`` stays."""
        if self.exists(current):
            self.move(current, old)
        try:
            self.move(ready, current)
        except Exception:
            if self.exists(old):
                self.move(old, current)
            raise

    def write(self, path: str, text: str) -> None:
        out = self._fs.create(self._path(path), True)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def delete(self, folder: str) -> None:
        self._fs.delete(self._path(folder), True)


def _write_lines(lines: DataFrame, folder: str) -> None:
    """Write lines (at, line) in the order of ``at`` as one text file; the task that writes it sorts on disk and holds few lines."""
    lines.repartition(1).sortWithinPartitions("at").select("line").write.text(folder)


def publish_folders(
    docs: DataFrame, root: str, placed: Callable[[str, str], None] | None = None,
    long_documents: dict[tuple[str, str], DataFrame] | None = None,
) -> dict[str, str]:
    """Replace whole folders under ``root`` by ``docs`` (folder, name, document).

    Returns the folders that failed with the reasons. Freshness markers (names
    ending in ``timestamp.txt``) come after the documents of their folder.
    ``placed(folder, name)`` is called after each file is in place within its
    new set; if it raises, the folder keeps its old set. Documents too long for
    one value come as ``long_documents``: (folder, name) to their lines (at, line).
    """
    spark, run = docs.sparkSession, uuid.uuid4().hex[:12]
    staging, files = f"{root}/_staging/{run}", _Files(docs.sparkSession, root)
    # a document is one row, so it becomes one file without being dealt out again
    docs.select("folder", "name", "document").write.partitionBy("folder", "name").text(f"{staging}/rows")
    for (folder, name), lines in (long_documents or {}).items():
        _write_lines(lines, f"{staging}/rows/folder={quote(folder, safe='')}/name={quote(name, safe='')}")
    failed = {}
    for part in [n for n in files.names(f"{staging}/rows") if n.startswith("folder=")]:
        folder = unquote(part.removeprefix("folder="))
        ready, current, old = f"{staging}/sets/{folder}", f"{root}/{folder}", f"{root}/_superseded/{run}/{folder}"
        try:
            names = {unquote(n.removeprefix("name=")): n for n in files.names(f"{staging}/rows/{part}")}
            for name in sorted(names, key=lambda n: (n.endswith(MARKER_SUFFIX), n)):
                source = f"{staging}/rows/{part}/{names[name]}"
                (file,) = [n for n in files.names(source) if not n.startswith("_")]
                files.move(f"{source}/{file}", f"{ready}/{name}")
                if placed:
                    placed(folder, name)
            files.replace(ready, current, old)
        except Exception as error:
            log.warning("%s keeps its old documents: %s", folder, error)
            failed[folder] = str(error)
    files.delete(staging)
    return failed


def publish_rows(rows: DataFrame, root: str, folder: str, partitions: list[str], as_of: str) -> None:
    """Replace ``root/folder`` by ``rows`` as JSON lines in many files, with a marker that readers of the rows skip."""
    run, files = uuid.uuid4().hex[:12], _Files(rows.sparkSession, root)
    staging = f"{root}/_staging/{run}"
    rows.write.partitionBy(*partitions).option("ignoreNullFields", "false").json(f"{staging}/{folder}")
    files.write(f"{staging}/{folder}/_{MARKER_SUFFIX}", as_of)
    files.replace(f"{staging}/{folder}", f"{root}/{folder}", f"{root}/_superseded/{run}/{folder}")
    files.delete(staging)


def write_text(spark: SparkSession, root: str, path: str, text: str) -> None:
    """Write one short text file, such as a marker, at exactly its path."""
    _Files(spark, root).write(f"{root}/{path}", text)


def publish_files(docs: DataFrame, root: str) -> None:
    """Put single documents (folder, name, document) at their paths, beside whatever else lies in their folders.

    A file of the same name is replaced and moves to ``_superseded/<run>/``.
    """
    spark, run = docs.sparkSession, uuid.uuid4().hex[:12]
    staging, files = f"{root}/_staging/{run}", _Files(docs.sparkSession, root)
    docs.select("folder", "name", "document").repartition("folder", "name").write.partitionBy("folder", "name").text(staging)
    for part in [n for n in files.names(staging) if n.startswith("folder=")]:
        folder = unquote(part.removeprefix("folder="))
        for held in files.names(f"{staging}/{part}"):
            name = unquote(held.removeprefix("name="))
            (file,) = files.names(f"{staging}/{part}/{held}")
            files.replace(f"{staging}/{part}/{held}/{file}", f"{root}/{folder}/{name}", f"{root}/_superseded/{run}/{folder}/{name}")
    files.delete(staging)


def write_manifest(manifest: DataFrame, root: str, dataset: str, partitions: list[str]) -> None:
    (
        manifest.repartition(*partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(f"{root}/{dataset}_manifest")
    )


def read_documents(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """What is published under root/dataset now: path (relative to root) and document."""
    files = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(f"{root}/{dataset}")
    path = F.concat(F.lit(f"{dataset}/"), F.substring_index("_metadata.file_path", f"/{dataset}/", -1))
    return files.select(path.alias("path"), F.regexp_replace("value", r"\n$", "").alias("document"))


def list_documents(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """What is published under root/dataset now: path, and the text of markers alone; documents stay unread."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root}/{dataset}")
    path = F.concat(F.lit(f"{dataset}/"), F.substring_index("path", f"/{dataset}/", -1))
    marker = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{MARKER_SUFFIX}")
    texts = marker.load(f"{root}/{dataset}").select(
        path.alias("path"), F.regexp_replace(F.col("content").cast("string"), r"\n$", "").alias("content")
    )
    return files.select(path.alias("path")).join(texts, "path", "left")


def read_long_document(spark: SparkSession, path: str) -> DataFrame:
    """One file as (document), without its last line break; its bytes are copied as little as possible."""
    content = F.col("content")
    return spark.read.format("binaryFile").load(path).select(
        content.substr(F.lit(1), (F.col("length") - 1).cast("int")).cast("string").alias("document")
    )


def read_manifest(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{dataset}_manifest")


def n_features(document: F.Column) -> F.Column:
    return F.size(F.from_json(document, "features array<string>").getField("features")).cast("int")
