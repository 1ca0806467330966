"""Reading text tables and keeping intermediate results where every executor sees them."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.session import scratch_path


def share_code(spark: SparkSession) -> SparkSession:
    """Send this package to the Python workers once per application, so that no node needs it installed."""
    sc = spark.sparkContext
    package = Path(__file__).resolve().parent.parent
    if not any(name.endswith(f"/{package.name}.zip") for name in sc.listFiles):
        archive = Path(tempfile.mkdtemp(prefix=f"{package.name}-code-")) / f"{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as z:
            for module in sorted(package.rglob("*.py")):
                z.write(module, module.relative_to(package.parent))
        sc.addPyFile(str(archive))
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of tables."""
    return share_code(spark).read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once under the shared checkpoint folder and read it back.

    The plan that follows starts from the written files, so a lost executor
    costs a re-read and never a re-computation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(id_col: Column, folds: int) -> Column:
    """Remainder of crc32 over the id written as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % folds


def whole_text(df: DataFrame, text_col: str = "text") -> Column:
    """The text column with null read as empty text."""
    return F.coalesce(df[text_col].cast("string"), F.lit(""))
