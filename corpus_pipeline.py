"""From raw documents to training input: clean, deduplicate, redact, balance and encode.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns documents with the same columns; the last returns piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm import mixing, near_duplicates, personal_data, sentencepieces, toxicity
from spillway.llm.tables import read_table, share_code, stored, whole_text


def _with_safe_names(docs: DataFrame, used: tuple[str, ...]) -> DataFrame:
    """Number the columns that a stage passes on unused, so that none can clash with the results beside them."""
    return docs.toDF(*(c if c in used else f"other_{n}" for n, c in enumerate(docs.columns)))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity, judged by the nearest labelled examples, is 0.7 or more.

    Null and empty texts are judged like any other and stay unless most labelled
    examples are toxic. Repeated rows are judged alike. Without labels all documents stay.
    """
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    named = _with_safe_names(docs, ("doc_id", "text"))
    scored = toxicity.score_toxicity(named, model, keep=tuple(c for c in named.columns if c != "doc_id"))
    return scored.where("score < 0.7").select(*named.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Of rows with the same id and text one stays. Null, empty and blank texts are no
    copies of each other.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    marks = stored(groups.groupBy(F.col("doc_key").alias("_key")).agg(F.bool_or("kept").alias("_kept"), F.count("*").alias("_rows")).where("not _kept or _rows > 1"), "dropped-copies")
    named = _with_safe_names(docs, ("doc_id", "text"))
    keyed = named.withColumn("_key", F.xxhash64("doc_id", whole_text(named)))
    kept = keyed.join(marks.select("_key"), "_key", "left_anti")
    repeated = marks.where("_kept").select("_key")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
    return kept.select(*named.columns).toDF(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; the length column follows. Every row stays, null texts too."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that no source, language or topic dominates; nine tenths of the words stay.

    Null sources and languages count as values of their own. Equal rows share their fate.
    """
    named = _with_safe_names(docs, ("doc_id", "text", "source", "lang"))
    return mixing.mix_sources(named, keep_share=0.9).where("mix.sampled").select(*named.columns).toDF(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document that is left, with its source and language; null and empty texts have none."""
    return sentencepieces.encode(docs, keep=("doc_id", "lang", "source"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", balance_sources),
    ("piece_ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again before the next."""
    share_code(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
