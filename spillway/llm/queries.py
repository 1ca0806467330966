"""The operators applied to whole tables of a folder, with their production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm import (
    hard_negatives,
    language_model,
    mixing,
    near_duplicates,
    page_text,
    personal_data,
    quality,
    quality_classifier,
    resampling,
    secret_scan,
    sentencepieces,
    top_vectors,
    toxicity,
)
from spillway.llm.tables import id_fold, read_table


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def n_of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are alike to 0.8 or more."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), 0.8, 4).drop("doc_key")


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit(documents, labels.where(id_fold(F.col("doc_id"), 3) != 1))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id",
        (id_fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "nearest",
        "cosines",
    )


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans."""
    found = personal_data.find_spans(read_table(spark, folder, "documents"))
    fixed = F.filter("spans", lambda s: s["pattern"])
    return found.select(
        "doc_id",
        *(n_of_kind(fixed, kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(span_list(fixed).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def documents_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and decision for every document, with flattened source, language and topic shares."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "lang", "mix.*")


def documents_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    coded = sentencepieces.encode(read_table(spark, folder, "documents"))
    return coded.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), "restored")


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    judged = quality.judge_quality(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "stats.*", "base_failed", "kept", "distance")


def documents_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the three base rules, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *(n_of_kind(base, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_vectors.top_matches(vectors, F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")


def documents_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out from training."""
    held_out = id_fold(F.col("doc_id"), 7) == 2
    scored = language_model.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def pages_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    found = page_text.extract_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def documents_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_fold(F.col("doc_id"), 5) == 0
    model = quality_classifier.fit(documents, labels.where(~held_out))
    scored = quality_classifier.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A twentieth of the documents, drawn towards the wording of the benchmark texts; every document with its weight."""
    weighted = resampling.importance_weights(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return resampling.draw(weighted, percent=5).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"), "n_words")


def vectors_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Ten hard negatives for each of the five best positives of every hundredth vector.

    Every seventh vector carries the next label instead of its own, as mislabelled rows do.
    """
    vectors = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
