"""Sampling documents towards a target: importance weights from hashed word n-grams.

A text weighs the more, the more often its n-grams occur in the target texts
and the less often in the corpus. Adding Gumbel noise to the weights and taking the
highest draws documents without replacement, in proportion to exp(weight / 1000).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillway.llm.tables import stored, whole_text

BUCKETS = 10_000
LONGEST = 3
BATCH_BYTES = 2_000_000
# Digits, letters and everything outside ASCII; in UTF-8 the latter are the bytes from 0x80 on.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _batches(column: pa.Array) -> Iterator[list[bytes]]:
    """Consecutive texts in lower case (A-Z only), about BATCH_BYTES together, or one longer text."""
    held, size = [], 0
    for text in column.cast(pa.large_binary()):
        text = (text.as_py() or b"").lower()
        if held and size + len(text) > BATCH_BYTES:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def ngram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every run of one to three words, and the number of words of each text.

    All texts are searched as one, with a line end between them. Runs that
    reach from one text into the next are then masked out by the texts' offsets.
    """
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    found = [(m.start(), m[0]) for m in _WORD.finditer(b"\n".join(texts))]
    text = np.searchsorted(offsets, np.fromiter((start for start, _ in found), np.int64, len(found)), "right") - 1
    sums = [crc32(word) for _, word in found]
    after = [b" " + word for _, word in found]
    of, bucket = [text], [np.array(sums, np.int64) % BUCKETS]
    for n in range(1, LONGEST):
        # a checksum goes on from that of the run without its last word
        sums = list(map(crc32, after[n:], sums))
        within = text[n:] == text[: len(sums)]
        of.append(text[n:][within])
        bucket.append(np.array(sums, np.int64)[within] % BUCKETS)
    return np.concatenate(of), np.concatenate(bucket), np.bincount(text, minlength=len(texts))


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for some in _batches(batch.column("_text")):
                total += np.bincount(ngram_buckets(some)[1], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = texts.select(whole_text(texts, text_col).alias("_text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in counts.collect():  # one row per bucket at most
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a log ratio per bucket, rounded down: how much likelier the target holds it than the corpus."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_weights(documents: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """The id, n_words, n_features and weight of every document, from whole texts.

    One row per input row, repeated rows and null ids included. Null and empty texts,
    and those without a word, have no features and weight 0. An empty target or
    corpus counts every bucket alike. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(documents, text_col), bucket_counts(target, target_col)).astype(float)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for some in _batches(batch.column("_text")):
                text, bucket, n_words = ngram_buckets(some)
                n = np.bincount(text, minlength=len(some))
                weight = np.bincount(text, gains[bucket], len(some)).astype(np.int64)
                ids = batch.column("_id").slice(row, len(some))
                yield pa.RecordBatch.from_arrays([ids, pa.array(n_words.astype(np.int64)), pa.array(n.astype(np.int64)), pa.array(weight)], ["_id", "n_words", "n_features", "weight"])
                row += len(some)

    chosen = documents.select(documents[id_col].alias("_id"), whole_text(documents, text_col).alias("_text"))
    kind = chosen.schema["_id"].dataType.simpleString()
    return chosen.mapInArrow(weigh, f"_id {kind}, n_words long, n_features long, weight long").withColumnRenamed("_id", id_col)


def draw(weighted: DataFrame, percent: int = 5, least_words: int = 20, seed: str = "42", id_col: str = "doc_id") -> DataFrame:
    """Add `score`, the weight with noise fixed by seed and id, and `rank` of the drawn documents (null for others).

    Of the documents with `least_words` words or more, `percent` in a hundred are
    drawn (rounded down): those of the highest scores, equal ones by smaller id.
    Repeated rows are drawn one by one; a null id gets its noise as an empty one.
    """
    id_text = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_text).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    # stored before it is dealt out by ranges, for which it is read twice
    scored = stored(weighted.withColumn("score", F.col("weight") + noise).withColumn("_fits", F.col("n_words") >= least_words), "weighted-documents")
    # rows are dealt to tasks by ranges of the order itself, so a row's rank is its place in its range plus the size of all ranges before
    order = [F.desc("_fits"), F.desc("score"), F.asc_nulls_last(id_col)]
    ranges = stored(scored.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "drawn-documents")
    sizes = sorted((r["_range"], r["n"], r["fits"]) for r in ranges.groupBy("_range").agg(F.count("*").alias("n"), F.count_if("_fits").alias("fits")).collect())
    before = np.concatenate([[0], np.cumsum([n for _, n, _ in sizes])])
    wanted = percent * sum(fits for _, _, fits in sizes) // 100
    starts = ranges.sparkSession.createDataFrame([(r, int(b)) for (r, _, _), b in zip(sizes, before)], "_range int, _before long")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    ranked = ranges.join(F.broadcast(starts), "_range").withColumn("rank", place)
    return ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).drop("_range", "_before", "_fits")
