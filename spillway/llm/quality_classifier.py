"""Text quality by logistic regression over hashed word n-grams, trained with follow-the-regularised-leader updates.

Words are runs of letters and digits, or of symbols. Every run of one to three words
is a feature, and so is every run of three word shapes, which tells headlines,
markup and lists even where the words themselves are rare. Word triples that a text
repeats count under one feature more. Features are hashed into a table of fixed
size; a text's score is the dot product of their frequencies with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm.tables import whole_text
from spillway.llm.wordarrays import Words, find_words, mix, text_chunks

BUCKETS = 1 << 18
AGAIN = 0  # the bucket of repeated word triples; no other feature falls into it
_KINDS = np.full(256, 1, np.uint8)  # letters, those outside ASCII included
_KINDS[:128] = 2  # symbols
_KINDS[48:58] = _KINDS[65:91] = _KINDS[97:123] = 1
_KINDS[[9, 10, 11, 12, 13, 32]] = 0


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters and digits, and runs of symbols, within each text."""
    kind = _KINDS[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[offsets] = True
    cuts = np.flatnonzero(new)
    solid = kind[cuts[:-1]] > 0
    start = cuts[:-1][solid]
    return replace(find_words(data, offsets), start=start, end=cuts[1:][solid], first=np.searchsorted(start, offsets))


def _shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Lower, capitalised, upper or mixed case, with digits; symbols stand for themselves."""
    data = words.data
    sums = lambda held: np.concatenate([[0], np.cumsum(held, dtype=np.int64)])
    upper, digit = sums((data >= 65) & (data <= 90)), sums((data >= 48) & (data <= 57))
    n_upper, n_digit = upper[words.end] - upper[words.start], digit[words.end] - digit[words.start]
    first_upper = (data[words.start] >= 65) & (data[words.start] <= 90)
    case = np.where(n_upper == 0, 0, np.where(first_upper & (n_upper == 1), 1, np.where(2 * n_upper > words.end - words.start, 2, 3)))
    shape = (case + 4 * (n_digit > 0) + 1).astype(np.uint64)
    return np.where(_KINDS[data[words.start]] == 2, hashes, shape)


def _buckets(values: np.ndarray, family: int) -> np.ndarray:
    return (mix(values + np.uint64(family)) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def ngram_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every feature of the texts data[offsets[i]:offsets[i + 1]]."""
    words = _words(data, offsets)
    text, one = words.text_of_word(), words.hashes()
    shape = _shapes(words, one)
    two = mix(one[:-1] * np.uint64(3)) + one[1:]
    three = mix(two[:-1] * np.uint64(5)) + one[2:]
    shapes = mix(mix(shape[:-2] * np.uint64(3)) + shape[1:-1]) + shape[2:]
    within_two, within_three = text[1:] == text[:-1], text[2:] == text[:-2]
    held, triple = text[2:][within_three], three[within_three]
    order = np.lexsort((triple, held))
    again = order[1:][(triple[order[1:]] == triple[order[:-1]]) & (held[order[1:]] == held[order[:-1]])]
    return (
        np.concatenate([text, text[1:][within_two], held, held, held[again]]),
        np.concatenate([_buckets(one, 1), _buckets(two[within_two], 2), _buckets(triple, 3), _buckets(shapes[within_three], 4), np.full(len(again), AGAIN)]),
    )


@dataclass
class QualityModel:
    """Weights of the buckets (zero for most) and of the constant feature."""

    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        text, bucket = ngram_features(data, offsets)
        n = len(offsets) - 1
        size = np.bincount(text, minlength=n)
        odds = SCALE * np.bincount(text, self.weights[bucket], n) / np.maximum(size, 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


# Frequencies of a text's features add up to this.
SCALE = 10.0


class RegularisedLeader:
    """Online logistic regression: each weight follows the leader of all losses so far plus an L1 and an L2 term."""

    def __init__(self, size: int, rate: float = 3.0, sparsity: float = 0.02, shrinkage: float = 0.0):
        self.pull, self.energy = np.zeros(size), np.zeros(size)
        self.rate, self.sparsity, self.shrinkage = rate, sparsity, shrinkage

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        pull = self.pull[at]
        beyond = np.sign(pull) * np.maximum(np.abs(pull) - self.sparsity, 0)
        return -beyond / ((1 + np.sqrt(self.energy[at])) / self.rate + self.shrinkage)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int, importance: float) -> None:
        """One example, given by its distinct features and their values."""
        weights = self.weights(at)
        slope = importance * (1 / (1 + np.exp(-np.clip(weights @ values, -500, 500))) - label) * values
        energy = self.energy[at] + slope**2
        self.pull[at] += slope - (np.sqrt(energy) - np.sqrt(self.energy[at])) / self.rate * weights
        self.energy[at] = energy


def fit(
    documents: DataFrame, labels: DataFrame, examples_per_label: int = 10_000, passes: int = 3,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> QualityModel:
    """Fit on a bounded sample: at most `examples_per_label` labelled documents of each label, chosen by a hash of the id.

    Where a label has more rows than that, its examples count for more, so that
    scores stay probabilities. Labels other than 0 and 1, null ids and ids with both
    labels are left out. Without examples every score is 0.5.
    """
    marked = (
        labels.select(labels[id_col].alias("example"), labels[label_col].cast("int").alias("label"))
        .where("label in (0, 1) and example is not null")
        .groupBy("example").agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other").drop("other")
    )
    totals = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    by_hash = [F.xxhash64("example"), F.col("example")]
    sample = marked.where("label = 1").orderBy(*by_hash).limit(examples_per_label).unionByName(marked.where("label = 0").orderBy(*by_hash).limit(examples_per_label))
    importance = {label: n / min(n, examples_per_label) for label, n in totals.items()}
    most = max(importance.values(), default=1.0)
    texts = documents.select(documents[id_col].alias("example"), whole_text(documents, text_col).alias("text")).join(F.broadcast(sample), "example")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = RegularisedLeader(BUCKETS + 1)
        for batch in batches:
            truth = batch.column("label").to_pylist()
            for row, upto, data, offsets in text_chunks(batch.column("text")):
                text, bucket = ngram_features(data, offsets)
                order = np.argsort(text, kind="stable")
                bucket, first = bucket[order], np.searchsorted(text[order], np.arange(upto - row + 1))
                for i in range(upto - row):
                    at, n = np.unique(bucket[first[i] : first[i + 1]], return_counts=True)
                    values = np.append(SCALE * n / max(n.sum(), 1), 1.0)
                    label = truth[row + i]
                    leader.learn(np.append(at, BUCKETS), values, label, importance[label] / most)
        yield pa.RecordBatch.from_arrays([pa.array([leader.weights(slice(None)).astype(np.float32).tobytes()])], ["weights"])

    # the updates of one example need those before it: one task reads the bounded sample, in an order free of chance
    passes_ = texts.select("example", "label", "text", F.explode(F.sequence(F.lit(1), F.lit(passes))).alias("pass"))
    ordered = passes_.repartition(1).sortWithinPartitions("pass", F.xxhash64("example", "pass"), "example", "text")
    found = ordered.select("label", "text").mapInArrow(learn, "weights binary").collect()
    weights = np.frombuffer(found[0]["weights"], np.float32) if found else np.zeros(BUCKETS + 1, np.float32)
    return QualityModel(weights[:BUCKETS], float(weights[BUCKETS]))


def score_quality(documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and `score`, the probability that a text deserves label 1, from its whole text alone.

    One row per input row, repeated rows and null ids included. Null, empty and blank
    texts have no features and get the score of the constant alone. Other
    columns are ignored, and no documents give no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.score(data, offsets) for _, _, data, offsets in text_chunks(batch.column("_text"))]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(np.concatenate(parts) if parts else np.zeros(0))], ["_id", "score"])

    chosen = documents.select(documents[id_col].alias("_id"), whole_text(documents, text_col).alias("_text"))
    return chosen.mapInArrow(score, f"_id {chosen.schema['_id'].dataType.simpleString()}, score double").withColumnRenamed("_id", id_col)
