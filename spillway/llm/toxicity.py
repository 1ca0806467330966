"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Terms are words and word beginnings. Labelled rows choose the terms that speak
for the label; everything else of a text is one more term, so that a single
harsh word in a long text weighs little. The examples lie in an inverted index
of blocks, each posting block with its largest weight; a search skips every
block whose bound cannot reach the k-th similarity found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm.tables import stored, whole_text
from spillway.llm.wordarrays import Words, find_words, text_chunks

# Lengths in bytes of the word beginnings that count as terms of their own.
STEMS = (4, 5, 6)
BLOCK = 32
# Bytes of text whose terms are looked up at once.
CHUNK_BYTES = 500_000
# Weight of the words that are no terms, against that of a term: enough to tell a passing mention from abuse.
OTHER_WORDS = 0.3


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text number, term hash) of every word and word beginning."""
    text, whole = words.text_of_word(), words.hashes()
    texts, terms = [text], [whole]
    for n in STEMS:
        long = words.end - words.start > n
        part = words.hashes(np.minimum(words.start + n, words.end))[long]
        texts.append(text[long])
        terms.append(part ^ np.uint64(n))
    return np.concatenate(texts), np.concatenate(terms)


def _vectors(texts: pa.Array, terms: np.ndarray, idf: np.ndarray) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Unit TF-IDF vectors per text, as (term numbers, weights). `terms` is sorted; the last number is all other words."""
    for _, _, data, offsets in text_chunks(texts, CHUNK_BYTES):
        words = find_words(data, offsets)
        text, term = _terms(words)
        at = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
        known = terms[at] == term if len(terms) else np.zeros(len(term), bool)
        pair, count = np.unique(text[known] * (len(terms) + 1) + at[known], return_counts=True)
        text, number = np.divmod(pair, len(terms) + 1)
        first = np.searchsorted(text, np.arange(len(offsets)))
        size = np.diff(words.first)
        out = []
        for i in range(len(offsets) - 1):
            numbers = np.append(number[first[i] : first[i + 1]], len(terms))
            weights = np.log1p(np.append(count[first[i] : first[i + 1]], size[i])) * idf[numbers]
            weights[-1] *= OTHER_WORDS
            out.append((numbers, (weights / max(np.sqrt((weights**2).sum()), 1e-12)).astype(np.float32)))
        yield out


@dataclass
class ToxicityModel:
    """Labelled examples in a block-max inverted index; its size is bounded by the fitting parameters."""

    terms: np.ndarray
    idf: np.ndarray
    postings: np.ndarray  # term, block, place in block -> weight
    block_max: np.ndarray  # term, block -> largest weight
    toxic: np.ndarray
    ids: list
    neighbours: int
    slope: float = 1.0
    offset: float = 0.0

    def nearest(self, numbers: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples, all examples at the last cosine included."""
        bounds = weights @ self.block_max[numbers]
        order = np.argsort(-bounds, kind="stable")
        found = np.full(len(bounds) * BLOCK, -1.0, np.float32)
        floor, done, step = -1.0, 0, 4
        while done < len(order) and bounds[order[done]] >= floor - 1e-6:
            blocks = order[done : done + step]
            scores = np.tensordot(weights, self.postings[numbers[:, None], blocks], 1)
            found[(blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()] = scores.ravel()
            done, step = done + step, step * 2
            if done * BLOCK > self.neighbours:
                floor = np.partition(found[: len(self.toxic)], -min(self.neighbours, len(self.toxic)))[-min(self.neighbours, len(self.toxic))]
        near = np.flatnonzero(found[: len(self.toxic)] >= max(floor - 1e-6, 0))
        return near, np.minimum(found[near], 1.0)

    def vote(self, near: np.ndarray, cosine: np.ndarray) -> float:
        """Log-odds of the label among the neighbours; closer ones count for more."""
        weight = (1.02 - cosine) ** -2.0
        share = (weight * self.toxic[near]).sum() / max(weight.sum(), 1e-12)
        return float(np.log((share + 0.01) / (1.01 - share)))

    def score(self, numbers: np.ndarray, weights: np.ndarray) -> tuple[float, list, list]:
        if not len(self.toxic):
            return 0.0, [], []
        near, cosine = self.nearest(numbers, weights)
        score = 1 / (1 + np.exp(-(self.slope * self.vote(near, cosine) + self.offset)))
        best = np.lexsort((near, -cosine))[:3]
        return float(score), [self.ids[near[i]] for i in best], [float(cosine[i]) for i in best]

    def calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]], population: np.ndarray) -> None:
        """Logistic fit of the label to the vote of each example's neighbours, itself left out."""
        votes = np.zeros(len(vectors))
        for i, (numbers, weights) in enumerate(vectors):
            near, cosine = self.nearest(numbers, weights)
            votes[i] = self.vote(near[near != i], cosine[near != i])
        x = np.stack([votes, np.ones(len(votes))], 1)
        theta = np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-(x @ theta)))
            gradient = x.T @ (population * (p - self.toxic)) + 0.1 * (theta - [1.0, 0.0])
            curvature = (x.T * (population * p * (1 - p))) @ x + 0.1 * np.eye(2)
            theta = theta - np.clip(np.linalg.solve(curvature, gradient), -1, 1)
        self.slope, self.offset = max(float(theta[0]), 0.1), float(theta[1])


def fit(
    documents: DataFrame, labels: DataFrame, examples_per_label: int = 1500, max_terms: int = 1024, neighbours: int = 15,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> ToxicityModel:
    """Fit on a bounded sample: at most `examples_per_label` labelled documents of each label, chosen by a hash of the id.

    Labels other than 0 and 1 are left out. Equal labelled texts are one example, toxic if any of them is. A term
    is chosen when toxic examples hold it far more often than others do (a
    chi-square of 20 or more); the `max_terms` strongest stay.
    """
    spark = documents.sparkSession
    marked = labels.select(labels[id_col].alias("example"), labels[label_col].cast("int").alias("toxic")).where("toxic in (0, 1) and example is not null").groupBy("example").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    by_hash = [F.xxhash64("example"), F.col("example")]
    sample = marked.where("toxic = 1").orderBy(*by_hash).limit(examples_per_label).unionByName(marked.where("toxic = 0").orderBy(*by_hash).limit(examples_per_label))
    texts = documents.select(documents[id_col].alias("example"), whole_text(documents, text_col).alias("text"))
    alike = texts.join(F.broadcast(sample), "example").groupBy("text").agg(F.max(F.struct("toxic", "example")).alias("kept"))
    rows = stored(alike.select("kept.example", "kept.toxic", "text"), "toxicity-examples")

    def term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for row, _, data, offsets in text_chunks(batch.column("text")):
                text, term = _terms(find_words(data, offsets))
                order = np.lexsort((term, text))
                text, term = text[order], term[order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(term[new].view(np.int64)), pa.array(toxic[row + text[new]].astype(np.int32))], ["term", "toxic"])

    n_toxic = min(totals.get(1, 0), examples_per_label)
    n_clean = min(totals.get(0, 0), examples_per_label)
    counts = rows.select("text", "toxic").mapInArrow(term_rows, "term long, toxic int").groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    a, b, n1, n0 = F.col("a").cast("double"), F.col("b").cast("double"), float(n_toxic), float(n_clean)
    surprise = (n1 + n0) * F.pow(a * (n0 - b) - b * (n1 - a), 2) / F.greatest(n1 * n0 * (a + b) * (n1 + n0 - a - b), F.lit(1.0))
    chosen = counts.where((a >= 2) & (a * n0 > 4 * b * n1)).withColumn("surprise", surprise).where("surprise >= 20").orderBy(F.desc("surprise"), "term").limit(max_terms)
    found = sorted((np.int64(r["term"]).view(np.uint64), r["a"] + r["b"]) for r in chosen.collect())
    terms = np.array([t for t, _ in found], np.uint64)
    held = np.array([n for _, n in found] + [n_toxic + n_clean], float)
    idf = np.log1p((n_toxic + n_clean) / np.maximum(held, 1))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = [v for chunk in _vectors(batch.column("text"), terms, idf) for v in chunk]
            yield pa.RecordBatch.from_arrays(
                [batch.column("example"), batch.column("toxic"), pa.array([n.tolist() for n, _ in flat], pa.list_(pa.int32())), pa.array([w.tolist() for _, w in flat], pa.list_(pa.float32()))],
                ["example", "toxic", "numbers", "weights"],
            )

    kind = rows.schema["example"].dataType.simpleString()
    got = rows.select("example", "toxic", "text").mapInArrow(vectors, f"example {kind}, toxic int, numbers array<int>, weights array<float>").collect()
    # alike examples side by side, so that whole blocks can be skipped
    got.sort(key=lambda r: (r["toxic"], max(zip(r["weights"][:-1], r["numbers"]), default=(0, -1))[1], r["example"]))
    blocks = -(-len(got) // BLOCK)
    dense = np.zeros((len(terms) + 1, blocks * BLOCK), np.float32)
    for i, r in enumerate(got):
        dense[r["numbers"], i] = r["weights"]
    postings = dense.reshape(len(terms) + 1, blocks, BLOCK)
    toxic = np.array([r["toxic"] for r in got], float)
    kept = {1: toxic.sum(), 0: (1 - toxic).sum()}
    model = ToxicityModel(terms, idf, postings, postings.max(2), toxic, [r["example"] for r in got], neighbours)
    if 0 < toxic.sum() < len(toxic):
        population = np.array([totals[r["toxic"]] / kept[r["toxic"]] for r in got])
        model.calibrate([(np.array(r["numbers"]), np.array(r["weights"], np.float32)) for r in got], population)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every whole text: id, score in 0..1, the nearest examples and their cosines.

    One row per input row, repeated rows and null ids included. Null, empty
    and blank texts are compared as texts without any term. Without labelled
    examples every score is 0. Columns named in `keep` are passed on, others
    are dropped. No documents give no rows.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)
    kind = dict(documents.dtypes)[id_col]

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        known: dict[bytes, tuple] = {}
        for batch in batches:
            out = []
            for chunk in _vectors(batch.column("_text"), m.terms, m.idf):
                for numbers, weights in chunk:
                    key = numbers.tobytes() + weights.tobytes()
                    if key not in known:
                        if len(known) > 50_000:
                            known.clear()
                        known[key] = m.score(numbers, weights)
                    out.append(known[key])
            example = pa.array([x[1] for x in out], schema_ids)
            arrays = [batch.column(c) for c in (id_col, *keep)]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array([x[0] for x in out], pa.float64()), example, pa.array([x[2] for x in out], pa.list_(pa.float64()))],
                [id_col, *keep, "score", "nearest", "cosines"],
            )

    from pyspark.sql.pandas.types import to_arrow_type

    schema_ids = pa.list_(to_arrow_type(documents.schema[id_col].dataType))
    columns = ", ".join(f"`{c}` {dict(documents.dtypes)[c]}" for c in (id_col, *keep))
    chosen = documents.select(*(documents[c] for c in (id_col, *keep)), whole_text(documents, text_col).alias("_text"))
    return chosen.mapInArrow(scores, f"{columns}, score double, nearest array<{kind}>, cosines array<double>")
