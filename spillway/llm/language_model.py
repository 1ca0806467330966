"""Hashed maximum-entropy language model with a class-factored softmax.

The probability of a token is that of its class, given the tokens before it,
times its own within the class. The commonest words form classes of equal
size, and a second softmax tells them apart. All other words fall into classes by
their last two bytes; within such a class a word has its smoothed share of the
corpus counts, so every word ever seen, and any unseen one, has a probability.
Features are the tokens one, two and three places back and the last two
together, hashed into weight tables.

The number of common words and of table rows grows with the fourth root of the training
tokens, so the tables grow with their square root: 5 MB for 17 million tokens, 30 MB for 6 billion.

Training is distributed: in each round the tasks add up the gradient over their texts
at the same weights, and one step follows the sum. How the texts are split into
files or tasks therefore makes no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.llm.tables import stored, whole_text
from spillway.llm.wordarrays import find_words, text_chunks

CLASS_WORDS = 64
RARE_CLASSES = 16
# Rows per feature in the table that tells apart the words of a class.
WORD_ROWS = 256
# Rank of a word that is not one of the common ones.
RARE = np.iinfo(np.int64).max
# Cells of a gradient that are added up together (1 MB), and tasks whose cells are added up first.
PIECE, SUMMED_TASKS = 262_144, 64
# A context met less often than this moves its weights by less than its error.
_DOUBT = 20.0
# Counts of this many tokens go to every worker (4 MB); those of rarer tokens are joined.
NEAR_COUNTS = 262_144
BATCH = 16_384
END = np.uint64(0x5CA1AB1E0DDBA11)
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with an end after each text, each token's rare class, and the first token of each text."""
    words = find_words(data, offsets)
    sizes = np.diff(words.first) + 1
    first = np.concatenate([[0], np.cumsum(sizes)])
    tokens = np.full(first[-1], END)
    suffix = np.zeros(first[-1], np.uint8)
    inside = np.ones(first[-1], bool)
    inside[first[1:] - 1] = False
    tokens[inside] = words.hashes()
    last = data[words.end - 1].astype(np.int64)
    before = np.where(words.end - words.start > 1, data[np.maximum(words.end - 2, 0)], 0).astype(np.int64)
    suffix[inside] = (np.where((last >= 65) & (last <= 90), last + 32, last) * 37 + np.where((before >= 65) & (before <= 90), before + 32, before)) % RARE_CLASSES
    return tokens, suffix, first


@dataclass
class Vocabulary:
    """Counts of the commonest tokens, sorted by hash, and totals of the corpus. Bounded by NEAR_COUNTS."""

    tokens: np.ndarray
    counts: np.ndarray
    rank: np.ndarray  # place among the common words, RARE if not one of them
    common_classes: int
    total: int
    distinct: int
    rare_mass: np.ndarray  # per rare class: its words' counts, their number, and one

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not here) and rank of each token."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64), np.full(len(tokens), RARE)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        same = self.tokens[at] == tokens
        return np.where(same, self.counts[at], 0), np.where(same, self.rank[at], RARE)


class Weights:
    """The two weight tables and their starting points, the logarithms of the words' own shares."""

    def __init__(self, class_bias: np.ndarray, word_bias: np.ndarray, class_rows: int):
        self.class_bias, self.word_bias = class_bias.astype(np.float32), word_bias.astype(np.float32)
        self.by_class = np.zeros((4 * class_rows, len(class_bias)), np.float32)
        self.by_word = np.zeros((3 * WORD_ROWS, *word_bias.shape), np.float32)

    def step(self, slope: Slope, rate: float) -> Weights:
        """New weights, each moved by its summed error over the times it was expected to count, and by 1 at most."""
        new = Weights(self.class_bias, self.word_bias, len(self.by_class) // 4)
        for name, bias in (("by_class", self.class_bias), ("by_word", self.word_bias)):
            error, met = getattr(slope, name), getattr(slope, f"{name}_met")
            expected = met[..., None] * _soft(np.atleast_2d(bias.astype(np.float64)))
            setattr(new, name, getattr(self, name) + np.clip(rate * error / (expected + _DOUBT), -1, 1).astype(np.float32))
        return new


class Slope:
    """Summed errors per weight, and how often each table row was met, as views of one array."""

    def __init__(self, w: Weights, cells: np.ndarray | None = None):
        shapes = [w.by_class.shape, w.by_word.shape, w.by_class.shape[:-1], w.by_word.shape[:-1]]
        ends = np.cumsum([np.prod(shape, dtype=np.int64) for shape in shapes])
        self.cells = np.zeros(ends[-1]) if cells is None else cells
        self.by_class, self.by_word, self.by_class_met, self.by_word_met = (part.reshape(shape) for part, shape in zip(np.split(self.cells, ends[:-1]), shapes))


def _features(tokens: np.ndarray, first: np.ndarray, class_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of every token's context, one column per feature."""
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    back = []
    for k in (1, 2, 3):
        t = np.full(len(tokens), END)
        t[k:] = np.where(place[k:] >= k, tokens[:-k], END)
        back.append(t)
    back.append(back[0] * np.uint64(3) + back[1])

    def rows(contexts: list[np.ndarray], size: int) -> np.ndarray:
        return np.stack([((t * m >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) + n * size for n, (t, m) in enumerate(zip(contexts, _MULTIPLIERS))], 1)

    return rows(back, class_rows), rows(back[:3], WORD_ROWS)


def _soft(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(1, keepdims=True)
    return logits


def _chances(w: Weights, outcome: np.ndarray, rank: np.ndarray, rows: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distributions over classes, and over the words of its class for each common token (listed last)."""
    logits = np.repeat(w.class_bias[None], len(outcome), 0)
    for column in rows[0].T:
        logits += w.by_class[column]
    common = np.flatnonzero(rank < RARE)
    group = outcome[common]
    inner = w.word_bias[group].copy()
    for column in rows[1].T:
        inner += w.by_word[column[common], group]
    return _soft(logits), _soft(inner) if len(common) else inner, common


def _add_rows(table: np.ndarray, met: np.ndarray, rows: np.ndarray, error: np.ndarray) -> None:
    """Add each row of `error` to the table row of its context."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    cut = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    table[rows[cut]] += np.add.reduceat(error[order], cut, 0)
    met[rows[cut]] += np.diff(cut, append=len(rows))


def _add_errors(slope: Slope, w: Weights, outcome: np.ndarray, rank: np.ndarray, rows: tuple[np.ndarray, np.ndarray]) -> None:
    """Add what happened less what the model expected, for every feature of every token."""
    classes, inner, common = _chances(w, outcome, rank, rows)
    classes *= -1
    classes[np.arange(len(outcome)), outcome] += 1
    for column in rows[0].T:
        _add_rows(slope.by_class, slope.by_class_met, column, classes)
    if len(common):
        inner *= -1
        inner[np.arange(len(common)), rank[common] % CLASS_WORDS] += 1
        for column in rows[1].T:
            _add_rows(slope.by_word.reshape(-1, CLASS_WORDS), slope.by_word_met.reshape(-1), column[common] * len(w.word_bias) + outcome[common], inner)


def count_tokens(texts: DataFrame) -> DataFrame:
    """(token, suffix, n) over all texts, one end per text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> pa.RecordBatch:
            keys, n = np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held])
            order = np.argsort(keys["token"], kind="stable")
            keys, n = keys[order], n[order]
            cut = np.flatnonzero(np.concatenate([[True], keys["token"][1:] != keys["token"][:-1]]))
            return pa.RecordBatch.from_arrays([pa.array(keys["token"][cut].view(np.int64)), pa.array(keys["suffix"][cut].astype(np.int32)), pa.array(np.add.reduceat(n, cut))], ["token", "suffix", "n"])

        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                tokens, suffix, _ = _tokens(data, offsets)
                values, at, n = np.unique(tokens, return_index=True, return_counts=True)
                keys = np.zeros(len(values), [("token", np.uint64), ("suffix", np.uint8)])
                keys["token"], keys["suffix"] = values, suffix[at]
                held.append((keys, n))
                size += len(n)
                if size > 2_000_000:
                    yield merged()
                    held, size = [], 0
        if held:
            yield merged()

    return texts.select("text").mapInArrow(count, "token long, suffix int, n long").groupBy("token").agg(F.max("suffix").alias("suffix"), F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, Weights]:
    top = counts.orderBy(F.desc("n"), "token").limit(NEAR_COUNTS).toArrow()
    token, n = top.column("token").to_numpy().view(np.uint64), top.column("n").to_numpy()
    suffix = top.column("suffix").to_numpy()
    mass, size = np.zeros(RARE_CLASSES), np.zeros(RARE_CLASSES)
    total = distinct = 0
    for r in counts.groupBy("suffix").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        mass[r["suffix"]], size[r["suffix"]] = r["n"], r["v"]
        total, distinct = total + r["n"], distinct + r["v"]
    common_classes, class_rows = max(4, round(total**0.25 / 4)), max(256, round(total**0.25 * 32))
    best = np.lexsort((token, -n))[: common_classes * CLASS_WORDS]
    rank = np.full(len(token), RARE)
    rank[best] = np.arange(len(best))
    np.subtract.at(mass, suffix[best], n[best])
    np.subtract.at(size, suffix[best], 1)
    words = np.zeros(common_classes * CLASS_WORDS)
    words[: len(best)] = n[best]
    words = words.reshape(common_classes, CLASS_WORDS)
    order = np.argsort(token)
    vocabulary = Vocabulary(token[order], n[order], rank[order], common_classes, total, distinct, mass + size + 1)
    # places without a word get no chance worth mentioning
    return vocabulary, Weights(np.log(np.concatenate([words.sum(1) + 1e-9, mass + size + 1])), np.log(words + 1e-9), class_rows)


def _encoded(vocabulary: Vocabulary, w: Weights, data: np.ndarray, offsets: np.ndarray) -> tuple:
    tokens, suffix, first = _tokens(data, offsets)
    counts, rank = vocabulary.look_up(tokens)
    outcome = np.where(rank < RARE, rank // CLASS_WORDS, vocabulary.common_classes + suffix)
    return tokens, suffix, first, counts, rank, outcome, _features(tokens, first, len(w.by_class) // 4)


def _summed(pieces: DataFrame, *keys: str) -> DataFrame:
    """Add up the cells of equal pieces, one row at a time."""

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for cells in batch.column("cells"):
                total = total + np.frombuffer(cells.as_buffer(), np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([k.as_py()]) for k in key] + [pa.array([total.astype(np.float32).tobytes()])], [*keys, "cells"])

    return pieces.groupBy(*keys).applyInArrow(add, ", ".join(f"{k} long" for k in keys) + ", cells binary")


def train(texts: DataFrame, vocabulary: Vocabulary, weights: Weights, rounds: int = 3, rate: float = 0.5) -> Weights:
    """One gradient step per round over its own share of the texts; after the last one all have been read once.

    The share of a text is set by the hash in column `part`. A task reads at least as
    many tokens as it sends back cells, so the gradients shuffled stay below the size of the texts.
    """
    context = texts.sparkSession.sparkContext
    known = context.broadcast(vocabulary)
    tasks = max(context.defaultParallelism, vocabulary.total // (rounds * (weights.by_class.size + weights.by_word.size)))
    for n in range(rounds):
        start = context.broadcast(weights)

        def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            w, slope = start.value, None
            for batch in batches:
                for _, _, data, offsets in text_chunks(batch.column("text")):
                    tokens, _, _, _, rank, outcome, rows = _encoded(known.value, w, data, offsets)
                    slope = slope or Slope(w)
                    for at in range(0, len(tokens), BATCH):
                        some = slice(at, at + BATCH)
                        _add_errors(slope, w, outcome[some], rank[some], (rows[0][some], rows[1][some]))
            for piece, at in enumerate(range(0, len(slope.cells), PIECE) if slope else ()):
                yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([slope.cells[at : at + PIECE].astype(np.float32).tobytes()])], ["piece", "cells"])

        share = texts.where(F.pmod("part", F.lit(rounds)) == n).select("text").coalesce(tasks)
        sent = share.mapInArrow(slopes, "piece long, cells binary").withColumn("tasks", F.floor(F.spark_partition_id() / SUMMED_TASKS))
        pieces = {r["piece"]: r["cells"] for r in _summed(_summed(sent, "piece", "tasks"), "piece").collect()}
        if pieces:
            cells = np.concatenate([np.frombuffer(pieces[p], np.float32) for p in sorted(pieces)])
            weights = weights.step(Slope(weights, cells), rate)
        start.unpersist()
    return weights


def score_texts(documents: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where `is_training` holds, and score all of them.

    Columns: the id, n_tokens (words and one end), n_known (tokens of the
    training texts), train_tokens, base_score (log10 probability under add-one unigrams) and score
    (log10 probability under the model).

    One row per input row; repeated rows and null ids keep theirs. Null and
    empty texts are an end alone. A null `is_training` counts as false. Without
    training rows all words are unseen. Other columns are ignored.
    """
    texts = documents.select(documents[id_col].alias("id"), whole_text(documents, text_col).alias("text"), F.coalesce(is_training, F.lit(False)).alias("train"))
    learned = texts.where("train").select("text", F.xxhash64("text").alias("part"))
    counts = stored(count_tokens(learned), "token-counts")
    vocabulary, weights = _vocabulary(counts)
    weights = train(learned, vocabulary, weights)
    context = documents.sparkSession.sparkContext
    known, model = context.broadcast(vocabulary), context.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, w = known.value, model.value
        for batch in batches:
            for row, upto, data, offsets in text_chunks(batch.column("text")):
                tokens, suffix, first, counts, rank, outcome, rows = _encoded(v, w, data, offsets)
                log_p = np.zeros(len(tokens))
                for at in range(0, len(tokens), BATCH):
                    some = slice(at, at + BATCH)
                    classes, inner, common = _chances(w, outcome[some], rank[some], (rows[0][some], rows[1][some]))
                    p = classes[np.arange(len(classes)), outcome[some]].astype(np.float64)
                    p[common] *= inner[np.arange(len(common)), rank[some][common] % CLASS_WORDS]
                    log_p[some] = np.log10(np.maximum(p, 1e-30))
                rare = rank == RARE
                log_p[rare] -= np.log10(v.rare_mass[suffix[rare]])
                seen = np.log10(counts + 1.0)
                log_p[rare] += seen[rare]
                total = lambda x: np.add.reduceat(x, first[:-1])
                # counts of the tokens that are not at hand are joined afterwards
                far = np.flatnonzero((counts == 0) & (len(v.tokens) < v.distinct))
                text = np.repeat(np.arange(upto - row), np.diff(first))[far]
                ends = np.searchsorted(text, np.arange(upto - row + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id")[row:upto],
                        pa.array(np.diff(first)),
                        pa.array(total((counts > 0).astype(np.int64))),
                        pa.array(total(seen)),
                        pa.array(total(log_p)),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens[far].view(np.int64))),
                    ],
                    ["id", "n_tokens", "near_known", "near_seen", "near_score", "far"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    scored = texts.select("id", "text").mapInArrow(score, f"id {kind}, n_tokens long, near_known long, near_seen double, near_score double, far array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "near-scores")
    far = scored.select("row", F.explode("far").alias("token")).join(counts.select("token", "n"), "token")
    far = far.groupBy("row").agg(F.count("*").alias("far_known"), F.sum(F.log10(F.col("n") + 1)).alias("far_seen"))
    n, far_seen = F.col("n_tokens"), F.coalesce("far_seen", F.lit(0.0))
    return scored.drop("far").join(far, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("near_known") + F.coalesce("far_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("near_seen") + far_seen - n * F.log10(F.lit(float(vocabulary.total + vocabulary.distinct + 1)))).alias("base_score"),
        (F.col("near_score") + far_seen).alias("score"),
    )
