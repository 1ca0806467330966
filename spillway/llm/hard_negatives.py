"""Hard negatives: rows of another label that score close to, but below, an anchor's positives.

Vectors lie in blocks, each with its own R-tree, packed by sorting and tiling (STR). The
bounding box of a node gives an interval for each coordinate's share of an inner
product, and so one for the product. A search opens nodes best first and skips a box
whose interval misses the wanted score windows or ends below the k-th result found.
"""

from __future__ import annotations

import math
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spillway.llm.tables import stored

BLOCK_VECTORS = 8_192
BLOCK_ANCHORS = 8_192
LEAF = 128
FAN = 8


class BoxTree:
    """Vectors in the order of their leaves, and per level the lower and upper corners of the boxes."""

    def __init__(self, vectors: np.ndarray):
        spread = np.argsort(-vectors.astype(float).var(0), kind="stable").tolist() if len(vectors) else []
        self.order = np.concatenate([np.zeros(0, np.int64), *self._tiles(vectors, np.arange(len(vectors)), spread)])
        self.vectors = vectors[self.order]
        low = high = self.vectors
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(low) > 1 or not self.levels:
            cuts = np.arange(0, len(low), FAN if self.levels else LEAF)
            low, high = np.minimum.reduceat(low, cuts, 0), np.maximum.reduceat(high, cuts, 0)
            self.levels.append((low, high))

    @classmethod
    def _tiles(cls, vectors: np.ndarray, rows: np.ndarray, coordinates: list[int]) -> list[np.ndarray]:
        """Sort by the first coordinate, cut into slabs of whole leaves, and tile each slab by the other coordinates."""
        leaves = math.ceil(len(rows) / LEAF)
        if leaves <= 1 or not coordinates:
            return [rows]
        slabs = math.ceil(leaves ** (1 / len(coordinates)))
        rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
        size = math.ceil(leaves / slabs) * LEAF
        return [tile for at in range(0, len(rows), size) for tile in cls._tiles(vectors, rows[at : at + size], coordinates[1:])]

    def search(self, query: np.ndarray, fits: np.ndarray, windows: list[tuple[float, float]], k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Places and scores of rows that hold, for every window, its k highest scores and all ties; and the leaves read.

        `fits` marks the rows, in leaf order, that may be found at all.
        """
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        scores, seen = np.zeros(len(self.vectors), self.vectors.dtype), np.zeros(len(self.vectors), bool)
        least = [low for low, _ in windows]
        queue: list[tuple] = []

        def push(level: int, first: int, upto: int) -> None:
            low, high = (corner[first:upto] for corner in self.levels[level])
            for n, (best, worst) in enumerate(zip((high @ up + low @ down).tolist(), (low @ up + high @ down).tolist())):
                heappush(queue, (-best, level, first + n, worst))

        push(len(self.levels) - 1, 0, 1)
        read, check = 0, 1
        while queue:
            best, level, box, worst = heappop(queue)
            if not any(-best >= low and worst <= high for low, (_, high) in zip(least, windows)):
                continue
            if level:
                push(level - 1, box * FAN, min((box + 1) * FAN, len(self.levels[level - 1][0])))
                continue
            rows = slice(box * LEAF, (box + 1) * LEAF)
            scores[rows], seen[rows] = self.vectors[rows] @ query, fits[rows]
            read += 1
            if read == check:  # the k-th results are looked up after 1, 2, 4, ... leaves
                check *= 2
                found = scores[seen]
                for n, (low, high) in enumerate(windows):
                    inside = found[(found >= low) & (found <= high)]
                    if len(inside) >= k:
                        least[n] = np.partition(inside, -k)[-k]
        at = np.flatnonzero(seen)
        return at, scores[at], read


def _exact(*tables: np.ndarray) -> list[np.ndarray]:
    """Integer tables as floating-point ones where all their inner products stay exact, else as Python integers."""
    size = math.prod(float(np.abs(t.astype(float)).max(initial=0)) for t in tables) * max(tables[0].shape[1], 1)
    return [t.astype(np.float32 if size < 2**24 else np.float64 if size < 2**53 else object) for t in tables]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks)]).astype(np.int64).reshape(rows, -1)


def _nearest(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, window, id, score, rank): per anchor and score window, its k highest scoring rows of its own or of other labels.

    Every block of rows meets every block of anchors in a task of its own; both
    have a bounded size, however labels and vectors are spread.
    """
    n_rows, n_anchors = max(1, math.ceil(rows.count() / BLOCK_VECTORS)), max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")

    def search(_, table: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
        if len(table) and len(asked):
            vectors, queries = _exact(_matrix(table["vector"], len(table)), _matrix(asked["vector"], len(asked)))
            tree = BoxTree(vectors)
            ids, labels = table["id"].to_numpy()[tree.order], table["label"].to_numpy()[tree.order]
            for query, own, label, windows in zip(queries, asked["id"].to_pylist(), asked["label"].to_pylist(), asked["windows"].to_pylist()):
                fits = (labels == label) & (ids != own) if same_label else labels != label
                bounds = [(w["low"], w["high"]) for w in windows]
                at, scores, _ = tree.search(query, fits, bounds, k)
                for n, (low, high) in enumerate(bounds):
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    if len(inside) > k:
                        inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
                    best = inside[np.lexsort((ids[at[inside]], -scores[inside]))[:k]]
                    for column, values in zip(found, (np.full(len(best), own), np.full(len(best), n), ids[at[best]], scores[best])):
                        column.append(values.astype(np.int64))
        return pa.table(dict(zip(("anchor_id", "window", "id", "score"), map(np.concatenate, found))))

    key = ["width", "block", "anchor_block"]
    left = rows.select("width", part(n_rows, 3).alias("block"), all_of(n_anchors).alias("anchor_block"), "id", "label", "vector")
    # anchors come from the same table; new names tell their columns from those of the rows
    asked_for = [F.col(c).alias(c) for c in ("width", "id", "label", "vector", "windows")]
    right = anchors.select(all_of(n_rows).alias("block"), part(n_anchors, 5).alias("anchor_block"), *asked_for)
    near = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "anchor_id long, window long, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90,
    scale: float = 256.0, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are its best other rows of the same label. For each of
    them, negatives are the best rows of other labels that score between `low_percent` and
    `high_percent` of the positive's score. Scores are inner products of the integers floor(scale * x);
    ties go to the smaller id. Fewer rows give fewer results, and a positive whose
    window is empty gives none. Rows with a null id, label or vector, or a null or non-finite component,
    take no part. Vectors of different length are never compared. Other columns are ignored.
    """
    x = F.col("vector")
    named = vectors.select(
        vectors[id_col].cast("long").alias("id"), vectors[label_col].cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), vectors[vector_col].cast("array<double>").alias("vector"),
    )
    usable = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = stored(usable.select("id", "label", "is_anchor", F.size(x).alias("width"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")), "labelled-vectors")
    anchors = rows.where("is_anchor")
    anywhere = F.array(F.struct(F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    best = stored(_nearest(rows, anchors.withColumn("windows", anywhere), True, positives), "positives")

    def share(percent: int, up: bool) -> Column:
        part = F.col("score") * percent / F.lit(100)
        return (F.ceil(part) if up else F.floor(part)).alias("high" if not up else "low")

    held = F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), share(low_percent, True), share(high_percent, False))
    wanted = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(held)).alias("windows"))  # at most `positives` each
    found = _nearest(rows, anchors.join(wanted, "id"), False, negatives).select("anchor_id", (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    known = best.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(known, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
