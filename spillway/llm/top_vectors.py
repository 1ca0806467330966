"""Exact top-k by inner product with Fagin's threshold algorithm over sorted per-dimension lists.

Vectors lie in blocks. Within a block every dimension has a list of its vectors
in order of that component. A search goes down all lists at once, from the end
that the query's sign favours, scores what it meets, and stops when the best
score that anything further down could reach is below the k-th found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spillway.llm.tables import stored

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048
_FIRST_DEPTH = 32
# Queries scored together, which bounds the scores held at once.
_TOGETHER = 256


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, smaller ids first among equals."""
    if len(scores) > k:
        floor = np.partition(scores, -k)[-k]
        sure, tied = np.flatnonzero(scores > floor), np.flatnonzero(scores == floor)
        tied = tied[np.argsort(ids[tied], kind="stable")[: k - len(sure)]]
        places = np.concatenate([sure, tied])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))]


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query number, ids, scores) of each query's k best vectors, those with the query's own id left out.

    The lists are read from both ends to doubling depths. A vector is scored when it is
    first met, for all queries still open. A query ends when its k-th score
    is above its bound, the best score that the unread middle of the lists allows, or when
    no vector is left unmet.
    """
    n, width = vectors.shape
    # products of integers are exact in floating point while they stay below the length of its fraction
    size = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(width, 1)
    kind = np.float32 if size < 2**24 else np.float64 if size < 2**53 else object
    if kind is not object:
        vectors, queries = vectors.astype(kind), queries.astype(kind)
    else:
        vectors, queries = vectors.astype(np.int64).astype(object), queries.astype(np.int64).astype(object)
    # sorted by the components themselves: a float copy of large integers could misplace them
    lists = np.argsort(vectors, axis=0, kind="stable")
    met_at = np.full(n, n)
    ends = np.minimum(np.arange(n), np.arange(n)[::-1])
    for column in lists.T:
        met_at[column] = np.minimum(met_at[column], ends)
    order = np.argsort(met_at, kind="stable")
    met_at = met_at[order]
    for start in range(0, len(queries), _TOGETHER):
        open_ = np.arange(start, min(start + _TOGETHER, len(queries)))
        found = {int(q): (np.zeros(0, vectors.dtype), np.zeros(0, ids.dtype)) for q in open_}
        depth, read = _FIRST_DEPTH, 0
        while len(open_):
            upto = int(np.searchsorted(met_at, depth)) if width else n
            new = order[read:upto]
            if upto < n:
                top, bottom = vectors[lists[n - depth], np.arange(width)], vectors[lists[depth - 1], np.arange(width)]
                bounds = np.where(queries[open_] > 0, queries[open_] * top, queries[open_] * bottom).sum(1)
            left = []
            for at, (q, scores) in enumerate(zip(open_.tolist(), queries[open_] @ vectors[new].T)):
                others = ids[new] != own[q]
                scores, near = np.concatenate([found[q][0], scores[others]]), np.concatenate([found[q][1], ids[new][others]])
                best = _best(scores, near, k)
                scores, near = scores[best], near[best]
                if upto == n or (len(best) == k and scores[-1] > bounds[at]):
                    yield q, near, scores
                else:
                    found[q] = scores, near
                    left.append(q)
            open_, depth, read = np.array(left, np.int64), depth * 2, upto


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Pack (id, vector) rows into about equal blocks: width, block, n, ids and values as bytes."""
    count = max(1, math.ceil(rows.count() / size))

    def pack(batches: Iterator[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(list(batches)) if not isinstance(batches, pa.Table) else batches
        ids = table.column("id").to_numpy()
        values = table.column("vector").combine_chunks()
        flat = (values.flatten() if isinstance(values, pa.Array) else pa.concat_arrays([c.flatten() for c in values.chunks])).to_numpy()
        return pa.table({
            "width": table.column("width")[:1], "block": table.column("block")[:1], "n": pa.array([len(ids)]),
            "ids": pa.array([ids.astype(np.int64).tobytes()]), "values": pa.array([flat.astype(np.int64).tobytes()]),
        })

    placed = rows.select(F.size("vector").cast("long").alias("width"), F.pmod(F.xxhash64("id", F.lit(3)), F.lit(count)).alias("block"), "id", "vector")
    packed = placed.groupBy("width", "block").applyInArrow(pack, "width long, block long, n long, ids binary, values binary")
    return stored(packed, name), count


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): each query's k highest integer inner products with all other rows.

    Components x become floor(scale * x). Ties go to the smaller id; fewer than
    k other rows give fewer results. Rows with a null id, a null vector or a
    null or non-finite component take no part, as query or candidate. Vectors of
    different length are never compared. A row never matches rows with its own id.
    """
    x = F.col("vector")
    usable = vectors.select(vectors[id_col].cast("long").alias("id"), is_query.alias("is_query"), vectors[vector_col].cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    )
    whole = stored(usable.select("id", "is_query", F.transform(x, lambda v: F.floor(v * scale)).alias("vector")), "whole-vectors")
    candidates, _ = _blocks(whole.select("id", "vector"), BLOCK_VECTORS, "vector-blocks")
    queries, n_queries = _blocks(whole.where("is_query").select("id", "vector"), BLOCK_QUERIES, "query-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                v = np.frombuffer(row["values"], np.int64).reshape(len(ids), -1)
                q = np.frombuffer(row["query_values"], np.int64).reshape(len(own), -1)
                found = list(search_block(v, ids, q, own, k))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([np.full(len(i), own[n]) for n, i, _ in found] or [np.zeros(0, np.int64)])),
                        pa.array(np.concatenate([i for _, i, _ in found] or [np.zeros(0, np.int64)])),
                        pa.array(np.concatenate([s.astype(np.int64) for _, _, s in found] or [np.zeros(0, np.int64)])),
                    ],
                    ["query_id", "id", "score"],
                )

    # every block of vectors meets every block of queries: a few large rows, dealt out by both numbers
    met = candidates.withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_queries - 1).cast("long")))).join(
        queries.select("width", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("values").alias("query_values")), ["width", "query_block"]
    )
    near = met.repartition(F.col("block"), F.col("query_block")).select("ids", "values", "query_ids", "query_values").mapInArrow(search, "query_id long, id long, score long")
    # k rows of each block are left of each query; the planner cuts them to k again before the shuffle
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
