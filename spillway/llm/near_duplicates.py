"""Near-duplicate documents by bottom-k sketches, inverted lists and exact Jaccard.

One hash function orders all word shingles. A document keeps its `SKETCH`
smallest shingle hashes. Inverted lists of retained values bring together
documents that may be alike, an estimate from the union of two sketches drops
the unlike ones, and the exact Jaccard similarity of the full sets decides.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.llm.components import connected
from spillway.llm.tables import stored, whole_text
from spillway.llm.wordarrays import find_words, mix, text_chunks

SKETCH = 160
# Lists for large sets are keyed by RUN retained values in a row among the RUN_DEPTH smallest. For two
# sets at similarity 0.8 the chance that no run survives is below one in a million.
RUN = 3
RUN_DEPTH = 40
# Estimates may fall this many standard deviations short of the similarity before a pair is dropped.
DEVIATIONS = 6.0
# Sets of up to this many shingles are listed by single values.
SMALL = 75
# Documents in one part of a large group, and set values in it. Two parts are compared at a time,
# by so many distinct values at once, which takes about 150 MB.
BLOCK_DOCUMENTS = 1024
BLOCK_VALUES = 1_000_000
BLOCK_COLUMNS = 4096
# Bits of the map that says which documents' texts are needed: 4 MB, whatever the number of documents.
KEY_BITS = 1 << 25

_U = np.uint64


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words is one shingle."""
    for _, _, data, offsets in text_chunks(texts):
        words = find_words(data, offsets)
        hashes = words.hashes()
        rolled = hashes.copy()
        for k in range(1, width):
            rolled[: len(hashes) - k] = rolled[: len(hashes) - k] * _U(0x9E3779B97F4A7C15 + 2 * k) + hashes[k:]
        rolled = mix(rolled).view(np.int64)
        for first, last in zip(words.first[:-1], words.first[1:]):
            if last - first >= width:
                yield np.unique(rolled[first : last - width + 1])
            elif last > first:
                whole = np.zeros(1, _U)
                for h in hashes[first:last]:
                    whole = whole * _U(0x9E3779B97F4A7C15) + h
                yield mix(whole + _U(last - first)).view(np.int64)
            else:
                yield np.zeros(0, np.int64)


def _lists(arrays: list[np.ndarray], kind: type = np.int64) -> pa.ListArray:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, kind), *arrays])))


def _list_keys(values: np.ndarray, similarity: float) -> np.ndarray:
    """The inverted lists that a set belongs to.

    Two small sets at the threshold must share one of their first
    n - ceil(similarity * n) + 1 values, so these lists miss nothing. Large
    sets use runs. Sizes in between use both, so that sets of the two kinds meet.
    """
    n, v, found = len(values), values.view(_U), [np.zeros(0, _U)]
    if n <= SMALL:
        found.append(mix(v[: n - math.ceil(similarity * n - 1e-9) + 1 if n else 0]))
    if n >= math.floor(similarity * SMALL):
        v = v[:RUN_DEPTH]
        run = v[: len(v) - RUN + 1].copy()
        for k in range(1, RUN):
            run = run * _U(0x9E3779B97F4A7C15) + v[k : len(v) - RUN + 1 + k]
        found.append(mix(run + _U(1)))
    return np.concatenate(found).view(np.int64)


def _sketches(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """doc_key, doc_id, size, two checksums of the whole set, the retained values (their upper halves) and list keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high, kept, keys = [], [], [], [], []
            for values in _shingle_sets(batch.column("text"), width):
                sizes.append(len(values))
                low.append(int(values.sum()))
                high.append(int(mix(values.view(_U)).view(np.int64).sum()))
                kept.append((values[:SKETCH] >> 32).astype(np.int32))
                keys.append(_list_keys(values, similarity))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_key"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), _lists(kept, np.int32), _lists(keys)],
                ["doc_key", "doc_id", "size", "low", "high", "sketch", "list_keys"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"doc_key long, doc_id {kind}, size long, low long, high long, sketch array<int>, list_keys array<long>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = list(_shingle_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_arrays([batch.column("doc_key"), _lists(arrays)], ["doc_key", "shingles"])

    return docs.mapInArrow(sets, "doc_key long, shingles array<long>")


def _texts_of(keys: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_key and text of the documents with the given distinct keys, each once.

    Few documents are asked for, so a bit map of the keys is sent to the scan
    and drops most others before any text is shuffled; the join decides. With
    more keys than the map has room for, it only lets more texts through.
    """
    place = F.pmod("doc_key", F.lit(KEY_BITS)) + 1
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marked = keys.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(position).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        docs.select("doc_key", "text", bucket.alias("bucket"))
        .join(F.broadcast(marked), "bucket")
        .where(F.getbit(byte, (position % 8).cast("int")) == 1)
        .select("doc_key", "text")
        .join(keys, "doc_key")
        .dropDuplicates(["doc_key"])
    )


def _may_be_alike(similarity: float) -> Column:
    """Sizes allow the similarity, and the union sketch of a and b does not speak against it.

    At the similarity the union has u members, of which the sketch holds k; the
    share of common ones among k of u has the deviation used here. Where the
    sketches hold everything it is 0 and the estimate is exact.
    """
    a, b = F.col("a.sketch"), F.col("b.sketch")
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    share = F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)
    u = (F.col("a.size") + F.col("b.size")) / (1 + similarity)
    k = F.least(F.lit(float(SKETCH)), u)
    deviation = F.sqrt(similarity * (1 - similarity) / k * F.greatest(1 - k / u, F.lit(0.0)))
    # upper halves of hashes may agree by chance, which moves the count by one at most in practice
    return (F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * (similarity - 1e-9)) & (share >= similarity - DEVIATIONS * deviation - 1.5 / k)


def _common_values(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many values every two sets have in common; the sets lie one after another in `values`."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    _, column, seen = np.unique(values, return_inverse=True, return_counts=True)
    often = seen > 1
    owner, column = owner[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(lengths), len(lengths)), np.float32)
    for first in range(0, int(often.sum()), BLOCK_COLUMNS):
        low, high = np.searchsorted(column, [first, first + BLOCK_COLUMNS])
        rows, places = np.unique(owner[low:high], return_inverse=True)
        marks = np.zeros((len(rows), int(column[high - 1]) - first + 1), np.float32)
        marks[places, column[low:high] - first] = 1
        common[np.ix_(rows, rows)] += marks @ marks.T
    return common


def _may_be_alike_in_block(size: np.ndarray, values: np.ndarray, lengths: np.ndarray, similarity: float) -> np.ndarray:
    """As `_may_be_alike` for every two sketches, but the union is counted up to
    the smaller of their largest values, below which both are complete."""
    common, ends = _common_values(values, lengths), np.cumsum(lengths)
    limit = np.where(size > SKETCH, values[ends - 1], np.iinfo(np.int32).max)
    # below[i, j]: values of i up to the limit of j
    below = np.stack([np.searchsorted(values[e - k : e], limit, "right") for e, k in zip(ends, lengths)])
    own = below.diagonal()
    k = np.where(limit[:, None] <= limit, own[:, None] + below.T, below + own) - common
    u = (size[:, None] + size) / (1 + similarity)
    deviation = np.sqrt(similarity * (1 - similarity) / k * np.maximum(1 - k / u, 0))
    return (common / k >= similarity - DEVIATIONS * deviation - 1.5 / k) & (np.minimum(size[:, None], size) >= np.maximum(size[:, None], size) * (similarity - 1e-9))


def _alike_in_block(size: np.ndarray, values: np.ndarray, lengths: np.ndarray, similarity: float) -> np.ndarray:
    """Which two full sets have at least the similarity."""
    common = _common_values(values, lengths).astype(np.int64)
    return common * 10_000 >= (size[:, None] + size - common) * round(similarity * 10_000)


def _forest(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Just enough of the links to connect what they connect.

    The search goes from first to last, so that blocks with the same documents
    in the same order give mostly the same links.
    """
    left, right, seen = [], [], np.zeros(len(linked), bool)
    for root in np.flatnonzero(linked.any(1)):
        ahead = deque([] if seen[root] else [root])
        seen[root] = True
        while ahead:
            i = ahead.popleft()
            found = np.flatnonzero(linked[i] & ~seen)
            seen[found] = True
            left += [i] * len(found)
            right += found.tolist()
            ahead.extend(found.tolist())
    return left, right


def _linked_in_blocks(groups: DataFrame, sets: DataFrame, alike: Callable[..., np.ndarray], similarity: float) -> DataFrame:
    """Links (left, right) that connect all alike members of each group not connected before.

    `groups` has group, doc_key, component and parts; `sets` has doc_key, size
    and the sorted `members` to compare. A large group is cut into parts, and
    every two parts meet in a block of their own, so no task holds a whole
    group. A block gives fewer links than it has documents.
    """
    blocks = (
        groups.withColumn("part", F.pmod(F.xxhash64("doc_key", "group"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "doc_key", "component")
    )

    def links(rows: pa.RecordBatch) -> pa.RecordBatch:
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        block, keys, size, component = (rows.column(c).to_numpy() for c in ("block", "doc_key", "size", "component"))
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(block)]])
        for first, last in zip(cuts[:-1], cuts[1:]):
            one = component[first:last]
            if (one != one[0]).any():
                members = rows.column("members").slice(first, last - first)
                found = alike(size[first:last], members.flatten().to_numpy(), members.value_lengths().to_numpy(), similarity)
                a, b = _forest(found & (one[:, None] != one))
                left.append(keys[first:last][a])
                right.append(keys[first:last][b])
        a, b = np.concatenate(left), np.concatenate(right)
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["left", "right"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            block = batch.column("block").to_numpy()
            if held and held[0].column("block")[0].as_py() != block[0]:
                yield links(pa.concat_batches(held))
                held = []
            # the last block may go on in the next batch
            whole = int(np.flatnonzero(block != block[-1])[-1]) + 1 if block[0] != block[-1] else 0
            if whole:
                yield links(pa.concat_batches([*held, batch.slice(0, whole)]))
                held = []
            held.append(batch.slice(whole))
        if held:
            yield links(pa.concat_batches(held))

    return blocks.join(sets, "doc_key").repartition("block").sortWithinPartitions("block", "doc_key").mapInArrow(compare, "left long, right long").distinct()


def _open_links(shared: DataFrame, labels: DataFrame, members: DataFrame, docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links between alike documents that share a list and are not connected yet.

    The first member of each list has met all others before, so it stays out,
    and lists with the same other members are compared once. What the sketches
    connect forms clusters, within which the full sets are compared.
    """
    labels = labels.withColumnRenamed("node", "doc_key")
    placed = stored(
        shared.where("hub <> doc_key").join(labels, "doc_key", "left").select("list_key", "doc_key", F.coalesce("component", "doc_key").alias("component")),
        "placed-lists",
    )
    lists = (
        placed.groupBy("list_key")
        .agg(
            F.count("*").alias("n"), F.min("doc_key").alias("first"), F.max("doc_key").alias("last"), F.bit_xor(F.xxhash64("doc_key")).alias("mixed"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        )
        .where("low <> high").groupBy("n", "first", "last", "mixed").agg(F.min("list_key").alias("list_key"))
        .select("list_key", F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int").alias("parts"))
    )
    groups = placed.join(lists, "list_key").withColumnRenamed("list_key", "group")
    maybe = stored(_linked_in_blocks(groups, members.withColumnRenamed("sketch", "members"), _may_be_alike_in_block, similarity), "maybe-linked")

    clusters = connected(maybe, "left", "right").select(F.col("node").alias("doc_key"), F.col("component").alias("group"))
    sets = stored(_full_sets(_texts_of(clusters.select("doc_key"), docs), width), "cluster-sets").select("doc_key", F.size("shingles").cast("long").alias("size"), F.col("shingles").alias("members"))
    parts = (
        clusters.join(sets.select("doc_key", "size"), "doc_key").groupBy("group")
        .agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("size") / BLOCK_VALUES)).cast("int").alias("parts"))
    )
    groups = clusters.join(parts, "group").join(labels, "doc_key", "left").select("group", "doc_key", F.coalesce("component", "doc_key").alias("component"), "parts")
    return _linked_in_blocks(groups, sets, _alike_in_block, similarity)


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs (left, right) whose full shingle sets reach the similarity."""
    needed = pairs.select(F.col("left").alias("doc_key")).distinct().unionByName(pairs.select(F.col("right").alias("doc_key")).distinct()).distinct()
    sets = stored(_full_sets(_texts_of(needed, docs), width), "shingle-sets")
    common = F.size(F.array_intersect("a.shingles", "b.shingles")).cast("long")
    union = F.size("a.shingles") + F.size("b.shingles") - common
    return (
        pairs.join(sets.alias("a"), F.col("left") == F.col("a.doc_key"))
        .join(sets.alias("b"), F.col("right") == F.col("b.doc_key"))
        .where(common * 10_000 >= union * round(similarity * 10_000))
        .select("left", "right")
    )


def near_duplicate_groups(
    documents: DataFrame, similarity: float = 0.8, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, doc_key, n_shingles, component_id and kept.

    Documents are linked when their sets of distinct word shingles have at least
    the given Jaccard similarity; a component is what links reach, and its
    component_id the smallest id in it. `kept` marks the document with that id.

    * Null, empty or blank texts have no shingles, link with nothing and are kept.
    * A text of fewer words than a shingle is one shingle of all its words.
    * Copies of a text are one class from the start; classes are compared once.
    * Repeated rows and repeated ids each keep a row. A null id is never a
      component's id unless all ids of the component are null; then it is null.
    * Other columns are ignored. No documents give no rows.

    doc_key is a 64-bit hash of id and text, by which callers can join back.

    Links that join members of one component already are not looked for: each
    list first links its members to one of them, and only members still in
    different components are compared afterwards.
    """
    docs = documents.select(documents[id_col].alias("doc_id"), whole_text(documents, text_col).alias("text"))
    docs = docs.select(F.xxhash64("doc_id", "text").alias("doc_key"), "doc_id", "text")
    sketches = stored(_sketches(docs, shingle_words, similarity), "sketches")

    same_set = ["size", "low", "high"]
    classes = stored(
        sketches.where("size > 0").groupBy(*same_set).agg(F.min("doc_key").alias("doc_key"), F.min("doc_id").alias("min_id"), F.min_by(F.struct("sketch", "list_keys"), "doc_key").alias("kept"))
        .select(*same_set, "doc_key", "min_id", "kept.*"),
        "set-classes",
    )
    entries = stored(classes.select("doc_key", F.explode("list_keys").alias("list_key")), "list-entries")
    hubs = entries.groupBy("list_key").agg(F.count("*").alias("n"), F.min("doc_key").alias("hub")).where("n > 1").drop("n")
    shared = stored(entries.join(hubs, "list_key"), "shared-lists")

    members = classes.select("doc_key", "size", "sketch")
    hub_pairs = shared.where("hub <> doc_key").select(F.col("hub").alias("left"), F.col("doc_key").alias("right")).distinct()
    hub_pairs = (
        hub_pairs.join(members.alias("a"), F.col("left") == F.col("a.doc_key"))
        .join(members.alias("b"), F.col("right") == F.col("b.doc_key"))
        .where(_may_be_alike(similarity))
        .select("left", "right")
    )
    links = stored(_confirmed(stored(hub_pairs, "hub-pairs"), docs, shingle_words, similarity), "hub-links")
    labels = connected(links, "left", "right")

    more = stored(_open_links(shared, labels, members, docs, shingle_words, similarity), "open-links")
    labels = connected(links.unionByName(more), "left", "right")

    grouped = classes.join(labels.withColumnRenamed("node", "doc_key"), "doc_key", "left").select(
        *same_set, "min_id", F.coalesce("component", "doc_key").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("min_id").alias("component_id"))
    named = grouped.join(smallest, "component").select(*same_set, "component_id")
    return (
        sketches.drop("sketch")
        .join(named, same_set, "left")
        .select(
            "doc_id",
            "doc_key",
            F.col("size").alias("n_shingles"),
            F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
