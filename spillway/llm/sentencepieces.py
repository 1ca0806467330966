"""SentencePiece BPE encoding by suffix-array matching, and decoding.

Texts are cut into units that no piece can cross: spaces and the word after
them. A batch's new distinct units are joined and indexed by a suffix array;
a binary search finds every piece's occurrences there. The occurrences are the
edges of a graph over text positions. Sorted by position and relaxed from left
to right, they give for each position the one last piece with which the BPE
encoding of everything before it can end.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spillway.llm.wordarrays import text_chunks

SPACE = "▁"
# A surrogate stands between units: no valid text holds one.
_BETWEEN = "\ud800"
_SEPARATOR = 0
_UNKNOWN = 1
# Bytes of text that are encoded together.
INDEXED_BYTES = 500_000
# Distinct units in one suffix array; their edges take about 40 MB.
INDEXED_UNITS = 10_000
# Distinct units whose encodings a worker remembers before it starts anew.
REMEMBERED_UNITS = 120_000
# Places for judged neighbours, as a power of two; they take 9 bytes each.
PAIR_BITS = 20


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for each range, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class PieceModel:
    """Pieces, merge order and byte fallback of a SentencePiece BPE model."""

    def __init__(self, path: str):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        n = sp.get_piece_size()
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i) for i in range(n)]
        self.pieces = [None if special[i] else sp.id_to_piece(i) for i in range(n)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if p is not None}
        self.order = [-sp.get_score(i) for i in range(n)]
        if sp.normalize("ﬁ  b ") != f"{SPACE}ﬁ{SPACE}{SPACE}b{SPACE}" or not all(sp.is_byte(int(i)) for i in self.byte_ids):
            raise ValueError("only models with identity normalisation, a leading space and byte fallback are supported")
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece holds a space after other characters")
        alphabet = sorted({c for p in self.ids for c in p})
        self.code = np.full(0x110000, _UNKNOWN, np.uint16 if len(alphabet) < 65_000 else np.uint32)
        self.code[[ord(c) for c in alphabet]] = np.arange(2, len(alphabet) + 2)
        self.code[ord(" ")] = self.code[ord(SPACE)]
        self.code[ord(_BETWEEN)] = _SEPARATOR
        self.parts = {}
        for piece, i in self.ids.items():
            if len(piece) > 1:
                merged = self.merge(piece)
                if len(merged) == 1:
                    self.parts[i] = merged[0][1]
        self.usable = np.array([i for p, i in self.ids.items() if len(p) == 1 or i in self.parts])
        self.length = np.array([len(self.pieces[i]) for i in self.usable])
        self.longest = int(self.length.max())
        self.codes = np.zeros((len(self.usable), self.longest), np.int64)
        for row, i in enumerate(self.usable):
            self.codes[row, : self.length[row]] = self.code[[ord(c) for c in self.pieces[i]]]
        texts = [bytes([int(np.flatnonzero(self.byte_ids == i)[0])]) if sp.is_byte(i) else (self.pieces[i] or "").replace(SPACE, " ").encode() for i in range(n)]
        self.text_length = np.array([len(t) for t in texts])
        self.text_start = np.cumsum(self.text_length) - self.text_length
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)

    def merge(self, text: str) -> list[tuple[str, tuple[int, int] | None]]:
        """Plain BPE: best-ordered neighbours first, the leftmost of equals; each symbol with its last two parts."""
        symbols: list = [(c, None) for c in text]
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        heap: list = []

        def offer(i: int) -> None:
            if 0 <= i and after[i] < len(text):
                joined = symbols[i][0] + symbols[after[i]][0]
                if joined in self.ids:
                    heapq.heappush(heap, (self.order[self.ids[joined]], i, joined))

        for i in range(len(text)):
            offer(i)
        while heap:
            _, i, joined = heapq.heappop(heap)
            if symbols[i] is None or after[i] >= len(text) or symbols[i][0] + symbols[after[i]][0] != joined:
                continue
            j = after[i]
            symbols[i] = (joined, (self.ids[symbols[i][0]], self.ids[symbols[j][0]]))
            symbols[j], after[i] = None, after[j]
            if after[j] < len(text):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s is not None]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two pieces side by side.

        Walks back in time: the parts that touch at the border would have
        merged if their joint piece came before whatever took them up. Of
        equals, the one further left comes first.
        """
        taken, left_taken = float("inf"), True
        while True:
            joined = self.ids.get(self.pieces[left] + self.pieces[right])
            if joined is not None and (self.order[joined] < taken or (self.order[joined] == taken and not left_taken)):
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and self.order[left] > self.order[right]):
                taken, left_taken, left = self.order[left], True, a[1]
            else:
                taken, left_taken, right = self.order[right], False, b[0]


class Encoder:
    """Encodes batches of texts; remembers units and neighbours met before."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.unit = re.compile(rf"[ {SPACE}]*[^ {SPACE}\n]+|\n|[ {SPACE}]+" if model.code[10] == _UNKNOWN else rf"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")
        # neighbours judged so far, each in the one place its number leads to; a later pair may take it over
        self.pairs, self.answers = np.full(1 << PAIR_BITS, -1), np.zeros(1 << PAIR_BITS, bool)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after another, and where each text begins."""
        if len(self.known) > REMEMBERED_UNITS:
            self.forget()
        units = [self.unit.findall(" " + t) if t else [] for t in texts]
        new = [u for u in dict.fromkeys(chain.from_iterable(units)) if u not in self.known]
        for at in range(0, len(new), INDEXED_UNITS):
            self._learn(new[at : at + INDEXED_UNITS])
        counts = np.array([len(u) for u in units], np.int64)
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(units)), np.int64, counts.sum())
        lengths = self.lengths[rows]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.flat[_ranges(self.starts[rows], lengths)], ends[np.concatenate([[0], np.cumsum(counts)])]

    def _learn(self, units: list[str]) -> None:
        # several spaces in a row have pieces of equal order, for which positions decide: merge those directly
        runs = [u for u in units if len(u) > 1 and u[0] in f" {SPACE}" and u[1] in f" {SPACE}"]
        direct = set(runs)
        indexed = [u for u in units if u not in direct]
        found = self._match(indexed) + [self._bytes_for([self.model.ids.get(s, ~ord(s[0])) for s, _ in self.model.merge(u.replace(" ", SPACE))]) for u in runs]
        lengths = np.array([len(f) for f in found], np.int64)
        base = len(self.lengths)
        self.known.update((u, base + i) for i, u in enumerate(indexed + runs))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.flat = np.concatenate([self.flat, *[np.asarray(f, np.int32) for f in found]])

    def _bytes_for(self, pieces: list[int]) -> list[int]:
        """Characters outside the vocabulary, given as complements of their code points, become their UTF-8 bytes."""
        if min(pieces, default=0) >= 0:
            return pieces
        return [i for p in pieces for i in ([p] if p >= 0 else self.model.byte_ids[list(chr(~p).encode("utf-8", "replace"))].tolist())]

    def _match(self, units: list[str]) -> list[list[int]]:
        m = self.model
        if not units:
            return []
        joined = _BETWEEN.join(units) + _BETWEEN * m.longest
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array([len(u) for u in units])
        begin = np.cumsum(sizes + 1) - sizes - 1
        codes = m.code[points]
        n = int(begin[-1] + sizes[-1])
        # only characters that occur need a number, so that many fit into one key
        present = np.unique(codes)
        small = np.full(int(self.model.codes.max()) + 1, -1, np.int64)
        small[present] = np.arange(len(present))
        bits = max(len(present), 2).bit_length()
        pieces = np.flatnonzero((small[m.codes] >= 0).all(1))
        table, ends = small[m.codes[pieces]], np.arange(m.longest) < m.length[pieces, None]
        low, high = self._pack(np.where(ends, table, 0).T, bits), self._pack(np.where(ends, table, (1 << bits) - 1).T, bits)
        # suffix array: positions ordered by as many characters as the longest piece has
        ranks = small[codes]
        columns = self._pack([ranks[j : j + n] for j in range(m.longest)], bits)
        suffixes = np.lexsort(columns[::-1])
        columns = [c[suffixes] for c in columns]
        first, last = self._search(columns, low, False), self._search(columns, high, True)
        # one edge per occurrence of a piece, and one per unknown character
        piece = np.repeat(pieces, last - first)
        start = suffixes[_ranges(first, last - first)]
        unknown = np.flatnonzero(codes[:n] == _UNKNOWN)
        end = np.concatenate([start + m.length[piece], unknown + 1])
        start = np.concatenate([start, unknown])
        piece = np.concatenate([m.usable[piece], ~points[unknown].astype(np.int64)])
        return self._relax(start, end, piece, begin, sizes, n)

    @staticmethod
    def _pack(places, bits: int) -> list[np.ndarray]:
        """Character numbers by place, as many to a 64-bit key as fit."""
        keys, held = [], 64 // bits
        for k in range(0, len(places), held):
            key = np.zeros(len(places[0]), np.uint64)
            for place in places[k : k + held]:
                key = (key << np.uint64(bits)) | place.astype(np.uint64)
            keys.append(key)
        return keys

    @staticmethod
    def _search(columns: list[np.ndarray], keys: list[np.ndarray], after: bool) -> np.ndarray:
        low, high = np.zeros(len(keys[0]), np.int64), np.full(len(keys[0]), len(columns[0]), np.int64)
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(columns[0]) - 1)
            less, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
            for column, key in zip(columns, keys):
                less |= equal & (column[middle] < key)
                equal &= column[middle] == key
            right = (less | equal if after else less) & (low < high)
            low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
        return low

    def _relax(self, start, end, piece, begin, sizes, n) -> list[list[int]]:
        unit_begin = np.repeat(begin, sizes + 1)[: n + 1]
        offset = end - unit_begin[start]
        order = np.argsort(offset.astype(np.uint16) if len(offset) and offset.max() < 65_536 else offset, kind="stable")
        start, end, piece, offset = start[order], end[order], piece[order], offset[order]
        none = np.iinfo(np.int64).min
        last, back = np.full(n + 1, none), np.zeros(n + 1, np.int64)
        bounds = np.flatnonzero(np.diff(offset, prepend=-1, append=offset[-1] + 1 if len(offset) else 0))
        for a, b in pairwise(bounds):
            s, p = start[a:b], piece[a:b]
            before = last[s]
            fits = s == unit_begin[s]
            free = ~fits & (before != none) & ((before < 0) | (p < 0))
            ask = np.flatnonzero(~fits & (before >= 0) & (p >= 0))
            fits = fits | free
            fits[ask] = self._may_follow(before[ask], p[ask])
            last[end[a:b][fits]] = p[fits]
            back[end[a:b][fits]] = s[fits]
        # walk back from every unit's end at once
        where, at = np.arange(len(begin)), begin + sizes
        units, pieces = [], []
        while len(where):
            units.append(where)
            pieces.append(last[at])
            at = back[at]
            more = at > begin[where]
            where, at = where[more], at[more]
        units, pieces = np.concatenate(units[::-1]), np.concatenate(pieces[::-1])
        order = np.argsort(units, kind="stable")
        cuts = np.searchsorted(units[order], np.arange(len(begin) + 1)).tolist()
        flat = pieces[order].tolist()
        return [self._bytes_for(flat[a:b]) for a, b in pairwise(cuts)]

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        place = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        found, new = self.answers[place], np.flatnonzero(self.pairs[place] != pairs)
        if len(new):
            asked, first, back = np.unique(pairs[new], return_index=True, return_inverse=True)
            answers = np.array([self.model.may_follow(p >> 32, p & 0xFFFFFFFF) for p in asked.tolist()])
            found[new] = answers[back]
            # of several pairs for one place, the same one must leave its number and its answer
            taken, one = np.unique(place[new[first]], return_index=True)
            self.pairs[taken], self.answers[taken] = asked[one], answers[one]
        return found


def decode_ids(model: PieceModel, flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins; the leading space is dropped."""
    lengths = model.text_length[flat]
    data = model.text_bytes[_ranges(model.text_start[flat], lengths)]
    ends = np.concatenate([[0], np.cumsum(lengths)])[starts]
    first = ends[:-1][np.diff(ends) > 0]
    first = first[data[first] == 32]
    keep = np.ones(len(data), bool)
    keep[first] = False
    return data[keep], ends - np.searchsorted(first, ends)


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(documents: DataFrame, model_path: str | None = None, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep`, the piece ids of each whole text, and whether decoding gives the text back.

    One row per input row. Null and empty texts have no ids. `piece_ids` equals
    what the model's own library returns. `restored` is false only for texts
    that hold the space mark U+2581 itself, which decodes to a space. Other
    columns are dropped, so none can clash.
    """
    shared = documents.sparkSession.sparkContext.broadcast(PieceModel(model_path or default_model_path()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for whole in batches:
            for row, upto, _, _ in text_chunks(whole.column("_text"), INDEXED_BYTES):
                batch = whole.slice(row, upto - row)
                texts = [t or "" for t in batch.column("_text").to_pylist()]
                flat, starts = encoder.encode(texts)
                data, ends = decode_ids(shared.value, flat, starts)
                raw, ends = data.tobytes(), ends.tolist()
                restored = [raw[a:b] == t.encode("utf-8", "replace") for (a, b), t in zip(pairwise(ends), texts)]
                ids = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(flat.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), ids, pa.array(restored)], [*keep, "piece_ids", "restored"])

    kinds = dict(documents.dtypes)
    columns = "".join(f"`{c}` {kinds[c]}, " for c in keep)
    return documents.select(*(documents[c] for c in keep), documents[text_col].cast("string").alias("_text")).mapInArrow(run, f"{columns}piece_ids array<int>, restored boolean")


def decode(encoded: DataFrame, model_path: str | None = None, ids_col: str = "piece_ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` and the text of each list of piece ids; null reads as no ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(PieceModel(model_path or default_model_path()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [x or [] for x in batch.column("_ids").to_pylist()]
            starts = np.cumsum([0, *map(len, lists)])
            data, ends = decode_ids(shared.value, np.array([i for x in lists for i in x], np.int64), starts)
            raw, ends = data.tobytes(), ends.tolist()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in pairwise(ends)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(texts, pa.string())], [*keep, "text"])

    kinds = dict(encoded.dtypes)
    columns = "".join(f"`{c}` {kinds[c]}, " for c in keep)
    return encoded.select(*(encoded[c] for c in keep), encoded[ids_col].alias("_ids")).mapInArrow(run, f"{columns}text string")
