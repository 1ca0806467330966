"""Words of many texts as numpy arrays of 64-bit hashes, without a Python loop over words.

A word is a run of bytes other than space and tab to carriage return; A-Z
count as a-z. The hash of any byte range is the difference of two prefix sums of
`value(byte) * BASE**position`, moved back to position 0 by the inverse power.
Two different words share a hash with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000

_U = np.uint64
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_values = np.random.default_rng(20240130).integers(1, 1 << 63, 256, dtype=np.uint64)
_values[65:91] = _values[97:123]
_is_space = np.zeros(256, bool)
_is_space[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES) + 1
        _powers[:] = [np.concatenate([np.ones(1, _U), np.full(size, b, _U)]).cumprod(dtype=_U) for b in (_BASE, _INVERSE)]
    return _powers


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in `data`, and the first word of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def hashes(self, end: np.ndarray | None = None) -> np.ndarray:
        """Hash of each word, or of its part before `end`."""
        inverse = _power_tables(len(self.data))[1]
        return mix((self.sums[self.end if end is None else end] - self.sums[self.start]) * inverse[self.start])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts data[offsets[i]:offsets[i + 1]]."""
    n = len(data)
    solid = ~_is_space[data]
    before = np.zeros(n + 1, bool)
    before[1:] = solid
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(solid & (~before[:-1] | cut[:-1]))
    after = np.zeros(n, bool)
    after[:-1] = solid[1:]
    end = np.flatnonzero(solid & (~after | cut[1:])) + 1
    sums = np.zeros(n + 1, _U)
    np.cumsum(_values[data] * _power_tables(n)[0][:n], out=sums[1:])
    return Words(data, start, end, np.searchsorted(start, offsets), sums)


def text_chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string column as (first row, last row + 1, bytes, offsets).

    A chunk holds at most `chunk_bytes`, or one longer text. Null reads as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield row, upto, data[offsets[row] : offsets[upto]], offsets[row : upto + 1] - offsets[row]
        row = upto
