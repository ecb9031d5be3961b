"""Vectorised text kernels used inside Arrow tasks: words, range hashes and content anchors.

All functions work on one flat byte (or word) sequence that holds several documents
one after another, so that NumPy does the work of a whole slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space that separates words: space and \t \n \v \f \r.
WORD_BREAKS = b" \t\n\v\f\r"
#: Text bytes that one step of a kernel works on; a longer document is a step of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_U64 = np.uint64


def _lookup(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_IS_BREAK = _lookup(WORD_BREAKS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    values = values ^ (values >> _U64(32))
    values *= _U64(0xD6E8FEB86659FD93)
    values ^= values >> _U64(32)
    values *= _U64(0xD6E8FEB86659FD93)
    values ^= values >> _U64(32)
    return values


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for each byte."""
    return _BYTE_CODE[data]


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about ``size`` bytes: (rows, bytes, row offsets).

    A null text counts as an empty one.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    step = np.cumsum(sizes, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(edges, edges[1:]):
        if stop > start:
            part = batch.slice(start, stop - start)
            yield (part, *flat_bytes(part.column(column)))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all values, joined, and the offsets of each value in them."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each document the number of words before it."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[:-1] = ~_IS_BREAK[data]
    change = np.diff(inside, prepend=np.int8(0))
    first = np.zeros(len(data) + 1, bool)
    first[offsets[:-1]] = True
    follows = np.zeros(len(data) + 1, bool)
    follows[1:] = inside[:-1] == 1
    starts = np.flatnonzero((change == 1) | (first & (inside == 1)))
    ends = np.flatnonzero((change == -1) | (first & (inside == 1) & follows))
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class RangeHash:
    """Hashes of any ranges of a sequence of 64-bit codes, equal exactly for equal ranges.

    Two different ranges share a hash with a chance of about 2**-64.
    """

    def __init__(self, codes: np.ndarray):
        power, self._inverse = _powers(max(20, int(len(codes) + 1).bit_length()))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[: len(codes)], out=self._sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> RangeHash:
        return cls(byte_codes(data))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(value + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all ranges of one width, by their start."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n] + _U64(width))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size, low = 1, values
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return low if size == width else np.minimum(low[: len(values) - width + 1], low[width - size :])
