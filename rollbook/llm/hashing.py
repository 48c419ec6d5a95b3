"""Word and shingle hashes of whole Arrow columns, computed with numpy inside Spark tasks.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A
shingle is a run of ``size`` consecutive words; a text with fewer words has one
shingle, its whole word sequence. Hashes have 64 bits and are the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of the splitmix64 generator)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = mix(np.arange(256, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]
_BYTE[SPACE] = 0
_PLACE = mix(np.arange(1000, 2024, dtype=np.uint64)) | np.uint64(1)


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column as one array, and where each row starts (nulls are empty)."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes, so that work arrays stay small; one longer text stands alone."""
    _, at = byte_view(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + limit, "right")) - 1)
        yield lo, hi
        lo = hi


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column in order, and each row's first word index (one more at the end)."""
    data, at = byte_view(column)
    solid = ~SPACE[data]
    start = solid.copy()
    start[1:] &= ~solid[:-1]
    first = at[:-1][at[:-1] < at[1:]]
    start[first] = solid[first]
    starts = np.flatnonzero(start)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    value = _BYTE[data[starts[0] :]] * _PLACE[place & 1023]
    if lengths.max() > 1024:
        value *= (2 * (place >> 10) + 1).astype(np.uint64)
    return mix(np.add.reduceat(value, starts - starts[0])), np.searchsorted(starts, at)


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in text order, and each row's first shingle index (one more at the end)."""
    factors = mix(np.arange(size, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)
    count = np.diff(at)
    sums = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        sums[: len(words) - k] += words[k:] * factors[k]
    out = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(out)])
    found = sums[np.repeat(at[:-1] - begin[:-1], out) + np.arange(begin[-1])]
    for i in np.flatnonzero((count > 0) & (count < size)):
        found[begin[i]] = (words[at[i] : at[i + 1]] * factors[: count[i]]).sum(dtype=np.uint64)
    return mix(found), begin
