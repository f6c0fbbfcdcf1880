"""Vectorized work on the texts of Arrow batches: slices, words and 64-bit hashes.

Everything here handles many documents at once as one byte array with
offsets, so a task's memory follows the slice size, not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTER_OR_DIGIT = np.zeros(256, bool)
LETTER_OR_DIGIT[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row slices of about `limit` text bytes: (rows, bytes, offsets). A null text is an empty one."""
    for batch in batches:
        if not len(batch):
            continue
        data, off = column_bytes(batch.column(batch.schema.get_field_index(column)))
        lo = 0
        while lo < len(batch):
            hi = max(lo + 1, int(np.searchsorted(off, off[lo] + limit, "right")) - 1)
            yield batch.slice(lo, hi - lo), data[off[lo]:off[hi]], off[lo:hi + 1] - off[lo]
            lo = hi


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; null counts as empty."""
    values = column.cast(pa.large_binary())
    if values.null_count:
        values = pc.fill_null(values, b"")
    off = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = values.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), off


def binary_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per byte range; ranges may overlap."""
    off = offsets(ends - starts)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(off), pa.py_buffer(np.ascontiguousarray(data[spread(starts, ends - starts)]))]).cast(pa.binary())


def offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all ranges, one after another."""
    off = offsets(lengths)
    return np.arange(off[-1]) + np.repeat(starts - off[:-1], lengths)


def words(data: np.ndarray, off: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, word ends, and each document's first word; words never cross documents."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(off), np.int64)
    word = inside[data]
    start, last = word.copy(), word.copy()
    start[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    begin, end = off[:-1][off[:-1] < off[1:]], off[1:][off[:-1] < off[1:]] - 1
    start[begin], last[end] = word[begin], word[end]
    s = np.flatnonzero(start)
    return s, np.flatnonzero(last) + 1, np.searchsorted(s, off)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 16)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = _powers[base] = np.multiply.accumulate(have)
    return have[:n]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each byte range. Ranges are in order and don't overlap."""
    out = np.zeros(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + 2 * SLICE_BYTES, "right")))
        a, b = int(starts[lo]), int(ends[hi - 1])
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[a:b]] * _power(_MULTIPLIER, b - a), out=total[1:])
        s, e = starts[lo:hi] - a, ends[lo:hi] - a
        out[lo:hi] = mix((total[e] - total[s]) * _power(_INVERSE, b - a + 1)[s] + (e - s).astype(np.uint64))
        lo = hi
    return out


def gram_hashes(units: np.ndarray, k: int) -> np.ndarray:
    """The hash of each k consecutive values; the last k - 1 places, which have fewer, are cut off."""
    n = max(0, len(units) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * np.uint64(_MULTIPLIER) + units[i:i + n]
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:]) if len(values) > reach else values[:0]
        reach *= 2
    more = width - reach
    return np.minimum(values[:-more], values[more:]) if more and len(values) > more else values[:0] if more else values
