"""Remove word passages that an earlier document already has, with compressed FM-indexes.

Recurring segments are gathered by anchor (`recurrence`). Over each gathering
stands an FM-index: the Burrows-Wheeler transform of its words, ordered as deep
as a window is long, in a wavelet matrix of packed bits. Backward search walks
all segments at once from their last word to their first and keeps matching
statistics cut off at the window length: before each step beyond it, the match
gives up its last word. The interval of a whole window then tells the smallest
document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logfold.llm import arrays, recurrence

WINDOW = 13
GRAM = 6


class WaveletMatrix:
    """Rank queries over a sequence of small integers, one packed bit row for each bit of a value."""

    def __init__(self, values: np.ndarray, bits: int):
        self.bits, self.rows = bits, []
        for level in range(bits - 1, -1, -1):
            bit = (values >> level & 1).astype(bool)
            packed = np.packbits(bit, bitorder="little")
            row = np.zeros(len(bit) // 64 + 1, np.uint64)
            row.view(np.uint8)[:len(packed)] = packed
            before = arrays.offsets(np.bitwise_count(row))[:-1]
            self.rows.append((row, before, len(bit) - int(bit.sum())))
            values = np.concatenate([values[~bit], values[bit]])

    def descend(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where `place` ends up in the last row when it follows the bits of `value`."""
        for level, (row, before, zeros) in zip(range(self.bits - 1, -1, -1), self.rows, strict=True):
            block, bit = place >> 6, (place & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(row[block] & ((np.uint64(1) << bit) - np.uint64(1)))
            place = np.where(value >> level & 1, zeros + ones, place - ones)
        return place


class FMIndex:
    """Full-text index over `text` (positive integers, 0 between segments) for patterns up to `depth` long."""

    def __init__(self, text: np.ndarray, depth: int):
        n, symbols = len(text), int(text.max()) + 1
        by_depth = {1: text}

        def order_to(length: int) -> np.ndarray:
            if length not in by_depth:
                head = 1 << (length - 1).bit_length() - 1
                tail = np.zeros(n, np.int64)
                tail[:n - head] = order_to(length - head)[head:]
                by_depth[length] = np.unique(order_to(head) * (int(tail.max()) + 1) + tail, return_inverse=True)[1]
            return by_depth[length]

        whole, shorter = order_to(depth), order_to(depth - 1)
        self.suffixes = np.argsort(whole, kind="stable")
        self.group = whole[self.suffixes]
        edges = np.flatnonzero(np.concatenate([[True], np.diff(shorter[self.suffixes]) != 0, [True]]))
        run = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        self.parent_lo, self.parent_hi = edges[run], edges[run + 1]
        self.smaller = arrays.offsets(np.bincount(text, minlength=symbols))
        self.wavelet = WaveletMatrix(text[self.suffixes - 1], symbols.bit_length())
        self.origin = self.wavelet.descend(np.arange(symbols), np.zeros(symbols, np.int64))

    def extend(self, symbol: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the match with `symbol` put before it."""
        shift = self.smaller[symbol] - self.origin[symbol]
        return self.wavelet.descend(symbol, lo) + shift, self.wavelet.descend(symbol, hi) + shift


def first_ranks(found: recurrence.Segments, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each segment the smallest rank of a segment that contains its words."""
    s, e, first = arrays.words(found.data, found.off, arrays.NOT_SPACE)
    size = np.diff(first)
    symbol = np.unique(arrays.range_hashes(found.data, s, e), return_inverse=True)[1] + 1
    segment = np.repeat(np.arange(len(size)), size)
    text = np.zeros(len(s) + len(size), np.int64)
    text[np.arange(len(s)) + segment] = symbol
    begin = first[:-1] + np.arange(len(size))
    index = FMIndex(text, window)
    rank = np.repeat(found.rank, size + 1)[index.suffixes]
    smallest = np.minimum.reduceat(rank, np.flatnonzero(np.concatenate([[True], np.diff(index.group) != 0])))

    by_segment = arrays.offsets(size - window + 1)
    out = np.zeros(by_segment[-1], np.int64)
    lo, hi = np.zeros(len(size), np.int64), np.full(len(size), len(text), np.int64)
    for step in range(int(size.max())):
        live = np.flatnonzero(size > step)
        low, high = lo[live], hi[live]
        if step >= window:
            low, high = index.parent_lo[low], index.parent_hi[low]
        at = size[live] - 1 - step
        low, high = index.extend(text[begin[live] + at], low, high)
        lo[live], hi[live] = low, high
        if step >= window - 1:
            out[by_segment[live] + at] = smallest[index.group[low]]
    return out, by_segment


def _units(data: np.ndarray, off: np.ndarray) -> tuple:
    s, e, first = arrays.words(data, off, arrays.NOT_SPACE)
    return arrays.gram_hashes(arrays.range_hashes(data, s, e), GRAM), s, e, first


WORD_WINDOWS = recurrence.Recurrence(WINDOW, GRAM, _units, first_ranks, within_document=False)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Drop each word inside a 13-word window that also starts in a document with a smaller doc_id.

    Words are runs of characters other than ASCII white space. Returns doc_id,
    n_words, n_removed and kept (the remaining words, joined by one space).

    A null or empty text has no words and gives an empty `kept`. Rows with a null
    doc_id keep all their words and take none from others. Rows that share a
    doc_id must have the same text and get the same result. Only doc_id and text
    are read, so other columns may have any name. No rows give no rows.
    """
    return recurrence.with_repeated_ranges(docs, WORD_WINDOWS).mapInArrow(
        _kept_words, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, off in arrays.text_slices(batches):
        s, e, first = arrays.words(data, off, arrays.NOT_SPACE)
        gone = recurrence.covered(rows.column(rows.schema.get_field_index("ranges")), first)
        keep = np.flatnonzero(~gone)
        removed = arrays.offsets(gone)[first]
        # each kept word with one space after it, then without the last space of a document
        size = e[keep] - s[keep] + 1
        joined = np.full(int(size.sum()), 0x20, np.uint8)
        to = arrays.offsets(size)
        joined[arrays.spread(to[:-1], size - 1)] = data[arrays.spread(s[keep], size - 1)]
        edge = to[np.searchsorted(keep, first)]
        yield pa.RecordBatch.from_arrays(
            [rows.column(rows.schema.get_field_index("doc_id")), pa.array(np.diff(first)), pa.array(np.diff(removed)),
             arrays.binary_array(joined, edge[:-1], np.maximum(edge[1:] - 1, edge[:-1])).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept"])
