"""Remove byte passages that occur earlier in the corpus, by a depth-limited radix sort of suffixes.

Recurring segments are gathered by anchor (`recurrence`). The suffixes of a
gathering are sorted only as deep as a window is long, most significant digit
first: the anchor and its place are the first digit, then eight bytes at a time.
A suffix that is alone in its group after a pass is unique and drops out. The
groups left after the last pass are exactly the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logfold.llm import arrays, recurrence

WINDOW = 100
GRAM = 24
DIGIT = 8


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The integer that starts at each byte (a view without a copy)."""
    data = np.ascontiguousarray(data)
    return np.ndarray(max(0, len(data) - 7), np.uint64, data, strides=(1,)) if len(data) > 7 else np.zeros(0, np.uint64)


def first_ranks(found: recurrence.Segments, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each segment the smallest rank of a segment that contains its bytes."""
    count = np.diff(found.off) - window + 1
    by_segment = arrays.offsets(count)
    out = np.repeat(found.rank, count)
    start = arrays.spread(found.off[:-1], count)
    segment = np.repeat(np.arange(len(count)), count)
    ahead = found.lead[segment] - (start - found.off[segment])
    anchor = np.cumsum(np.concatenate([[0], np.diff(found.anchor) != 0]))
    digit, group, live = ahead, anchor[segment], np.arange(len(start))
    read = eight_bytes(found.data)
    for at in [*range(0, window - DIGIT, DIGIT), window - DIGIT, None]:
        order = np.lexsort((digit, group))
        new = np.concatenate([[True], (np.diff(group[order]) != 0) | (digit[order][1:] != digit[order][:-1])])
        number = np.cumsum(new) - 1
        shared = np.bincount(number)[number] > 1
        live, group = live[order][shared], number[shared]
        if not len(live):
            return out, by_segment
        if at is not None:
            digit = read[start[live] + at]
    edges = np.flatnonzero(np.concatenate([[True], np.diff(group) != 0]))
    out[live] = np.repeat(np.minimum.reduceat(out[live], edges), np.diff(np.append(edges, len(live))))
    return out, by_segment


def _units(data: np.ndarray, off: np.ndarray) -> tuple:
    read = eight_bytes(data)
    n = max(0, len(data) - GRAM + 1)
    grams = np.zeros(n, np.uint64)
    for i, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)):
        grams += read[DIGIT * i:DIGIT * i + n] * np.uint64(factor)
    places = np.arange(len(data))
    return arrays.mix(grams), places, places + 1, off


BYTE_WINDOWS = recurrence.Recurrence(WINDOW, GRAM, _units, first_ranks, within_document=True)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Drop each byte inside a 100-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or further ahead in the
    same one. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs)
    and kept (binary: a cut may fall inside a character).

    A null or empty text has no bytes. Rows with a null doc_id keep all their
    bytes and take none from others. Rows that share a doc_id must have the same
    text and count as one document. Only doc_id and text are read, so other
    columns may have any name. No rows give no rows.
    """
    return recurrence.with_repeated_ranges(docs, BYTE_WINDOWS).mapInArrow(
        _kept_bytes, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _kept_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, off in arrays.text_slices(batches):
        gone = recurrence.covered(rows.column(rows.schema.get_field_index("ranges")), off)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edge = off[:-1][off[:-1] < off[1:]]
        begins[edge] = gone[edge]
        removed, spans = arrays.offsets(gone)[off], arrays.offsets(begins)[off]
        kept = off - removed
        yield pa.RecordBatch.from_arrays(
            [rows.column(rows.schema.get_field_index("doc_id")), pa.array(np.diff(off)), pa.array(np.diff(removed)),
             pa.array(np.diff(spans)), arrays.binary_array(data[~gone], kept[:-1], kept[1:])],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
