"""Find text windows that also occur earlier in the corpus, without comparing all documents.

A window is a fixed number of consecutive units (words or bytes) of one
document. Its anchor is the k-gram with the smallest hash inside it, so equal
windows have equal anchors at equal places. Neighbouring windows that share an
anchor form a segment, and only the segments of anchors that occur more than
once are gathered, each with the others of its anchor. An index built over such
a gathering (see `substring_dedup` and `suffix_dedup`) then tells for each
window where its content occurs first.

Shuffles: one row of two numbers per segment to find recurring anchors, the
texts by document, and the recurring segments' bytes by anchor. Rows come
sorted by anchor and are worked on in bounded gatherings. Of equal segments in
one slice of documents only the earliest is sent on, since the others are
known to come later; this thins out passages that very many documents share.

An anchor with more than `crowd` segments is not gathered. Its windows are dealt
one by one, each by its own content, as two hashes without a body. Equal windows
still meet, in order of document, so the first one is the earliest and nothing
has to wait in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm import arrays

GATHER_BYTES = 8 << 20
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Segments:
    """Distinct segments of one gathering, by anchor."""

    data: np.ndarray
    off: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray
    rank: np.ndarray


@dataclass(frozen=True)
class Recurrence:
    """What windows consist of and how their first occurrences are found.

    units: (bytes, offsets) -> (k-gram hashes, unit starts, unit ends, first unit of each document).
    first_ranks: segments -> (smallest rank among each window's occurrences, offsets by segment).
    within_document: an earlier place in the same document counts as an earlier occurrence.
    crowd: the most segments of one anchor that are gathered in one task.
    """

    window: int
    gram: int
    units: Callable
    first_ranks: Callable[[Segments], tuple[np.ndarray, np.ndarray]]
    within_document: bool
    crowd: int = 1 << 15


def with_repeated_ranges(docs: DataFrame, how: Recurrence) -> DataFrame:
    """doc_id, text and ranges: the unit ranges [lo, hi) covered by windows that occur earlier.

    Rows without a doc_id take no part and have null ranges. The texts are dealt
    by doc_id once, and all steps that need them read that same shuffle.
    """
    # a cast without effect would keep Spark from seeing that the shuffles are the same
    doc_id = "doc_id" if dict(docs.dtypes)["doc_id"] == "bigint" else F.col("doc_id").cast("bigint")
    texts = docs.select(doc_id, "text")
    known = texts.where(F.col("doc_id").isNotNull()).repartition("doc_id")
    unknown = texts.where(F.col("doc_id").isNull()).withColumn("ranges", F.lit(None).cast("array<struct<lo:bigint,hi:bigint>>"))
    return known.join(_repeated_ranges(known, how), "doc_id", "left").unionByName(unknown)


def _repeated_ranges(known: DataFrame, how: Recurrence) -> DataFrame:
    recurring = (known.mapInArrow(_anchors(how), "anchor bigint, doc_id bigint")
                 .repartition("anchor").sortWithinPartitions("anchor")
                 .mapInArrow(_more_than_once(how.crowd), "anchor bigint, doc_id bigint")
                 .groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    segments = known.join(recurring, "doc_id").mapInArrow(
        _segments(how), "anchor bigint, doc_id bigint, lo bigint, hi bigint, lead bigint, body binary")
    return (segments.repartition("anchor").sortWithinPartitions("anchor", "lead", "doc_id", "lo")
            .mapInArrow(_resolve(how), "doc_id bigint, lo bigint, hi bigint")
            .groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi")).alias("ranges")))


def covered(ranges: pa.Array, first: np.ndarray) -> np.ndarray:
    """Which units of a slice of documents lie in their document's ranges (clipped to the document)."""
    n = int(first[-1])
    counts = np.diff(_list_offsets(ranges))
    pairs = ranges.flatten()
    if not len(pairs):
        return np.zeros(n, bool)
    doc = np.repeat(np.arange(len(ranges)), counts)
    edge = np.zeros(n + 1, np.int64)
    for name, step in (("lo", 1), ("hi", -1)):
        at = np.minimum(first[doc] + pairs.field(name).to_numpy(zero_copy_only=False), first[doc + 1])
        edge += step * np.bincount(at, minlength=n + 1)
    return np.cumsum(edge[:-1]) > 0


def _list_offsets(lists: pa.Array) -> np.ndarray:
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return arrays.offsets(sizes)


def find_segments(grams: np.ndarray, first: np.ndarray, window: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor place of each segment."""
    count = int(first[-1]) - window + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3
    low = arrays.sliding_min((grams & _HIGH) | np.arange(len(grams), dtype=np.uint64), window - k + 1)
    inner = first[1:-1]
    crossing = np.bincount(np.clip(inner - window + 1, 0, count), minlength=count + 1) \
        - np.bincount(np.clip(inner, 0, count), minlength=count + 1)
    at = np.flatnonzero(np.cumsum(crossing[:-1]) == 0)
    anchor = (low[at] & _LOW).astype(np.int64)
    runs = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])) if len(at) else at
    return at[runs], np.diff(np.append(runs, len(at))), anchor[runs]


def _ids(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column(rows.schema.get_field_index("doc_id")).to_numpy(zero_copy_only=False)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                      names=list(columns))


def _anchors(how: Recurrence) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, off in arrays.text_slices(batches):
            grams, _, _, first = how.units(data, off)
            start, _, anchor = find_segments(grams, first, how.window, how.gram)
            yield _batch(anchor=grams[anchor].view(np.int64),
                         doc_id=_ids(rows)[np.searchsorted(first, start, "right") - 1])
    return run


def _more_than_once(crowd: int) -> Callable:
    """Rows whose anchor stands in several rows. The anchor's last bit then tells whether it has more than `crowd`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, d = np.zeros(0, np.int64), np.zeros(0, np.int64)
        crowded = a  # the last anchor, if more than `crowd` of its rows were given out

        def known(whole: int) -> pa.RecordBatch:
            begins = np.flatnonzero(np.concatenate([[True], a[1:whole] != a[:whole - 1]])) if whole else a[:0]
            size = np.diff(np.append(begins, whole))
            many = (size > crowd) | np.isin(a[begins], crowded)
            keep = np.repeat((size > 1) | many, size)
            return _batch(anchor=(a[:whole] & ~1 | np.repeat(many, size))[keep], doc_id=d[:whole][keep])

        for batch in batches:
            if not len(batch):
                continue
            a, d = np.concatenate([a, batch.column(0).to_numpy()]), np.concatenate([d, batch.column(1).to_numpy()])
            last = int(np.searchsorted(a, a[-1]))
            many = len(a) - last > crowd or a[-1] in crowded
            whole = len(a) if many else last  # the rows of an anchor wait until their number is known
            yield known(whole)
            crowded = a[-1:] if many else a[:0]
            a, d = a[whole:], d[whole:]
        yield known(len(a))
    return run


def _later(key: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray, within_document: bool) -> np.ndarray:
    """Which rows have an earlier one with the same key and content."""
    order = np.lexsort((place, doc, content, key))
    new = np.concatenate([[True], (key[order][1:] != key[order][:-1]) | (content[order][1:] != content[order][:-1])])
    earliest = np.empty(len(order), np.int64)
    earliest[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = doc > doc[earliest]
    if within_document:
        later |= place > place[earliest]
    return later


def _segments(how: Recurrence) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, off in arrays.text_slices(batches):
            grams, s, e, first = how.units(data, off)
            start, count, anchor = find_segments(grams, first, how.window, how.gram)
            marked = rows.column(rows.schema.get_field_index("anchors")).flatten().to_numpy(zero_copy_only=False)
            use = np.flatnonzero(np.isin(grams[anchor].view(np.int64) & ~1, marked & ~1))
            start, count, anchor = start[use], count[use], anchor[use]
            if not len(use):
                continue
            owner = np.searchsorted(first, start, "right") - 1
            doc, last = _ids(rows)[owner], start + count + how.window - 1
            body_start, body_end = s[start], e[last - 1]
            key = grams[anchor].view(np.int64)
            later = _later(key, arrays.range_hashes(data, body_start, body_end), doc, anchor - first[owner], how.within_document)
            crowded = ~later & np.isin(key | 1, marked[marked & 1 == 1])
            # a segment known to be later needs no comparison: its body stays empty and it is dealt anywhere
            elsewhere = arrays.mix(doc.astype(np.uint64) + start.astype(np.uint64)).view(np.int64)
            out = _batch(anchor=np.where(later, elsewhere, key), doc_id=doc, lo=start - first[owner],
                         hi=last - first[owner], lead=anchor - start,
                         body=arrays.binary_array(data, body_start, np.where(later | crowded, body_start, body_end)))
            yield out.filter(pa.array(~crowded)) if crowded.any() else out
            if crowded.any():
                yield from _single_windows(how, data, s, e, start[crowded], count[crowded], key[crowded], doc[crowded],
                                           first[owner[crowded]])
    return run


def _single_windows(how: Recurrence, data: np.ndarray, s: np.ndarray, e: np.ndarray, start: np.ndarray, count: np.ndarray,
                    key: np.ndarray, doc: np.ndarray, begin: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The windows of crowded anchors: a null body, and in `lead` the hash of the window."""
    at, key, doc, begin = arrays.spread(start, count), *(np.repeat(x, count) for x in (key, doc, begin))
    content = arrays.range_hashes(data, s[at], e[at + how.window - 1])
    later = _later(key, content, doc, at - begin, how.within_document)
    dealt = arrays.mix(key.view(np.uint64) + arrays.mix(content)).view(np.int64)
    send = np.flatnonzero(~later)
    yield _batch(anchor=dealt[send], doc_id=doc[send], lo=(at - begin)[send], hi=(at - begin)[send] + how.window,
                 lead=content[send].view(np.int64), body=pa.nulls(len(send), pa.binary()))
    known = np.flatnonzero(later)
    if len(known):
        begins, ends = _runs(begin[known], at[known])
        lo, hi = known[begins], known[ends]
        yield _batch(anchor=dealt[lo], doc_id=doc[lo], lo=(at - begin)[lo], hi=(at - begin)[hi] + how.window,
                     lead=np.zeros(len(lo), np.int64), body=pa.array([b""] * len(lo), pa.binary()))


def _runs(owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of consecutive places of one owner."""
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(at) != 1)]))
    return begins, np.append(begins[1:], len(at)) - 1


def _resolve(how: Recurrence) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        earliest = np.zeros((4, 0), np.int64)
        for batch in batches:
            single = batch.column(5).is_null()
            if single.true_count:
                found, earliest = _later_windows(batch.filter(single), earliest, how.within_document)
                yield found
                batch = batch.filter(pc.invert(single))
            if len(batch):
                waiting.append(batch)
            if sum(b.nbytes for b in waiting) < GATHER_BYTES:
                continue
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            key = rows.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield from _first_occurrences(rows.slice(0, cut), how)
            waiting = [rows.slice(cut)]
        if sum(map(len, waiting)):
            yield from _first_occurrences(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0], how)
    return run


def _later_windows(rows: pa.RecordBatch, earliest: np.ndarray, within_document: bool) -> tuple[pa.RecordBatch, np.ndarray]:
    """Single windows that an earlier row equals. earliest: anchor, lead, doc_id and lo of the last window's first row."""
    anchor, doc, lo, hi, lead = (rows.column(i).to_numpy() for i in range(5))
    ahead = earliest.shape[1]
    key, content, docs, places = np.concatenate([earliest, [anchor, lead, doc, lo]], axis=1)
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (content[1:] != content[:-1])])
    head = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    later = docs > docs[head]
    if within_document:
        later |= places > places[head]
    later, last = later[ahead:], head[-1:]
    return (_batch(doc_id=doc[later], lo=lo[later], hi=hi[later]),
            np.stack([key[last], content[last], docs[last], places[last]]))


def _first_occurrences(rows: pa.RecordBatch, how: Recurrence) -> Iterator[pa.RecordBatch]:
    anchor, doc, lo, hi, lead = (rows.column(i).to_numpy() for i in range(5))
    data, off = arrays.column_bytes(rows.column(5))
    length = np.diff(off)
    known = length == 0
    yield _batch(doc_id=doc[known], lo=lo[known], hi=hi[known])
    use = np.flatnonzero(~known)
    if not len(use):
        return
    content = arrays.range_hashes(data, off[:-1][use], off[1:][use])
    anchor, doc, lo, lead = anchor[use], doc[use], lo[use], lead[use]
    place = lo + lead if how.within_document else np.zeros(len(use), np.int64)
    by_place = np.lexsort((place, doc))
    rank = np.empty(len(use), np.int64)
    rank[by_place] = np.cumsum(np.concatenate([[0], (np.diff(doc[by_place]) != 0) | (np.diff(place[by_place]) != 0)]))
    order = np.lexsort((rank, content, anchor))
    new = np.concatenate([[True], (np.diff(anchor[order]) != 0) | (content[order][1:] != content[order][:-1])])
    segment = np.empty(len(use), np.int64)
    segment[order] = np.cumsum(new) - 1
    pick = order[new]
    size = length[use][pick]
    first, by_segment = how.first_ranks(Segments(
        data[arrays.spread(off[:-1][use][pick], size)], arrays.offsets(size), anchor[pick], lead[pick], rank[pick]))
    windows = np.diff(by_segment)[segment]
    owner = np.repeat(np.arange(len(use)), windows)
    place_in = arrays.spread(by_segment[:-1][segment], windows)
    hit = np.flatnonzero(first[place_in] < rank[owner])
    if not len(hit):
        return
    owner, at = owner[hit], (lo[owner] + place_in - by_segment[segment[owner]])[hit]
    begins, ends = _runs(owner, at)
    yield _batch(doc_id=doc[owner[begins]], lo=at[begins], hi=at[ends] + how.window)
