"""Drop boilerplate lines, found by probing a sharded minimal perfect hash instead of joining lines.

The lines that enough documents hold are cut into shards by their hash. Each
shard is one small row: a minimal perfect hash function and, at the places it
gives, a fingerprint, a document count and the last document of each line.
Documents send the hashes of their lines to the shards and probe the arrays
there. A shard's row is repeated for a fixed number of document groups, so that
the probes of one very common line are dealt to many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm import arrays

SHARDS = 4096
GROUPS = 16
NEWLINE = 0x0A
_CHECK = np.uint64(0xD6E8FEB86659FD93)
_LINES = "line bigint, fingerprint bigint, doc_id bigint"


class PerfectHash:
    """A minimal perfect hash over pairs of 64-bit values: a cascade of bit rows with rank.

    Each level hashes the remaining keys into twice as many bits and settles
    those that are alone on their bit.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [arrays.offsets(np.bitwise_count(x)) for x in levels]

    @classmethod
    def over(cls, key: np.ndarray, check: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(key):
            row = np.zeros(len(key) // 32 + 1, np.uint64)
            bit = cls._bit(key, check, len(levels), len(row))
            alone = np.bincount(bit.astype(np.int64), minlength=64 * len(row)) == 1
            row.view(np.uint8)[:] = np.packbits(alone, bitorder="little")
            levels.append(row)
            left = ~alone[bit.astype(np.int64)]
            key, check = key[left], check[left]
        return cls(levels)

    @staticmethod
    def _bit(key: np.ndarray, check: np.ndarray, level: int, words: int) -> np.ndarray:
        return arrays.mix(arrays.mix(key + np.uint64(level)) ^ check) % np.uint64(64 * words)

    def place(self, key: np.ndarray, check: np.ndarray) -> np.ndarray:
        """The key's place from 0, or -1 for some of the keys that aren't in the set."""
        out, base, left = np.full(len(key), -1, np.int64), 0, np.arange(len(key))
        for level, (row, before) in enumerate(zip(self.levels, self.before, strict=True)):
            bit = self._bit(key[left], check[left], level, len(row))
            block, inside = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
            hit = (row[block] >> inside & np.uint64(1)).astype(bool)
            ones = before[block] + np.bitwise_count(row[block] & ((np.uint64(1) << inside) - np.uint64(1)))
            out[left[hit]] = base + ones[hit]
            left, base = left[~hit], base + int(before[-1])
        return out


def split_lines(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line starts, line ends and each document's first line; a document has one line more than newlines."""
    ends = np.flatnonzero(data == NEWLINE)
    first = np.searchsorted(ends, off) + np.arange(len(off))
    return np.sort(np.concatenate([off[:-1], ends + 1])), np.sort(np.concatenate([ends, off[1:]])), first


def _line_keys(data: np.ndarray, off: np.ndarray, min_chars: int) -> tuple:
    """Starts, ends, first lines, and which lines are long enough, with their hash and fingerprint."""
    start, end, first = split_lines(data, off)
    solid = np.flatnonzero(arrays.NOT_SPACE[data])
    i, j = np.searchsorted(solid, start), np.searchsorted(solid, end)
    chars = arrays.offsets((data & 0xC0) != 0x80)
    use = np.flatnonzero(j > i)
    a, b = solid[i[use]], solid[j[use] - 1] + 1
    long = chars[b] - chars[a] >= min_chars
    use, a, b = use[long], a[long], b[long]
    lower = arrays.LOWER[data]
    key = arrays.range_hashes(lower, a, b)
    other = arrays.range_hashes(arrays.LOWER[data] ^ 0xA5, a, b) * _CHECK
    return start, end, first, use, key, other


def _distinct_lines(min_chars: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, off in arrays.text_slices(batches):
            _, _, first, use, key, check = _line_keys(data, off, min_chars)
            owner = np.searchsorted(first, use, "right") - 1
            order = np.lexsort((check, key, owner))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(owner[order]) != 0) | (key[order][1:] != key[order][:-1]) | (check[order][1:] != check[order][:-1])
            pick = order[new]
            ids = rows.column(rows.schema.get_field_index("doc_id")).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(key[pick].view(np.int64)), pa.array(check[pick].view(np.int64)),
                                              pa.array(ids[owner[pick]])], names=["line", "fingerprint", "doc_id"])
    return run


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of arrays for each shard; rows come sorted by shard."""
    rest: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            rest.append(batch)
        if not sum(map(len, rest)):
            continue
        rows = pa.Table.from_batches(rest).combine_chunks().to_batches()[0]
        shard = rows.column(0).to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(shard)) + 1, [len(shard)]])
        done = len(edges) - (1 if batch is None else 2)
        for lo, hi in zip(edges[:done], edges[1:done + 1], strict=False):
            line, check, count, last = (rows.column(i).to_numpy()[lo:hi] for i in range(1, 5))
            table = PerfectHash.over(line.view(np.uint64), check.view(np.uint64))
            order = np.argsort(table.place(line.view(np.uint64), check.view(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[lo:lo + 1]), pa.array([[x.tobytes() for x in table.levels]], pa.list_(pa.binary())),
                 *(pa.array([x[order].tobytes()], pa.binary()) for x in (check, count, last))],
                names=["shard", "levels", "fingerprints", "counts", "last_docs"])
        rest = [rows.slice(edges[done])]


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to drop. Rows come sorted by shard, a shard's arrays ahead of the probes."""
    shard, table, checks, last = None, None, None, None
    for batch in batches:
        if not len(batch):
            continue
        number, is_index = batch.column(0).to_numpy(), ~batch.column(5).is_null().to_numpy(zero_copy_only=False)
        edges = np.unique(np.concatenate([[0, len(batch)], np.flatnonzero(np.diff(number)) + 1,
                                          np.flatnonzero(is_index), np.flatnonzero(is_index) + 1]))
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            if is_index[lo]:
                shard = number[lo]
                table = PerfectHash([np.frombuffer(x, np.uint64) for x in batch.column(5)[lo].as_py()])
                checks, last = (np.frombuffer(batch.column(i)[lo].as_py(), np.int64) for i in (6, 8))
            elif number[lo] == shard:
                line, check, doc = (batch.column(i).slice(lo, hi - lo).to_numpy() for i in (2, 3, 4))
                place = table.place(line.view(np.uint64), check.view(np.uint64))
                drop = (place >= 0) & (checks[place] == check) & (doc != last[place])
                yield pa.RecordBatch.from_arrays([pa.array(doc[drop]), pa.array(line[drop])], names=["doc_id", "line"])


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines that at least `min_docs` documents hold, except in the last of these documents.

    Lines are compared without ASCII white space at both ends and with A-Z in
    lower case; those shorter than `min_chars` code points stay. Returns doc_id,
    n_lines, n_dropped and kept (the other lines, joined by newlines).

    A null or empty text is one empty line. Rows with a null doc_id keep all
    lines and don't count as holders. Rows that share a doc_id each count as a
    holder and are treated alike. Only doc_id and text are read, so other columns
    may have any name. No rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    lines = texts.where(F.col("doc_id").isNotNull()).mapInArrow(_distinct_lines(min_chars), _LINES)
    shard = F.pmod("line", F.lit(SHARDS)).cast("int").alias("shard")
    index = (lines.groupBy("line", "fingerprint").agg(F.count("*").alias("n"), F.max("doc_id").alias("last_doc"))
             .where(F.col("n") >= min_docs).select(shard, "line", "fingerprint", "n", "last_doc")
             .repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(_build_shards, "shard int, levels array<binary>, fingerprints binary, counts binary, last_docs binary"))
    every_group = F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))).alias("group")
    probes = lines.select(shard, F.pmod("doc_id", F.lit(GROUPS)).cast("int").alias("group"), "line", "fingerprint", "doc_id")
    drops = (index.select("*", every_group).unionByName(probes, allowMissingColumns=True)
             .repartition("shard", "group").sortWithinPartitions("shard", "group", F.col("levels").isNull())
             .select("shard", "group", "line", "fingerprint", "doc_id", "levels", "fingerprints", "counts", "last_docs")
             .mapInArrow(_probe, "doc_id bigint, line bigint")
             .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))
    return texts.join(drops, "doc_id", "left").mapInArrow(
        _kept_lines(min_chars), "doc_id bigint, n_lines bigint, n_dropped bigint, kept string")


def _kept_lines(min_chars: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, off in arrays.text_slices(batches):
            start, end, first, use, key, _ = _line_keys(data, off, min_chars)
            lists = rows.column(rows.schema.get_field_index("lines"))
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            marked = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            with_doc = lambda line, doc: arrays.mix(line ^ arrays.mix(doc.astype(np.uint64) + np.uint64(1)))
            owner = np.searchsorted(first, use, "right") - 1
            gone = np.zeros(len(start), bool)
            gone[use] = np.isin(with_doc(key, owner), with_doc(marked, np.repeat(np.arange(len(rows)), sizes)))
            keep = np.flatnonzero(~gone)
            size = end[keep] - start[keep] + 1
            joined, to = np.full(int(size.sum()), NEWLINE, np.uint8), arrays.offsets(size)
            joined[arrays.spread(to[:-1], size - 1)] = data[arrays.spread(start[keep], size - 1)]
            edge = to[np.searchsorted(keep, first)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(rows.schema.get_field_index("doc_id")), pa.array(np.diff(first)),
                 pa.array(np.diff(arrays.offsets(gone)[first])),
                 arrays.binary_array(joined, edge[:-1], np.maximum(edge[1:] - 1, edge[:-1])).cast(pa.string())],
                names=["doc_id", "n_lines", "n_dropped", "kept"])
    return run
