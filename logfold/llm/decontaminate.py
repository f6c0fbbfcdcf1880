"""Find benchmark passages in documents by winnowing.

A window is ten consecutive words of a benchmark item, or a whole item that has
fewer. Each window keeps the smallest hash among its k-grams as its
fingerprint, on both sides, so a shared window always has an equal fingerprint.
Documents and windows are joined on fingerprints, and a hit is then extended to
the whole window by comparing its words.

Documents first drop fingerprints that miss a bitmap of the benchmark's. The
bitmap has a fixed size: a larger benchmark lets more rows through to the join,
but the result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm import arrays

WINDOW = 10
GRAM = 5
BITMAP = 1 << 20
_WINDOWS = "array<struct<fingerprint bigint, at bigint, size int, words string>>"


def _fingerprints(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of every window of `size` words that lies in one document."""
    gram = min(GRAM, size)
    low = arrays.sliding_min(arrays.gram_hashes(hashes, gram), size - gram + 1)
    last = np.repeat(first[1:], np.diff(first))[:len(low)]
    at = np.flatnonzero(np.arange(len(low)) + size <= last)
    return at, arrays.mix(low[at] + np.uint64(size))


def _winnow(sizes: list[int] | None, bitmap: np.ndarray | None, key: str) -> Callable:
    """A row for each document with its windows.

    sizes: lengths of the windows to take; None takes `WINDOW` words or the whole
    of a shorter text. bitmap: takes only windows whose fingerprint is marked.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, off in arrays.text_slices(batches):
            data = arrays.LOWER[data]
            s, e, first = arrays.words(data, off, arrays.LETTER_OR_DIGIT)
            hashes, counts = arrays.range_hashes(data, s, e), np.diff(first)
            found = []
            for size in sizes or range(1, WINDOW + 1):
                at, mark = _fingerprints(hashes, first, size)
                if bitmap is not None:
                    use = bitmap[(mark & np.uint64(BITMAP - 1)).astype(np.int64)]
                    at, mark = at[use], mark[use]
                if sizes is None and size < WINDOW:
                    whole = counts[np.searchsorted(first, at, "right") - 1] == size
                    at, mark = at[whole], mark[whole]
                found.append((at, mark, np.full(len(at), size)))
            at, mark, size = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(at, kind="stable")
            at, mark, size = at[order], mark[order], size[order]
            owner = np.searchsorted(first, at, "right") - 1
            word = arrays.spread(at, size)
            length = e[word] - s[word] + 1
            to = arrays.offsets(length)
            joined = np.full(int(to[-1]), 0x20, np.uint8)
            joined[arrays.spread(to[:-1], length - 1)] = data[arrays.spread(s[word], length - 1)]
            edge = to[arrays.offsets(size)]
            windows = pa.StructArray.from_arrays(
                [pa.array(mark.view(np.int64)), pa.array(at - first[owner]), pa.array(size.astype(np.int32)),
                 arrays.binary_array(joined, edge[:-1], edge[1:] - 1).cast(pa.string())],
                names=["fingerprint", "at", "size", "words"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(rows) + 1)).astype(np.int32)), windows)
            yield pa.RecordBatch.from_arrays([rows.column(rows.schema.get_field_index(key)), pa.array(counts), lists],
                                             names=[key, "n_words", "windows"])
    return run


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the words that lie in a benchmark window, and the items hit.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower
    case. Returns doc_id, n_words, n_hit and items (their item_ids as sorted
    strings, each once).

    A null or empty text has no words and is never hit; an item without words or
    without an item_id hits nothing. Each row of the documents gives one row,
    also if it shares its doc_id or has none. Other columns are not read. No
    documents give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(F.col("item_id").isNotNull())
    windows = (items.mapInArrow(_winnow(None, None, "item_id"), f"item_id string, n_words bigint, windows {_WINDOWS}")
               .select("item_id", F.inline("windows")).groupBy("fingerprint", "size", "words")
               .agg(F.collect_set("item_id").alias("items")))
    sizes = sorted(r.size for r in windows.select("size").distinct().collect())  # at most WINDOW values
    marked = windows.select(F.col("fingerprint").bitwiseAND(BITMAP - 1).alias("b")).distinct().toArrow()  # at most BITMAP values
    bitmap = np.zeros(BITMAP, bool)
    bitmap[marked.column(0).to_numpy()] = True
    candidates = texts.mapInArrow(_winnow(sizes or [WINDOW], bitmap, "doc_id"),
                                  f"doc_id bigint, n_words bigint, windows {_WINDOWS}")
    # documents without a candidate get a key of their own, so that they aren't all dealt to one task
    rows = (candidates.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "n_words", F.inline_outer("windows"))
            .withColumn("fingerprint", F.coalesce("fingerprint", F.xxhash64("row"))))
    hits = rows.join(windows, ["fingerprint", "size", "words"], "left")
    span = F.when(F.col("items").isNotNull(), F.sequence("at", F.col("at") + F.col("size") - 1))
    return (hits.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.collect_list(span).alias("hit"),
                                       F.collect_list("items").alias("items"))
            .select("doc_id", "n_words", F.size(F.array_distinct(F.flatten("hit"))).cast("bigint").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, whatever their doc_id is."""
    content = F.xxhash64("text")  # equal texts have equal hits
    hit = benchmark_overlap(docs.select(content.alias("doc_id"), "text"), benchmark).where(F.col("n_hit") > 0).select(F.col("doc_id").alias("content"))
    return docs.join(hit, content == hit["content"], "left_anti")
