"""Token ids of a corpus in a compact file format, written and read with Spark.

Documents are sorted by doc_id, encoded, and written in blocks. A block ranks
its token ids by how often they occur in it and stores the ranks with as many
whole bytes as each needs. The byte lengths stand apart, four to a control
byte, so a reader finds all values at once with one table lookup.

The files are Parquet: one row is a block with its ranking, control bytes and
data bytes. They are written below the shared work folder through Spark, which
repeats lost tasks and commits only whole ones.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logfold.llm import arrays
from logfold.session import new_work_dir

BLOCK_TOKENS = 1 << 20
SLICE_BYTES = 1 << 19  # of text encoded at once; more takes more memory and saves no time
KNOWN_PIECES = 1 << 20  # about 60 bytes each
TEXT_BYTES, ENCODED_AT_ONCE = 1 << 10, 1 << 9  # of joined pieces, and such texts; the tokenizer's own objects are much larger than the ids
BLOCKS = ("part int, block int, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
          "ranked binary, control binary, data binary")
# byte lengths of the four values that a control byte stands for
LENGTHS = np.array([[(control >> 2 * i & 3) + 1 for i in range(4)] for control in range(256)], np.int64)
_PUNCTUATION, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_PUNCTUATION[list(b".,;:!?#$%&*")] = True
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
# white space outside ASCII
_WIDE_SPACES = [chr(x).encode() for x in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def piece_starts(data: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Places where a byte-level BPE tokenizer splits a text, whatever stands around them.

    These are the start of a text, the first of a run of white space, and ASCII
    punctuation after an ASCII letter.
    """
    space, start = ~arrays.NOT_SPACE[data], np.zeros(len(data), bool)
    start[1:] = (space[1:] & ~space[:-1]) | (_PUNCTUATION[data[1:]] & _LETTER[data[:-1]])
    # no split at a blank that follows wider white space, which belongs to the same run
    at = np.flatnonzero(start[3:] & (data[2:-1] >= 0x80)) + 3
    for wide in _WIDE_SPACES:
        found = np.ones(len(at), bool)
        for i, byte in enumerate(reversed(wide)):
            found &= data[at - 1 - i] == byte
        start[at[found]] = False
    start[off[:-1][off[:-1] < off[1:]]] = True
    return np.flatnonzero(start)


class PieceEncoder:
    """Encodes many texts at once and remembers the ids of each distinct piece between two splits."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(x) for x in vocabulary]  # a character of a token stands for a byte
        self.forget()

    def forget(self) -> None:
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.off = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids and each text's first one."""
        start = piece_starts(data, off)
        end = np.append(start[1:], len(data)) if len(start) else start
        key, first, number = np.unique(arrays.range_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_PIECES:
            self.forget()
        at = np.searchsorted(self.keys, key)
        new = np.ones(len(key), bool)
        new[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] != key[at < len(self.keys)]
        if new.any():
            self._learn(key[new], at[new], data, start[first[new]], end[first[new]])
        place = self.places[np.searchsorted(self.keys, key)][number]
        size = np.diff(self.off)[place]
        return self.ids[arrays.spread(self.off[place], size)], arrays.offsets(size)[np.searchsorted(start, off)]

    def _learn(self, keys: np.ndarray, at: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        ids, first = self._encode_pieces(data[arrays.spread(start, end - start)], arrays.offsets(end - start))
        self.keys = np.insert(self.keys, at, keys)
        self.places = np.insert(self.places, at, len(self.off) - 1 + np.arange(len(keys)))
        self.off = np.append(self.off, self.off[-1] + first[1:])
        self.ids = np.concatenate([self.ids, ids])

    def _encode_pieces(self, data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids and each piece's first one. Pieces are one text where the tokenizer splits between them anyway."""
        split = np.zeros(len(data) + 1, bool)
        split[piece_starts(data, np.array([0, len(data)]))] = True
        begin = ~split[off[:-1]]
        begin[1:] |= off[1:-1] // TEXT_BYTES != off[:-2] // TEXT_BYTES
        begin[0] = True
        ids, _ = self._encode_texts(data, np.append(off[:-1][begin], len(data)))
        ends = arrays.offsets(self.token_bytes[ids])
        first = np.searchsorted(ends, off)
        if ends[-1] == len(data) and (ends[first] == off).all():
            return ids, first
        return self._encode_texts(data, off)  # some tokens don't stand for their own bytes

    def _encode_texts(self, data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = [data[a:b].tobytes().decode() for a, b in zip(off[:-1], off[1:], strict=True)]
        ids = [np.array(x.ids, "<u4") for i in range(0, len(texts), ENCODED_AT_ONCE)
               for x in self.tokenizer.encode_batch_fast(texts[i:i + ENCODED_AT_ONCE], add_special_tokens=False)]
        return np.concatenate(ids), arrays.offsets(np.array([len(x) for x in ids]))


_encoders: dict[str, PieceEncoder] = {}


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids by falling frequency, control bytes, and data bytes of the ids' ranks."""
    values, number, count = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    place = np.empty(len(order), "<u4")
    place[order] = np.arange(len(order))
    rank = place[number]
    more = (rank > 0xFF).astype(np.uint8) + (rank > 0xFFFF) + (rank > 0xFFFFFF)
    data = rank.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    quads = np.zeros((len(ids) + 3) // 4 * 4, np.uint8)
    quads[:len(ids)] = more
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return values[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    rank = np.zeros((n, 4), np.uint8)
    rank[np.arange(4) < length[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked, "<u4")[rank.view("<u4").ravel()]


def _encode(tokenizer: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, PieceEncoder(tokenizer))
        part, number, size = TaskContext.get().partitionId(), 0, 0
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            docs, ids, lengths = zip(*waiting, strict=True)
            ids = np.concatenate(ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)]),
                 _one_list(pa.concat_arrays(docs)), _one_list(pa.array(np.concatenate(lengths))),
                 *(pa.array([x], pa.binary()) for x in pack(ids))],
                names=["part", "block", "n_tokens", "doc_ids", "lengths", "ranked", "control", "data"])

        for rows, data, off in arrays.text_slices(batches, limit=SLICE_BYTES):
            ids, first = encoder.encode(data, off)
            waiting.append((rows.column(0), np.insert(ids, first[1:], np.uint32(end_id)), np.diff(first) + 1))
            size += len(waiting[-1][1])
            if size >= BLOCK_TOKENS:
                yield block()
                waiting, number, size = [], number + 1, 0
        if waiting:
            yield block()
    return run


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode each text, append `end_id`, and write all ids to `path` in ascending doc_id order.

    tokenizer: file of the tokenizers library, found under this path on every
    executor. A null or empty text is only its end id. Rows with a null doc_id
    come first; rows that share a doc_id follow each other. Other columns are not
    read. No documents give an empty file.
    """
    (docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encode(tokenizer, end_id), BLOCKS).write.parquet(path))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            part, block, n, docs, lengths, *packed = (batch.column(i)[row] for i in range(8))
            ids = unpack(*(x.as_py() for x in packed), n.as_py())
            size = lengths.values.to_numpy()
            off = arrays.offsets(size)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.as_py()] * len(size), pa.int32()), pa.array([block.as_py()] * len(size), pa.int32()),
                 docs.values, pa.array(off[:-1]),
                 pa.LargeListArray.from_arrays(pa.array(off), pa.array(ids.astype(np.int32))).cast(pa.list_(pa.int32()))],
                names=["part", "block", "doc_id", "at", "ids"])


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: part, block, doc_id, at (ids before it in its block) and ids."""
    return spark.read.schema(BLOCKS).parquet(path).mapInArrow(
        _decode, "part int, block int, doc_id bigint, at bigint, ids array<int>")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        lists = rows.column(4)
        ids = lists.flatten().to_numpy().astype("<u4")
        off = arrays.offsets(lists.value_lengths().to_numpy())
        crc = [zlib.crc32(ids[a:b]) for a, b in zip(off[:-1], off[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*rows.columns[:4], pa.array(np.diff(off)), pa.array(crc, pa.int64())],
                                         names=["part", "block", "doc_id", "at", "n_tokens", "ids_crc32"])


def token_manifest(spark: SparkSession, path: str) -> DataFrame:
    """What a token file holds: doc_id, start (all ids before the document), n_tokens and ids_crc32.

    Starts come from the blocks' sizes: a running total over the file's parts,
    then over the blocks of each part.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path).select("part", "block", "n_tokens")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    in_part = Window.partitionBy("part").orderBy("block")
    starts = blocks.withColumn("within", F.sum("n_tokens").over(in_part) - F.col("n_tokens")).join(before, "part").select(
        "part", "block", (F.col("before") + F.col("within")).alias("block_start"))
    # decoding and summing share one Python process, so ids don't pass through the JVM between them
    docs = spark.read.schema(BLOCKS).parquet(path).mapInArrow(
        lambda batches: _checksums(_decode(batches)),
        "part int, block int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    return docs.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def encode_corpus(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the documents' ids to a new file in the shared work folder and return its manifest."""
    path = new_work_dir(docs.sparkSession, "token-ids")
    write_token_ids(docs, path, tokenizer, end_id)
    return token_manifest(docs.sparkSession, path)
