"""Whiten embeddings: coordinates along the directions of most variance, each with variance 1.

Embeddings are counted in steps of 1/64, so equal ones and their sums are exact.
Each distinct embedding counts once. Tasks reduce their centred rows to
triangles by QR, block by block; triangles are reduced in the same way, eight
at a time, until one is left. Its singular values and vectors are those of all
rows, without ever squaring an entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.bidiagonal import leading_directions

STEPS = 64
MOST = 16
MERGED = 8  # triangles reduced to one in a task
BLOCK_ROWS = 8192
LARGEST = 2.0 ** 62


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Embeddings as whole steps, in as few bytes an entry as the row needs. Rows with missing entries are left out."""
    for batch in batches:
        vectors = batch.column(1)
        size = vectors.value_lengths().fill_null(0).to_numpy()
        values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        end = np.cumsum(size)
        bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
        keep = np.flatnonzero((size > 0) & (bad[end] == bad[end - size]))
        with np.errstate(invalid="ignore", over="ignore"):
            steps = np.nan_to_num(np.clip(np.floor(values * STEPS), -LARGEST, LARGEST)).astype(np.int64)
        packed = [_pack(steps[end[i] - size[i]:end[i]]) for i in keep]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keep)), pa.array(size[keep].astype(np.int32)),
                                          pa.array(packed, pa.binary())], names=["vec_id", "size", "steps"])


def _pack(steps: np.ndarray) -> bytes:
    largest = max(-steps.min(), steps.max() + 1)
    return steps.astype(next(f"<i{b}" for b in (1, 2, 4, 8) if largest <= 1 << 8 * b - 1)).tobytes()


def _unpack(packed: pa.Array, size: int) -> np.ndarray:
    rows = np.empty((len(packed), size), np.int64)
    for i, row in enumerate(packed.to_pylist()):
        rows[i] = np.frombuffer(row, f"<i{len(row) // size}")
    return rows


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            yield rows, _unpack(rows.column(rows.schema.get_field_index("steps")), size)


def _exact_sums(rows: DataFrame, size: int) -> tuple[int, list[int]]:
    """The number of rows and each entry's sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, low, high = 0, np.zeros(size, np.int64), np.zeros(size, np.int64)
        for _, steps in _blocks(batches, size):  # halves of the entries add up without overflow
            n, low, high = n + len(steps), low + (steps & 0xFFFFFFFF).sum(0), high + (steps >> 32).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array([n] * size), pa.array(low), pa.array(high)],
                                         names=["entry", "n", "low", "high"])
    sums = rows.mapInArrow(run, "entry bigint, n bigint, low bigint, high bigint").groupBy("entry").agg(
        *(F.sum(x).alias(x) for x in ("n", "low", "high"))).orderBy("entry").collect()  # one row for each entry of a vector
    return sums[0].n, [(x.high << 32) + x.low for x in sums]


def _from_mean(steps: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n times each entry's distance from its mean, exactly."""
    if n * (int(np.abs(steps).max(initial=0)) + 1) + max(map(abs, sums)) < 1 << 62:
        return steps * n - np.array(sums, np.int64)
    return steps.astype(object) * n - np.array(sums, object)


def _squares(apart: np.ndarray) -> list[int]:
    if apart.dtype != object and float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] < 2.0 ** 62:
        return (apart * apart).sum(1).tolist()
    return (apart.astype(object) ** 2).sum(1).tolist()


def _triangle(rows: DataFrame, size: int, n: int, sums: list[int]) -> np.ndarray:
    """R of the QR factorisation of all centred rows."""
    def from_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from reduced((_from_mean(steps, n, sums).astype(float) / n for _, steps in _blocks(batches, size)))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from reduced(np.frombuffer(x.as_py()).reshape(-1, size) for batch in batches for x in batch.column(0))

    def reduced(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for part in parts:
            r = np.linalg.qr(np.concatenate([r, part]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["r"])

    triangles = rows.mapInArrow(from_rows, "r binary").checkpoint()
    while (tasks := triangles.rdd.getNumPartitions()) > 1:
        triangles = triangles.coalesce(-(-tasks // MERGED)).mapInArrow(merged, "r binary").checkpoint()
    r = np.frombuffer(triangles.first().r).reshape(-1, size)  # at most a row for each entry of a vector
    return np.concatenate([r, np.zeros((size - len(r), size))])


def _identity_error(rows: DataFrame, size: int, whiten: Callable[[np.ndarray], np.ndarray], n: int) -> float:
    """The largest entry of the whitened rows' covariance minus the identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for _, steps in _blocks(batches, size):
            white = whiten(steps)
            total = total + white.T @ white
        cells = np.ravel(total) if np.ndim(total) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "total"])
    cells = rows.mapInArrow(run, "cell bigint, total double").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").collect()
    covariance = np.array([x.total for x in cells]).reshape(int(len(cells) ** 0.5), -1) / n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(vectors: DataFrame, column: str = "embedding", most: int = MOST) -> DataFrame:
    """A row for each embedding and component: vec_id, component, n, deviation, whitened, explained and identity_error.

    vectors: vec_id and an array of numbers. Entries are taken in whole steps of
    1/64, rounded down. Components are numbered from 1 by falling variance, up to
    `most`; those without variance are left out. n: distinct embeddings. deviation:
    the squared distance from the mean times n², exactly, as a decimal (null
    beyond 38 digits). explained: the component's share of all variance.
    identity_error: how far the distinct embeddings' whitened covariance is from the
    identity.

    Rows whose array is null, is empty or holds null, NaN or an infinity are left
    out. So are rows with another length than most have (of lengths equally common,
    the largest counts). Entries beyond 2**56 count as 2**56. Repeated rows come back
    as often as they are there. Other columns are not read. No rows, or only equal
    ones, give no rows.
    """
    known = vectors.select(F.col("vec_id").cast("bigint"), F.col(column).alias("embedding")).mapInArrow(
        _counted, "vec_id bigint, size int, steps binary").checkpoint()
    usual = known.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    size = usual.size if usual else 1
    known = known.where(F.col("size") == size)
    distinct = known.select("steps").distinct().checkpoint()
    n, sums = _exact_sums(distinct, size) if usual else (1, [0])
    triangle = _triangle(distinct, size, n, sums) if usual else np.zeros((1, 1))
    deviations, directions = leading_directions(triangle / n ** 0.5, most)
    directions *= np.where(directions[np.abs(directions).argmax(0), np.arange(len(deviations))] < 0, -1, 1)
    scaled = directions / deviations
    explained = deviations ** 2 / ((triangle ** 2).sum() / n) if len(deviations) else deviations
    white = lambda steps: _from_mean(steps, n, sums).astype(float) / n @ scaled
    error = _identity_error(distinct, size, white, n) if len(deviations) else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(deviations)
        for rows, steps in _blocks(batches, size):
            apart = [str(x) if x < 10 ** 38 else None for x in _squares(_from_mean(steps, n, sums))]
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                 pa.array(apart, pa.string()).take(each), pa.array(white(steps).ravel()), pa.array(np.tile(explained, len(rows)))],
                names=["vec_id", "component", "deviation", "whitened", "explained"])
    return known.mapInArrow(run, "vec_id bigint, component int, deviation string, whitened double, explained double").select(
        "vec_id", "component", F.lit(n).cast("bigint").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened", "explained", F.lit(error).alias("identity_error"))
