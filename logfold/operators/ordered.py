"""Ordered per-group scans that stay parallel when one group is huge.

Running totals, "previous record" look-ups and dense numbering need every group's
rows in arrival order. A plain window partitioned by the group key sends a whole
group to one task, and one key may hold a third of a log. These helpers cut each
group into chunks of at most ``chunk_size`` offsets (``offset div chunk_size``
inside each value of the ``order_major`` columns; the size is rounded down to a
power of two), so:

1. a small per-chunk aggregate is computed with map-side combine,
2. a window over chunks (one row per chunk, not per record) gives each chunk the
   prefix of everything before it,
3. that prefix is joined back and finished with a window over one chunk only.

Every task holds at most one chunk of rows, whatever the skew. The order is
``order_major`` columns, then ``offset``; offsets must be unique within a group
and an ``order_major`` value, and group columns must not be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CHUNK = 1 << 17
_CHUNK = "_chunk"


def _with_chunk(df: DataFrame, offset: str, chunk_size: int, keys: list[str] | None = None) -> DataFrame:
    """Add the chunk number. The null checks on the ordering keys are stated here
    (those rows could not join back anyway), so the optimizer infers no extra
    filters for one branch only and both branches keep the same input plan."""
    if chunk_size < 1:
        raise ValueError("chunk_size must be positive")
    present = F.lit(True)
    for c in list(dict.fromkeys((keys or []) + [offset])):
        present = present & F.col(c).isNotNull()
    # Chunk sizes are rounded down to a power of two so the chunk number is a shift.
    # Its null check is stated too, so both branches of the plan carry the same
    # filters and Spark can reuse the shared exchange instead of reading twice.
    bits = chunk_size.bit_length() - 1
    chunked = df.where(present).withColumn(_CHUNK, F.shiftright(F.col(offset).cast("long"), bits))
    return chunked.where(F.col(_CHUNK).isNotNull())


def add_exact(a: Column, b: Column, dtype: T.DataType) -> Column:
    """``a + b`` keeping the scale of a decimal(38, s) sum.

    Spark lowers the scale when two decimal(38, s) values are added; casting both
    to precision 37 first keeps scale ``s`` exactly (for magnitudes below 10^(37-s)).
    """
    if isinstance(dtype, T.DecimalType):
        narrow = T.DecimalType(dtype.precision - 1, dtype.scale) if dtype.precision == 38 else dtype
        return (a.cast(narrow) + b.cast(narrow)).cast(dtype)
    return a + b


def _sum_type(df: DataFrame, col: str) -> T.DataType:
    dt = df.schema[col].dataType
    if isinstance(dt, T.DecimalType):
        return T.DecimalType(min(38, dt.precision + 10), dt.scale)
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    return T.DoubleType()


def running_totals(df: DataFrame, group: list[str], order_major: list[str], offset: str,
                   sums: dict[str, str] | None = None, maxes: dict[str, str] | None = None,
                   count: str | None = None, inclusive: bool = True,
                   chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add running sums, maxima and a running count per group in arrival order.

    ``sums`` and ``maxes`` map output names to source columns. With
    ``inclusive=False`` a row sees only the rows before it (sums then start at 0
    and maxima at null).
    """
    sums, maxes = sums or {}, maxes or {}
    ck = group + order_major + [_CHUNK]
    d = _with_chunk(df, offset, chunk_size, group + order_major)
    sum_types = {out: _sum_type(df, src) for out, src in sums.items()}
    per_chunk = d.groupBy(*ck).agg(
        F.count(F.lit(1)).alias("_c_n"),
        *[F.sum(src).cast(sum_types[out]).alias(f"_c_s_{out}") for out, src in sums.items()],
        *[F.max(src).alias(f"_c_m_{out}") for out, src in maxes.items()],
    )
    before = Window.partitionBy(*group).orderBy(*order_major, _CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select(
        *ck,
        F.coalesce(F.sum("_c_n").over(before), F.lit(0)).alias("_p_n"),
        *[F.coalesce(F.sum(f"_c_s_{out}").over(before), F.lit(0).cast(sum_types[out])).alias(f"_p_s_{out}")
          for out in sums],
        *[F.max(f"_c_m_{out}").over(before).alias(f"_p_m_{out}") for out in maxes],
    )
    upto = Window.partitionBy(*ck).orderBy(offset).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    out = d.join(prefix, on=ck, how="inner")
    for name, src in sums.items():
        inner = F.coalesce(F.sum(src).over(upto).cast(sum_types[name]), F.lit(0).cast(sum_types[name]))
        out = out.withColumn(name, add_exact(F.col(f"_p_s_{name}"), inner, sum_types[name]))
    for name, src in maxes.items():
        out = out.withColumn(name, F.greatest(F.col(f"_p_m_{name}"), F.max(src).over(upto)))
    if count:
        out = out.withColumn(count, F.col("_p_n") + F.count(F.lit(1)).over(upto))
    drop = ["_p_n"] + [f"_p_s_{n}" for n in sums] + [f"_p_m_{n}" for n in maxes] + [_CHUNK]
    return out.drop(*drop)


def dense_positions(df: DataFrame, group: list[str], order_major: list[str], offset: str,
                    name: str = "position", chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in order, without gaps."""
    out = running_totals(df, group, order_major, offset, count="_rank", chunk_size=chunk_size)
    return out.withColumn(name, (F.col("_rank") - 1).cast("long")).drop("_rank")


def previous_row(df: DataFrame, group: list[str], order_major: list[str], offset: str,
                 cols: list[str], name: str = "previous", chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``name``: a struct of the previous row's order and ``cols`` in the group.

    The struct holds the ``order_major`` columns, ``offset`` and ``cols`` of the row
    just before in order; it is null for a group's first row.
    """
    ck = group + order_major + [_CHUNK]
    d = _with_chunk(df, offset, chunk_size, group + order_major)
    fields = list(dict.fromkeys(order_major + [offset] + cols))
    row = F.struct(*[F.col(c) for c in fields])
    last = d.groupBy(*ck).agg(F.max_by(row, F.col(offset)).alias("_last"))
    chunks = Window.partitionBy(*group).orderBy(*order_major, _CHUNK)
    chunk_prev = last.select(*ck, F.lag("_last").over(chunks).alias("_chunk_prev"))
    within = Window.partitionBy(*ck).orderBy(offset)
    out = d.withColumn(name, F.lag(row).over(within)).join(chunk_prev, on=ck, how="inner")
    return out.withColumn(name, F.coalesce(F.col(name), F.col("_chunk_prev"))).drop("_chunk_prev", _CHUNK)


def running_concat(df: DataFrame, group: list[str], order_major: list[str], offset: str,
                   array_col: str, name: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``name``: the concatenation of ``array_col`` over the group up to each row.

    The output of this operator grows with the square of a group's size; it is
    meant for per-record changelogs.
    """
    ck = group + order_major + [_CHUNK]
    d = _with_chunk(df, offset, chunk_size, group + order_major)
    per_chunk = d.groupBy(*ck).agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct(F.col(offset), F.col(array_col)))),
                              lambda x: x[array_col])).alias("_c_list"))
    order_fields = order_major + [_CHUNK]
    before = Window.partitionBy(*group).orderBy(*order_fields).rowsBetween(Window.unboundedPreceding, -1)
    listed = F.collect_list(F.struct(*[F.col(c) for c in order_fields], F.col("_c_list").alias("_l"))).over(before)
    prefix = per_chunk.select(*ck, F.flatten(F.transform(F.array_sort(listed), lambda x: x["_l"])).alias("_p_list"))
    upto = Window.partitionBy(*ck).orderBy(offset).rowsBetween(Window.unboundedPreceding, 0)
    # The window runs over the input rows before the (large) chunk prefix is
    # joined on, so its buffer holds only one chunk of input rows.
    inner = d.withColumn("_in_list", F.flatten(F.collect_list(F.col(array_col)).over(upto)))
    out = inner.join(prefix, on=ck, how="inner")
    return out.withColumn(name, F.concat(F.col("_p_list"), F.col("_in_list"))).drop("_p_list", "_in_list", _CHUNK)
