"""Record-level operators: input tap, sale consistency, re-keying.

All of them are narrow (no shuffle) and take ``Column`` arguments, so callers can
pass their own predicates or key expressions, including vectorized UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def tap(df: DataFrame, name: str, metrics: list[Column]) -> tuple[DataFrame, Observation]:
    """Pass ``df`` on unchanged while collecting ``metrics`` over every row.

    In batch the values are read from the returned ``Observation`` after an
    action; in streaming they appear in each micro-batch's progress report under
    ``observedMetrics``. A tap is a barrier for filter push-down, as it must see
    every input record.
    """
    obs = Observation(name)
    return df.observe(obs, *metrics), obs


def consistent_sale(count: str | Column = "ticketCount", seats: str | Column = "seats") -> Column:
    """A sale counts if its ticket count is positive and equals its number of seats."""
    c = F.col(count) if isinstance(count, str) else count
    s = F.col(seats) if isinstance(seats, str) else seats
    return (c > 0) & (c == F.size(s))


def rejection_reason(count: str | Column = "ticketCount", seats: str | Column = "seats") -> Column:
    """Why a decoded sale does not count: ``nonpositive_count`` or ``count_mismatch``."""
    c = F.col(count) if isinstance(count, str) else count
    s = F.col(seats) if isinstance(seats, str) else seats
    return (F.when(c <= 0, F.lit("nonpositive_count"))
            .when(c != F.size(s), F.lit("count_mismatch")))


def rekey(df: DataFrame, key: Column, keep_old_as: str | None = "old_key") -> DataFrame:
    """Replace the record key with ``key``, null or not; optionally keep the old one."""
    if keep_old_as:
        df = df.withColumn(keep_old_as, F.col("key"))
    return df.withColumn("key", key)


def sealed(df: DataFrame, col: str) -> DataFrame:
    """Expose the computed column ``col`` through a one-row generator.

    Spark pushes filters below projections by copying the projected expression
    into the filter. For an expensive decode (a UDF or a parse) that means
    running it twice; a filter on a generator's output stays above it.
    """
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.inline(F.array(F.struct(F.col(col).alias(col)))))


def fail_on_invalid(df: DataFrame, reason: str = "reason", where: list[str] | None = None) -> DataFrame:
    """Raise at run time on the first row with a non-null ``reason``.

    This is the strict alternative to quarantining: the job stops, naming the
    reason and the row's ``where`` columns (for example partition and offset).
    """
    label = F.concat_ws(" ", F.lit("invalid record:"), F.col(reason),
                        *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in (where or [])])
    return df.withColumn(reason, F.when(F.col(reason).isNotNull(), F.raise_error(label)).otherwise(F.col(reason)))


def settled(df: DataFrame) -> DataFrame:
    """A checkpoint of ``df`` that Spark knows the true size of.

    A plain checkpoint keeps the size estimated for its plan, and joins multiply
    estimates. Where each round of a loop joins the checkpoints of earlier ones,
    that number gets millions of digits, in every plan on Spark's driver.
    """
    held = df.persist()
    held.count()
    out = held.select("*").checkpoint()
    held.unpersist()
    return out
