"""Mix sources to target weights by entropy balancing.

Each source has a target number of words. Among all document rates that meet
the targets, entropy balancing takes those closest to the given leanings; they
are exponential: exp(dual of the source + leaning), up to a cap. The duals
solve a convex problem, by Newton steps whose sums run distributed over the
documents. Rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BUCKETS = 1024
STEPS = 60
TOLERANCE = 1e-9


def alternating_weights(sources: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 in turn over the sources by code point, null last."""
    place = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(WEIGHTS)
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), place))


def targets(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add `target`: the sources' whole size shared by weight, none above `most` times its own size.

    What a full source can't take goes to the others by weight. With sources
    sorted by size over weight the full ones come first, and the share for each
    unit of weight is the largest that any number of full sources gives.
    """
    limit = F.col("source_size") * most
    order = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    full = F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - limit
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    share = (F.sum("source_size").over(everything) - full) / open_weight
    return (sources.withColumn("_share", share).withColumn("_share", F.max("_share").over(everything))
            .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.col("_share"))).drop("_share"))


def _with_source(rows: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of a table that has one row for each source; null is a source too."""
    other = by_source.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def solve_duals(groups: DataFrame, sources: DataFrame, most: int = MOST_COPIES, steps: int = STEPS) -> DataFrame:
    """The dual of each source, so that its documents' rates meet its target.

    groups: source, leaning and size (of all documents with that leaning). Fails
    if the targets aren't met after `steps` steps.
    """
    start = F.when(F.col("target") > 0, 0.0).otherwise(-700.0)  # take each document once, or none
    duals = sources.select("source", "target", start.alias("dual")).checkpoint()
    for _ in range(steps):
        rate = F.exp(F.col("dual") + F.col("leaning"))
        sums = (_with_source(groups, duals).groupBy("source", "target", "dual")
                .agg(F.sum(F.col("size") * F.least(rate, F.lit(float(most)))).alias("taken"),
                     F.sum(F.when(rate <= most, F.col("size") * rate).otherwise(0.0)).alias("slope")))
        off = F.col("target") - F.col("taken")
        step = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(F.try_divide(off, "slope"), F.signum(off))))
        settled = (F.col("target") <= 0) | (F.abs(off) <= TOLERANCE * F.col("target"))
        duals = sums.select("source", "target", F.when(settled, F.col("dual")).otherwise(F.col("dual") + step).alias("dual"),
                            settled.alias("settled")).checkpoint()
        if duals.where(~F.col("settled")).isEmpty():
            return duals.select("source", "dual")
    raise RuntimeError(f"the sources' rates don't meet their targets after {steps} steps")


def mix_sources(docs: DataFrame, weigh=alternating_weights, leaning: Column | None = None, most: int = MOST_COPIES,
                row: Column | None = None) -> DataFrame:
    """How often the mix takes each document.

    weigh: adds `weight` to a table of sources. leaning: log preference of a
    document within its source, 0 by default. row: a whole number that tells rows
    apart, by default one made here. Returns row, doc_id, source, size (words),
    source_size, target, copies and taken (size times copies).

    Each rate is rounded down or up: up for the documents first in a fixed hashed
    order until the source's words meet its target, then for one more whose size
    fits what is left. The same input gives the same mix.

    A null or empty text has size 0 and is never copied more than its rate says.
    Null is a source of its own. Rows that share a doc_id, null included, are
    judged one by one. Other columns are not read. No rows give no rows.
    """
    sized = docs.select(F.col("doc_id").cast("bigint"), "source", (F.lit(0.0) if leaning is None else leaning).alias("leaning"),
                        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"),
                        (F.monotonically_increasing_id() if row is None else row).alias("row")).checkpoint()
    groups = sized.groupBy("source", "leaning").agg(F.sum("size").alias("size")).checkpoint()
    sources = targets(weigh(groups.groupBy("source").agg(F.sum("size").alias("source_size"))), most).checkpoint()
    duals = solve_duals(groups, sources, most)

    known = _with_source(sources, duals.drop("target")).drop("weight")
    # nearly whole rates are whole: the duals meet their targets only within the tolerance
    rate = F.round(F.least(F.exp(F.col("dual") + F.col("leaning")), F.lit(float(most))), 6)
    chance = (F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    rated = (_with_source(sized, known).select("row", "doc_id", "source", "size", "source_size", "target", rate.alias("rate"))
             .withColumn("whole", F.floor("rate").cast("bigint"))
             .withColumn("turn", F.when(F.col("rate") > F.col("whole"), chance / (F.col("rate") - F.col("whole"))))
             .withColumn("bucket", F.least(F.floor(F.col("turn") * (BUCKETS // 2)), F.lit(BUCKETS)).cast("int")))
    copied = _round_up(rated)
    return copied.select("row", "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def _round_up(rated: DataFrame) -> DataFrame:
    """Give one copy more to documents in order of `turn` until each source meets its target."""
    wanted = rated.groupBy("source").agg((F.max("target") - F.sum(F.col("size") * F.col("whole"))).alias("missing"))
    by_bucket = rated.where("bucket is not null").groupBy("source", "bucket").agg(F.sum("size").alias("in_bucket"))
    before = F.sum("in_bucket").over(Window.partitionBy("source").orderBy("bucket")) - F.col("in_bucket")
    edges = by_bucket.withColumn("before", before)
    # the bucket in which the target is met; earlier ones are taken whole, later ones not at all
    edge = (_with_source(edges, wanted).where(F.col("before") <= F.col("missing"))
            .groupBy("source").agg(F.max(F.struct("bucket", "before", "missing")).alias("edge")))
    placed = _with_source(rated, edge, "left")
    in_edge = F.col("bucket") == F.col("edge.bucket")
    # documents outside the edge bucket take no part in the running sum, so each is a window of its own
    apart = F.when(in_edge, F.lit(-1)).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)))
    run = F.sum("size").over(Window.partitionBy("source", apart).orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    up = (F.col("bucket") < F.col("edge.bucket")) | (in_edge & (F.col("edge.before") + run <= F.col("edge.missing")))
    rounded = placed.withColumn("up", F.coalesce(up, F.lit(False))).drop("edge").checkpoint()

    left = rounded.groupBy("source").agg(
        (F.max("target") - F.sum(F.col("size") * (F.col("whole") + F.col("up").cast("int")))).alias("left"))
    misfit = F.abs(F.col("size") - F.col("left"))
    filler = (_with_source(rounded, left).where(~F.col("up") & F.col("turn").isNotNull() & (misfit < F.col("left")))
              .groupBy("source").agg(F.min(F.struct(misfit.alias("misfit"), "turn", "doc_id", "row")).alias("filler")))
    fits = F.coalesce(F.col("row") == F.col("filler.row"), F.lit(False))
    return _with_source(rounded, filler, "left").withColumn(
        "copies", (F.col("whole") + (F.col("up") | fits).cast("int")))


def repeat_documents(docs: DataFrame, **mix) -> DataFrame:
    """The documents as the mix takes them: each row as many times as it has copies.

    mix: settings of `mix_sources`. Rows with a null or shared doc_id have copies of
    their own.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    copies = mix_sources(numbered, row=F.col("_row"), **mix).where("copies > 0").select(F.col("row").alias("_row"), F.col("copies").alias("_copies"))
    return (numbered.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))
