"""Ticket jobs over the sale log and the published summary log.

A sale is a framed Avro record (``movieTitle``, ``ticketCount``, ``seats``, and in
the second version ``cinema`` and ``priceCents``) whose writer schema id is in the
registry table. Rules shared by every job here:

* a record is one distinct ``(topic, partition, offset)``; arrival order is
  ``(partition, offset)``; the log key carries no meaning and is replaced by the
  title before grouping;
* a value decodes if its header names a registered sale schema and the rest is
  exactly one record of it, read by field name into the newest sale schema;
  null and undecodable values are quarantined with a reason;
* a sale counts if its ticket count is positive and equals its number of seats;
  other sales are dropped without error;
* titles compare exactly: case, blanks and Unicode form make different titles.

A title's summary holds every seat it sold, in arrival order, duplicates kept.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logfold.functions import avro
from logfold.functions import json_payloads as J
from logfold.functions.text import utf8_text
from logfold.operators import ordered, records
from logfold.sources import logs
from logfold.sources.tables import read_table, table_path

SALE_LOG = "sale_log"
SUMMARY_LOG = "summary_changelog"
REGISTRY = "schema_registry"
SALE_SUBJECT = "boxoffice.ticket-sales-value"
SUMMARY_SUBJECT = "boxoffice.ticket-sales.summary-value"

SALE_V1_ID = 101
SUMMARY_OUT_ID = 104


def registry(spark: SparkSession, tables_dir: str) -> avro.Registry:
    return avro.load_registry(read_table(spark, tables_dir, REGISTRY))


def _log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return logs.read_log(spark, table_path(tables_dir, name))


# ---------------------------------------------------------------------------
# Decoding


def decode_sales(log: DataFrame, reg: avro.Registry, reader_schema_id: int | None = None,
                 writer_ids: list[int] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sale records with the decoded struct ``sale`` (see ``decode_framed``), one
    row per input row.

    Columns: topic, partition, offset, value, the ``keep`` log columns (such as
    key or timestamp) and sale. Decoding runs map-side next to the scan; callers
    filter and project to what they need and then de-duplicate, so the shuffle
    carries decoded, needed columns and is reused when a plan reads it twice.
    """
    d = logs.spread(log.select("topic", "partition", "offset", *keep, "value"))
    d = d.withColumn("sale", avro.decode_framed("value", reg, SALE_SUBJECT, reader_schema_id, writer_ids))
    return records.sealed(d, "sale")


def resolved_sales_from(log: DataFrame, reg: avro.Registry, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decodable sales of any registered version, resolved to the newest schema."""
    d = decode_sales(log, reg, keep=keep)
    fields = [f for f in d.schema["sale"].dataType.fieldNames() if f != "reason"]
    d = d.where(F.col("sale.reason").isNull()).select(
        "topic", "partition", "offset", *keep, *[F.col(f"sale.{f}").alias(f) for f in fields])
    return logs.distinct_records(d).drop("topic")


def counted_sales_from(log: DataFrame, reg: avro.Registry, keep: tuple[str, ...] = (),
                       fields: tuple[str, ...] | None = None) -> DataFrame:
    """Decodable, consistent sales: partition, offset, the ``keep`` log columns and the
    given fields (all by default: schema_id, movieTitle, cinema, ticketCount, seats,
    priceCents). All columns are shuffled, so name only the fields that are used."""
    if fields is None:
        return resolved_sales_from(log, reg, keep).where(records.consistent_sale())
    consistent = records.consistent_sale(F.col("sale.ticketCount"), F.col("sale.seats"))
    d = decode_sales(log, reg, keep=keep).where(F.col("sale.reason").isNull() & consistent)
    return logs.distinct_records(d.select(
        "topic", "partition", "offset", *keep, *[F.col(f"sale.{f}").alias(f) for f in fields])).drop("topic")


def counted_sales_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the decodable, consistent sales (with log time) as a typed table for
    repeated reports (the ``*_from`` functions take it)."""
    counted_sales_from(_log(spark, tables_dir, SALE_LOG), registry(spark, tables_dir), keep=("timestamp",)) \
        .write.mode("errorifexists").parquet(output_path)


def _counted(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = (),
             fields: tuple[str, ...] | None = None) -> DataFrame:
    return counted_sales_from(_log(spark, tables_dir, SALE_LOG), registry(spark, tables_dir), keep, fields)


def avro_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale payloads written with the first sale schema, decoded with it."""
    d = decode_sales(_log(spark, tables_dir, SALE_LOG), registry(spark, tables_dir),
                     reader_schema_id=SALE_V1_ID, writer_ids=[SALE_V1_ID])
    d = d.where(F.col("sale.reason").isNull()).select(
        "topic", "partition", "offset", "sale.movieTitle", "sale.ticketCount", "sale.seats")
    return logs.distinct_records(d).drop("topic")


def avro_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded first-version sales encoded back into framed payloads."""
    reg = registry(spark, tables_dir)
    rows = avro_decode(spark, tables_dir)
    rec = F.struct("movieTitle", "ticketCount", "seats")
    return rows.select("partition", "offset",
                       avro.encode_framed(rec, SALE_V1_ID, reg.schema(SALE_V1_ID)).alias("value"))


def avro_schema_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of mixed writer versions resolved to the newest sale schema."""
    d = resolved_sales_from(_log(spark, tables_dir, SALE_LOG), registry(spark, tables_dir))
    return d.select("partition", "offset", "schema_id", "movieTitle", "cinema", "ticketCount", "seats",
                    "priceCents")


def invalid_sale_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale record that cannot be read as a sale, with its reason."""
    d = decode_sales(_log(spark, tables_dir, SALE_LOG), registry(spark, tables_dir))
    d = d.where(F.col("sale.reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("sale.schema_id").alias("schema_id"),
        F.col("sale.reason").alias("reason"))
    return logs.distinct_records(d).drop("topic")


def sales_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable sale as a JSON object text."""
    d = avro_schema_resolve(spark, tables_dir)
    return d.select("partition", "offset", J.to_json_object(
        F.col("movieTitle"), F.col("cinema"), F.col("ticketCount"), F.col("seats"), F.col("priceCents"),
    ).alias("json"))


def sales_as_json_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the sales as JSON lines (one object per line) to ``output_path``."""
    sales_as_json(spark, tables_dir).select("json").write.mode("errorifexists").text(output_path)


def valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consistent sales only: positive count equal to the number of seats."""
    return _counted(spark, tables_dir).select("partition", "offset", "movieTitle", "ticketCount", "seats")


def rekey_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted sales re-keyed by their exact title; the old key is kept."""
    d = records.rekey(_counted(spark, tables_dir, keep=("key",)), F.col("movieTitle"), keep_old_as="old_key")
    return d.select("partition", "offset", "key", "old_key", "ticketCount", "seats")


def observe_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input metrics of the ticket job per log partition, before any filter."""
    d = decode_sales(_log(spark, tables_dir, SALE_LOG), registry(spark, tables_dir), keep=("key",))
    d = logs.distinct_records(d.select("topic", "partition", "offset", "key", "value",
                                       F.col("sale.reason").alias("reason")))
    reason = F.col("reason")
    return d.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col("value").isNotNull() & reason.isNotNull(), 1)).alias("undecodable"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long").alias("value_bytes"),
    )


def input_metrics() -> list[Column]:
    """Metrics of the ticket job's input tap."""
    return [F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
            F.coalesce(F.sum(F.length("value")), F.lit(0)).alias("value_bytes")]


# ---------------------------------------------------------------------------
# Summaries


def summarize(counted: DataFrame, chunk_size: int | None = ordered.DEFAULT_CHUNK) -> DataFrame:
    """Fold counted sales per title: ticket total and seats in arrival order.

    With a ``chunk_size``, sales are first folded per (title, partition, chunk of
    offsets), each chunk's seats ordered in its own task, and the title's row
    then orders only its chunk lists (a handful) before concatenating them; a hot
    title's sort is spread over many tasks, and only the final concatenation,
    which is the result row itself, lands in one. ``chunk_size=None`` folds in
    one aggregation (what a streaming query can keep as state). Both orders are
    rebuilt from (partition, offset), so the result does not depend on how rows
    were partitioned.
    """
    def ordered_seats(items: Column, field: str) -> Column:
        return F.flatten(F.transform(F.array_sort(items), lambda x: x[field]))

    if chunk_size is None:
        return counted.groupBy("movieTitle").agg(
            F.sum("ticketCount").cast("long").alias("ticketsSoldTotal"),
            ordered_seats(F.collect_list(F.struct("partition", "offset", "seats")), "seats").alias("seatsSold"))
    bits = chunk_size.bit_length() - 1
    chunks = (counted.withColumn("_c", F.shiftright(F.col("offset").cast("long"), bits))
              .groupBy("movieTitle", "partition", "_c")
              .agg(F.sum("ticketCount").alias("_t"),
                   ordered_seats(F.collect_list(F.struct("offset", "seats")), "seats").alias("_s")))
    return chunks.groupBy("movieTitle").agg(
        F.sum("_t").cast("long").alias("ticketsSoldTotal"),
        ordered_seats(F.collect_list(F.struct("partition", "_c", "_s")), "_s").alias("seatsSold"))


def ticket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: total tickets and every seat sold, in arrival order."""
    return summarize(_counted(spark, tables_dir))


def keyed_int_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total tickets per title as a 64-bit sum of 32-bit counts."""
    return _counted(spark, tables_dir, fields=("movieTitle", "ticketCount")).groupBy("movieTitle").agg(
        F.sum("ticketCount").cast("long").alias("ticketsSoldTotal"))


def keyed_array_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seats sold per title, concatenated in arrival order, duplicates kept."""
    return summarize(_counted(spark, tables_dir)).select("movieTitle", "seatsSold")


def ticket_summary_avro_from(counted: DataFrame, reg: avro.Registry,
                             schema_id: int = SUMMARY_OUT_ID) -> DataFrame:
    """Summaries as a title-keyed log of framed binary summary records."""
    s = summarize(counted)
    rec = F.struct("movieTitle", "ticketsSoldTotal", "seatsSold")
    return s.select(F.col("movieTitle").cast("binary").alias("key"),
                    avro.encode_framed(rec, schema_id, reg.schema(schema_id)).alias("value"))


def ticket_summary_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ticket job: raw sale log in, framed binary summaries out."""
    reg = registry(spark, tables_dir)
    return ticket_summary_avro_from(counted_sales_from(_log(spark, tables_dir, SALE_LOG), reg), reg)


def ticket_summary_avro_job(spark: SparkSession, tables_dir: str, output_path: str,
                            quarantine_path: str | None = None, on_invalid: str = "quarantine") -> dict:
    """Run the ticket job end to end and return the input metrics.

    Every input record is counted by a tap before any filter; null and
    undecodable values go to ``quarantine_path`` (or, with ``on_invalid="fail"``,
    stop the job at the first one); summaries are written as a title-keyed log
    table at ``output_path``.
    """
    if on_invalid not in ("quarantine", "fail") or (on_invalid == "quarantine" and quarantine_path is None):
        raise ValueError("on_invalid must be 'fail', or 'quarantine' with a quarantine_path")
    reg = registry(spark, tables_dir)
    log, obs = records.tap(_log(spark, tables_dir, SALE_LOG), "ticket_input", input_metrics())
    decoded = logs.distinct_records(decode_sales(log, reg, keep=("key",)).select(
        "topic", "partition", "offset", "key", "value", F.col("sale.schema_id").alias("schema_id"),
        F.col("sale.reason").alias("reason"), "sale.movieTitle", "sale.ticketCount", "sale.seats"))
    if on_invalid == "fail":
        decoded = records.fail_on_invalid(decoded, "reason", ["partition", "offset"])
    decoded = decoded.persist()
    try:
        if on_invalid == "quarantine":
            (decoded.where(F.col("reason").isNotNull())
             .select("partition", "offset", "key", "value", "schema_id", "reason")
             .write.mode("errorifexists").parquet(quarantine_path))
        counted = (decoded.where(F.col("reason").isNull())
                   .select("partition", "offset", "movieTitle", "ticketCount", "seats")
                   .where(records.consistent_sale()))
        ticket_summary_avro_from(counted, reg).write.mode("errorifexists").parquet(output_path)
    finally:
        decoded.unpersist()
    return obs.get


def running_summary_from(counted: DataFrame, chunk_size: int = ordered.DEFAULT_CHUNK) -> DataFrame:
    """The title summary after every counted sale, in arrival order.

    A counted sale's ticket count equals its number of seats, so the running
    total is the length of the running seat list and one chunked scan gives both.
    """
    run = ordered.running_concat(counted, group=["movieTitle"], order_major=["partition"], offset="offset",
                                 array_col="seats", name="seatsSold", chunk_size=chunk_size)
    return run.select("partition", "offset", "movieTitle",
                      F.size("seatsSold").cast("long").alias("ticketsSoldTotal"), "seatsSold")


def running_ticket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-record changelog of the ticket summary: one row per counted sale."""
    return running_summary_from(_counted(spark, tables_dir).select(
        "partition", "offset", "movieTitle", "ticketCount", "seats"))


# ---------------------------------------------------------------------------
# Reports


def double_sold_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seats sold more than once for one title, with the sale of the first sale.

    Seats are exploded with their position and grouped by (title, seat) with
    map-side combine; no list of a title is ever gathered.
    """
    c = _counted(spark, tables_dir).select("movieTitle", "partition", "offset",
                                          F.posexplode("seats").alias("pos", "seat"))
    first = F.min(F.struct("partition", "offset", "pos"))
    return (c.groupBy("movieTitle", "seat")
            .agg(F.count(F.lit(1)).alias("times_sold"), first.alias("first"))
            .where(F.col("times_sold") > 1)
            .select("movieTitle", "seat", "times_sold", F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset")))


def top_titles_by_tickets(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The titles with most tickets sold; ties by title in code point order."""
    totals = keyed_int_sum(spark, tables_dir)
    order = [F.col("ticketsSoldTotal").desc(), F.col("movieTitle").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "movieTitle", "ticketsSoldTotal")


def utc_hour(ts: str) -> Column:
    """The log time truncated to the hour in UTC, whatever the session zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def utc_day(ts: str) -> Column:
    """The UTC calendar date of a log time, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def hourly_from(counted: DataFrame) -> DataFrame:
    """Counted sales and tickets per title and UTC hour of log time."""
    return (counted.groupBy("movieTitle", utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("ticketCount").cast("long").alias("tickets")))


def hourly_ticket_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted sales and tickets per title per hour of log time."""
    return hourly_from(_counted(spark, tables_dir, keep=("timestamp",), fields=("movieTitle", "ticketCount")))


def tickets_by_cinema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and revenue per cinema; first-version sales fall under the empty cinema."""
    return _counted(spark, tables_dir, fields=("cinema", "ticketCount", "priceCents")).groupBy("cinema").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("ticketCount").cast("long").alias("tickets"),
        F.sum("priceCents").cast("long").alias("price_cents_total"))


def rejected_sales_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title, decodable sales dropped by the consistency rule, by reason."""
    d = resolved_sales_from(_log(spark, tables_dir, SALE_LOG), registry(spark, tables_dir))
    d = d.withColumn("why", records.rejection_reason()).where(F.col("why").isNotNull())
    return d.groupBy("movieTitle").agg(
        F.count(F.when(F.col("why") == "nonpositive_count", 1)).alias("nonpositive_count"),
        F.count(F.when(F.col("why") == "count_mismatch", 1)).alias("count_mismatch"),
        F.sum(F.size("seats")).cast("long").alias("seats_in_dropped"))


@F.pandas_udf(T.StringType())
def normal_title(titles: pd.Series) -> pd.Series:
    """NFC, trimmed, inner white space collapsed to one space, then lower-cased."""
    return titles.map(lambda t: None if t is None else " ".join(unicodedata.normalize("NFC", t).split()).lower())


def title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles split over several keys by case, blanks or Unicode form.

    The normal form is computed once per distinct title (the grouped totals), not
    per sale.
    """
    totals = keyed_int_sum(spark, tables_dir).withColumn("normal_title", normal_title("movieTitle"))
    shared = (totals.groupBy("normal_title").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
              .select("normal_title"))
    return totals.join(shared, "normal_title", "left_semi").select("normal_title", "movieTitle", "ticketsSoldTotal")


def title_heavy_hitters_approx(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Titles holding more than ``share`` of counted sales, with their sale counts.

    Counts come from one grouped pass with map-side combine, so they are exact
    (well inside any approximation bound) and the threshold is a scalar subquery
    over the same counts.
    """
    counts = _counted(spark, tables_dir, fields=("movieTitle",)).groupBy("movieTitle").agg(F.count(F.lit(1)).alias("approx_sales"))
    total = counts.agg(F.sum("approx_sales")).scalar()
    return counts.where(F.col("approx_sales") > total * F.lit(share))


def distinct_seats_per_title_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct seat labels per title (HyperLogLog++, ``rsd`` error)."""
    c = _counted(spark, tables_dir).select("movieTitle", F.explode("seats").alias("seat"))
    return c.groupBy("movieTitle").agg(F.approx_count_distinct("seat", rsd).cast("double")
                                       .alias("approx_distinct_seats"))


# ---------------------------------------------------------------------------
# Published summaries


def decode_summaries(log: DataFrame, reg: avro.Registry) -> DataFrame:
    """Distinct summary records with the decoded struct ``summary``."""
    d = logs.distinct_records(log.select("topic", "partition", "offset", "key", "value"))
    return records.sealed(d.withColumn("summary", avro.decode_framed("value", reg, SUMMARY_SUBJECT)), "summary")


def summary_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published summary of either registered version in the current shape."""
    d = decode_summaries(_log(spark, tables_dir, SUMMARY_LOG), registry(spark, tables_dir))
    return d.where(F.col("summary.reason").isNull()).select(
        "partition", "offset", utf8_text("key").alias("key"), F.col("summary.schema_id").alias("schema_id"),
        "summary.movieTitle", "summary.ticketsSoldTotal", "summary.seatsSold")


def summary_snapshot_from(log: DataFrame, reg: avro.Registry) -> DataFrame:
    """Latest live summary per key; a tombstone or undecodable latest value hides it."""
    latest = logs.latest_per_key(log)
    dec = records.sealed(latest.withColumn("summary", avro.decode_framed("value", reg, SUMMARY_SUBJECT)), "summary")
    return dec.where(F.col("summary.reason").isNull()).select(
        "summary.movieTitle", "summary.ticketsSoldTotal", "summary.seatsSold")


def summary_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted summary topic as a table of the latest live summary per title."""
    return summary_snapshot_from(_log(spark, tables_dir, SUMMARY_LOG), registry(spark, tables_dir))


def summary_regressions(spark: SparkSession, tables_dir: str, chunk_size: int = ordered.DEFAULT_CHUNK) -> DataFrame:
    """Published summaries whose total fell below the key's previous live version.

    A tombstone resets the key; undecodable records are skipped.
    """
    d = decode_summaries(_log(spark, tables_dir, SUMMARY_LOG), registry(spark, tables_dir))
    events = d.where(F.col("key").isNotNull()
                     & (F.col("value").isNull() | F.col("summary.reason").isNull())).select(
        "key", "partition", "offset", F.col("summary.ticketsSoldTotal").alias("total"),
        F.col("value").isNull().alias("tombstone"))
    prev = ordered.previous_row(events, group=["key"], order_major=["partition"], offset="offset",
                                cols=["total", "tombstone"], name="prev", chunk_size=chunk_size)
    reg = prev.where(~F.col("tombstone") & F.col("prev").isNotNull() & ~F.col("prev.tombstone")
                     & (F.col("total") < F.col("prev.total")))
    return reg.select(utf8_text("key").alias("key"), "partition", "offset",
                      F.col("prev.total").alias("previous_total"), "total")


def ticket_summary_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published summaries extended with the new sales, upserted by title."""
    reg = registry(spark, tables_dir)
    snap = summary_snapshot_from(_log(spark, tables_dir, SUMMARY_LOG), reg)
    new = summarize(counted_sales_from(_log(spark, tables_dir, SALE_LOG), reg))
    return merge_summaries(snap, new)


def merge_summaries(snapshot: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` summaries into ``snapshot`` by exact title: totals add and
    the new seats follow the published ones; untouched titles stay as they are."""
    s, n = snapshot.alias("s"), new.alias("n")
    empty = F.array().cast("array<string>")
    return s.join(n, F.col("s.movieTitle") == F.col("n.movieTitle"), "full_outer").select(
        F.coalesce(F.col("n.movieTitle"), F.col("s.movieTitle")).alias("movieTitle"),
        (F.coalesce(F.col("s.ticketsSoldTotal"), F.lit(0)) + F.coalesce(F.col("n.ticketsSoldTotal"), F.lit(0)))
        .cast("long").alias("ticketsSoldTotal"),
        F.concat(F.coalesce(F.col("s.seatsSold"), empty), F.coalesce(F.col("n.seatsSold"), empty))
        .alias("seatsSold"))


def schema_version_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic, UTC day and writer schema id, marking registered ids."""
    reg = registry(spark, tables_dir)
    both = _log(spark, tables_dir, SALE_LOG).unionByName(_log(spark, tables_dir, SUMMARY_LOG))
    d = logs.distinct_records(both.select("topic", "partition", "offset", "timestamp", "value"))
    d = d.withColumn("schema_id", avro.schema_id_of("value")).where(F.col("schema_id").isNotNull())
    return (d.groupBy("topic", utc_day("timestamp").alias("day"), "schema_id")
            .agg(F.count(F.lit(1)).alias("records"))
            .withColumn("registered", F.col("schema_id").isin(sorted(reg.entries))))


# Reference SQL (DuckDB dialect) for schema_version_usage, over the tables
# registered as views under their names; tests compare the job with it.
SCHEMA_USAGE_SQL = """
WITH r AS (
  SELECT topic, partition, "offset", timestamp, value FROM sale_log
  UNION
  SELECT topic, partition, "offset", timestamp, value FROM summary_changelog),
f AS (SELECT topic, CAST(timezone('UTC', timestamp) AS DATE) AS day,
             CAST(('0x' || substring(hex(value), 3, 8)) AS BIGINT) AS schema_id
      FROM r WHERE octet_length(value) >= 5 AND substring(hex(value), 1, 2) = '00')
SELECT topic, day, schema_id, count(*) AS records,
       schema_id IN (SELECT schema_id FROM schema_registry) AS registered
FROM f GROUP BY topic, day, schema_id
"""
