"""Streaming versions of the account and ticket jobs.

The source is a folder of log files read as a stream from the earliest file
(a Kafka topic works the same way through ``read_log_stream``'s counterpart
options, see :func:`logfold.sources.logs.kafka_stream_options`). Aggregates are
Spark's stateful streaming aggregations over all history: no watermark, no
window and no expiry, so a record counts however old its times are. Order-
sensitive results (last name, seat lists) are folded by ``(partition, offset)``
inside the state, so they do not depend on how records are split into
micro-batches.

State lives under each query's own checkpoint folder, which also records read
positions; restarting with the same checkpoint resumes after the last committed
batch. Output goes through :class:`ChangelogSink`, which makes a re-run batch
replace its own output.

De-duplication of rows exported twice keeps one bit of state per offset, see
:func:`logfold.streaming.copies.first_copies`, and in the per-record and windowed
jobs one entry per record id; a source that never repeats records (a broker read
with ``read_committed``) can pass ``dedupe=False``.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Context, Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logfold.functions import avro
from logfold.functions import json_payloads as J
from logfold.functions.text import utf8_text
from logfold.operators import records
from logfold.plans import accounts, tickets
from logfold.sources import logs
from logfold.streaming.changelog import ChangelogSink, collapse, read_changelog
from logfold.streaming.copies import first_copies

ACCOUNT_KEY = ["key"]
DAILY_KEY = ["key", "day"]
TITLE_KEY = ["movieTitle"]
HOURLY_KEY = ["movieTitle", "hour"]

STATE_PARTITIONS = "logfold.statePartitions"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query with ``logfold.statePartitions`` partitions of state, or as many as shuffles have if that is unset.

    Each partition is committed in every micro-batch, however little it holds. A
    query keeps the number that it was first started with.
    """
    shuffles = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, spark.conf.get(STATE_PARTITIONS, None) or shuffles)
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, shuffles)


def _valid_transactions(stream: DataFrame, dedupe: bool) -> DataFrame:
    d = logs.drop_null_records(stream).select("topic", "partition", "offset", "timestamp", "key", "value")
    if dedupe:
        d = first_copies(d)
    d = d.select("topic", "partition", "offset", "timestamp",
                 utf8_text("key").alias("key"), utf8_text("value").alias("value"))
    return (J.decode_transaction(d, "value").where(F.col("reason").isNull())
            .select("topic", "partition", "offset", "timestamp", "key", "clientName", "amount", "transactionDateTime"))


def _counted_sales(stream: DataFrame, reg: avro.Registry, dedupe: bool) -> DataFrame:
    d = stream.select("topic", "partition", "offset", "timestamp", "key", "value")
    if dedupe:
        d = first_copies(d)
    d = records.sealed(d.withColumn("sale", avro.decode_framed("value", reg, tickets.SALE_SUBJECT)), "sale")
    return (d.where(F.col("sale.reason").isNull())
            .select("partition", "offset", "timestamp", "sale.movieTitle", "sale.ticketCount", "sale.seats")
            .where(F.col("ticketCount") > 0).where(F.col("ticketCount") == F.size("seats")))


def invalid_transactions_stream(stream: DataFrame) -> DataFrame:
    """Quarantined transaction records with their reason (append mode).

    The JSON text ``null`` is skipped by the totals, not quarantined.
    """
    d = logs.drop_null_records(stream).select(
        "partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value"))
    d = J.decode_transaction(d, "value")
    return d.where(F.col("reason").isNotNull() & ~F.col("is_json_null")).select(
        "partition", "offset", "key", "value", "reason")


def invalid_sales_stream(stream: DataFrame, reg: avro.Registry) -> DataFrame:
    """Sale records that do not decode, with schema id and reason (append mode)."""
    d = stream.select("partition", "offset", "key", "value")
    d = records.sealed(d.withColumn("sale", avro.decode_framed("value", reg, tickets.SALE_SUBJECT)), "sale")
    return d.where(F.col("sale.reason").isNotNull()).select(
        "partition", "offset", "key", "value", F.col("sale.schema_id").alias("schema_id"),
        F.col("sale.reason").alias("reason"))


def start_quarantine_query(invalid: DataFrame, checkpoint: str, path: str, available_now: bool = True) -> StreamingQuery:
    """Append quarantined rows to Parquet files under ``path`` (the file sink is exactly-once)."""
    writer = (invalid.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
              .option("path", path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def tapped(stream: DataFrame, name: str = "input") -> DataFrame:
    """Report input metrics of every micro-batch, before any filter, under ``name``
    in the query progress (``observedMetrics``); rows pass on unchanged."""
    return stream.observe(name, *tickets.input_metrics())


def account_totals_stream(stream: DataFrame, dedupe: bool = True) -> DataFrame:
    """Continuously updated account totals (update mode)."""
    return accounts.totals_by_key(_valid_transactions(stream, dedupe))


def daily_totals_stream(stream: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per-account daily totals; late transactions still update their own day."""
    return accounts.daily_totals_from(_valid_transactions(stream, dedupe))


def ticket_summary_stream(stream: DataFrame, reg: avro.Registry, dedupe: bool = True) -> DataFrame:
    """Continuously updated ticket summaries (update mode)."""
    return tickets.summarize(_counted_sales(stream, reg, dedupe), chunk_size=None)


def hourly_sales_stream(stream: DataFrame, reg: avro.Registry, dedupe: bool = True) -> DataFrame:
    """Counted sales and tickets per title and UTC hour of log time (update mode)."""
    return tickets.hourly_from(_counted_sales(stream, reg, dedupe))


def windowed_account_totals_stream(stream: DataFrame, window: str = "1 hour", delay: str = "2 hours") -> DataFrame:
    """Hourly account totals by transaction time, each window emitted once.

    The watermark trails the largest transaction time seen by ``delay``; a
    window is emitted (append mode) when the watermark passes its end. A record
    older than the watermark is dropped as too late; Spark judges lateness
    against the watermark of the previous micro-batch, so a record counts if it
    arrives before that batch has closed its window. Because the watermark
    bounds it, de-duplication state is evicted with the windows.
    """
    d = _valid_transactions(stream, dedupe=False)
    event = F.timestamp_micros(F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', transactionDateTime)"))
    d = (d.withColumn("event_time", event).withWatermark("event_time", delay)
         .dropDuplicates(["topic", "partition", "offset", "event_time"]))
    return (d.groupBy("key", F.window("event_time", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("transactionCount"),
                 F.sum("amount").cast("decimal(38,18)").alias("totalAmount"))
            .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "transactionCount", "totalAmount"))


def start_changelog_query(result: DataFrame, checkpoint: str, output: str, output_mode: str = "update",
                          available_now: bool = True, on_written: Callable[[int], None] | None = None,
                          name: str | None = None) -> StreamingQuery:
    """Start ``result`` writing a versioned changelog under ``output``.

    With ``available_now`` the query consumes what the source holds, in as many
    micro-batches as the source's per-trigger limit gives, then stops.
    """
    writer = (result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(ChangelogSink(output, on_written)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start(writer, result.sparkSession)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _written(spark: SparkSession, output: str, schema) -> DataFrame | None:
    """The changelog written under ``output``, or None when no batch wrote one."""
    try:
        return read_changelog(spark, output)
    except AnalysisException as e:
        if schema is not None and "PATH_NOT_FOUND" in (e.getCondition() or ""):
            return None
        raise


def latest_state(spark: SparkSession, output: str, key_cols: list[str], schema=None) -> DataFrame:
    """The changelog under ``output`` collapsed to the latest version per key.

    When no batch has written anything yet, an empty table of ``schema``.
    """
    written = _written(spark, output, schema)
    if written is None:
        return spark.createDataFrame([], schema)
    return collapse(written, key_cols)


def run_account_totals(spark: SparkSession, source: str, checkpoint: str, output: str,
                       max_files_per_trigger: int | None = None,
                       on_written: Callable[[int], None] | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Stream the transaction log folder ``source`` to a changelog of account totals
    and return the collapsed state. With ``quarantine``, invalid records are
    appended there by a second query with its own checkpoint."""
    if quarantine:
        q = start_quarantine_query(invalid_transactions_stream(logs.read_log_stream(spark, source)),
                                   checkpoint.rstrip("/") + "-quarantine", quarantine)
        run_to_end(q)
    result = account_totals_stream(logs.read_log_stream(spark, source, max_files_per_trigger))
    run_to_end(start_changelog_query(result, checkpoint, output, on_written=on_written))
    return latest_state(spark, output, ACCOUNT_KEY, result.schema)


def run_daily_account_totals(spark: SparkSession, source: str, checkpoint: str, output: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    result = daily_totals_stream(logs.read_log_stream(spark, source, max_files_per_trigger))
    run_to_end(start_changelog_query(result, checkpoint, output))
    return latest_state(spark, output, DAILY_KEY, result.schema)


def run_ticket_summary(spark: SparkSession, source: str, registry_table: DataFrame, checkpoint: str, output: str,
                       max_files_per_trigger: int | None = None,
                       on_written: Callable[[int], None] | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Stream the sale log folder ``source`` to a changelog of title summaries and
    return the collapsed state. Input metrics of every micro-batch are reported
    under ``ticket_input`` in the query progress; with ``quarantine``, null and
    undecodable values are appended there by a second query."""
    reg = avro.load_registry(registry_table)
    if quarantine:
        q = start_quarantine_query(invalid_sales_stream(logs.read_log_stream(spark, source), reg),
                                   checkpoint.rstrip("/") + "-quarantine", quarantine)
        run_to_end(q)
    stream = tapped(logs.read_log_stream(spark, source, max_files_per_trigger), "ticket_input")
    result = ticket_summary_stream(stream, reg)
    run_to_end(start_changelog_query(result, checkpoint, output, on_written=on_written))
    return latest_state(spark, output, TITLE_KEY, result.schema)


def run_hourly_ticket_sales(spark: SparkSession, source: str, registry_table: DataFrame, checkpoint: str,
                            output: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reg = avro.load_registry(registry_table)
    result = hourly_sales_stream(logs.read_log_stream(spark, source, max_files_per_trigger), reg)
    run_to_end(start_changelog_query(result, checkpoint, output))
    return latest_state(spark, output, HOURLY_KEY, result.schema)


def run_windowed_account_totals(spark: SparkSession, source: str, checkpoint: str, output: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit closed hourly windows; the result is every window emitted so far."""
    result = windowed_account_totals_stream(logs.read_log_stream(spark, source, max_files_per_trigger))
    run_to_end(start_changelog_query(result, checkpoint, output, output_mode="append"))
    written = _written(spark, output, result.schema)
    return spark.createDataFrame([], result.schema) if written is None else written.drop("version")


RUNNING_OUTPUT = ("key string, partition int, offset bigint, clientName string, totalAmount decimal(38,18), "
                  "transactionCount bigint, latestTransactionDateTime timestamp_ntz")
EXACT = Context(prec=76)  # Python's default rounds sums to 28 digits
RUNNING_STATE = "total string, count bigint, latest timestamp_ntz"


def _running_step(key, batches, state):
    """Fold one key's records of a micro-batch in arrival order, emitting a row each."""
    import pandas as pd

    if state.exists:
        total_text, count, latest = state.get
        total = Decimal(total_text)
    else:
        total, count, latest = Decimal(0), 0, None
    rows = pd.concat(list(batches)).sort_values(["partition", "offset"])
    out = []
    for r in rows.itertuples(index=False):
        total = EXACT.add(total, Decimal(r.amount))
        count += 1
        t = r.transactionDateTime
        latest = t if latest is None or t > latest else latest
        out.append((r.key, r.partition, r.offset, r.clientName, total, count, latest))
    state.update((str(total), count, latest))
    yield pd.DataFrame(out, columns=["key", "partition", "offset", "clientName", "totalAmount",
                                     "transactionCount", "latestTransactionDateTime"])


def running_account_totals_stream(stream: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per-record changelog of account totals over a stream (append mode).

    Each key keeps its running total, count and latest time as state; within a
    micro-batch its records are folded in arrival order, so the rows equal the
    batch per-record changelog when each key's records arrive in offset order.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    if dedupe:  # by record ids, as Spark takes only one fold in Python for each stream
        stream = logs.distinct_records(logs.drop_null_records(stream))
    valid = _valid_transactions(stream, dedupe=False).select(
        "key", "partition", "offset", "clientName", "amount", "transactionDateTime")
    return valid.groupBy("key").applyInPandasWithState(
        _running_step, RUNNING_OUTPUT, RUNNING_STATE, "append", GroupStateTimeout.NoTimeout)


def run_running_account_totals(spark: SparkSession, source: str, checkpoint: str, output: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the per-record changelog to ``output``; return every row written."""
    result = running_account_totals_stream(logs.read_log_stream(spark, source, max_files_per_trigger))
    run_to_end(start_changelog_query(result, checkpoint, output, output_mode="append"))
    written = _written(spark, output, result.schema)
    return spark.createDataFrame([], result.schema) if written is None else written.drop("version")


RUNNING_SUMMARY_OUTPUT = ("partition int, offset bigint, movieTitle string, ticketsSoldTotal bigint, "
                          "seatsSold array<string>")
RUNNING_SUMMARY_STATE = "total bigint, seats array<string>"


def _running_summary_step(key, batches, state):
    """Fold one title's counted sales of a micro-batch in arrival order, a row each."""
    import pandas as pd

    total, seats = (int(state.get[0]), list(state.get[1])) if state.exists else (0, [])
    rows = pd.concat(list(batches)).sort_values(["partition", "offset"])
    out = []
    for r in rows.itertuples(index=False):
        total += int(r.ticketCount)
        seats.extend(r.seats)
        out.append((r.partition, r.offset, r.movieTitle, total, list(seats)))
    state.update((total, seats))
    yield pd.DataFrame(out, columns=["partition", "offset", "movieTitle", "ticketsSoldTotal", "seatsSold"])


def running_ticket_summary_stream(stream: DataFrame, reg: avro.Registry, dedupe: bool = True) -> DataFrame:
    """Per-record changelog of title summaries over a stream (append mode).

    Each title keeps its running total and seat list as state; within a
    micro-batch its sales are folded in arrival order. The rows equal the batch
    per-record changelog when the log is delivered in arrival order
    (partition, offset), since a title's sales span partitions. Output grows with
    the square of a title's sales, as the per-record changelog does.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    if dedupe:  # by record ids, as Spark takes only one fold in Python for each stream
        stream = logs.distinct_records(stream)
    counted = _counted_sales(stream, reg, dedupe=False).select("partition", "offset", "movieTitle", "ticketCount", "seats")
    return counted.groupBy("movieTitle").applyInPandasWithState(
        _running_summary_step, RUNNING_SUMMARY_OUTPUT, RUNNING_SUMMARY_STATE, "append", GroupStateTimeout.NoTimeout)


def run_running_ticket_summary(spark: SparkSession, source: str, registry_table: DataFrame, checkpoint: str,
                               output: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the per-record summary changelog to ``output``; return every row written."""
    reg = avro.load_registry(registry_table)
    result = running_ticket_summary_stream(logs.read_log_stream(spark, source, max_files_per_trigger), reg)
    run_to_end(start_changelog_query(result, checkpoint, output, output_mode="append"))
    written = _written(spark, output, result.schema)
    return spark.createDataFrame([], result.schema) if written is None else written.drop("version")
