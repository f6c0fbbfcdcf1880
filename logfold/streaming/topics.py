"""Jobs from topic to topic: log records stream in, keyed records go to an output log.

The input is any streaming DataFrame with the log columns, whether files or a
broker feed it. The output log has the log columns too: a key is always in the
same partition, and offsets rise from 0 without gaps. A batch that Spark runs again
after a stop replaces its own records, at the same offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions import avro
from logfold.functions import json_payloads as J
from logfold.plans.tickets import SUMMARY_OUT_ID
from logfold.sources import logs
from logfold.streaming import jobs
from logfold.streaming.changelog import ChangelogSink
from logfold.streaming.copies import first_copies

PARTITIONS = 9
ENDS = "partition int, next_offset bigint, version bigint"


class TopicSink:
    """``foreachBatch`` function that appends rows of ``key`` and ``value`` bytes to the log under ``path``.

    Records are in ``records/version=<batch id>``, and in ``ends`` each batch notes
    where it left every partition, so the next one only reads those few rows.
    ``on_written(batch_id)`` runs when a batch is complete, before Spark commits it.
    """

    def __init__(self, path: str, topic: str, partitions: int = PARTITIONS, on_written: Callable[[int], None] | None = None):
        self.path, self.topic, self.partitions, self.on_written = path.rstrip("/"), topic, partitions, on_written

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # numbered in each task, then shifted by what earlier tasks hold: no task sees a whole partition
        rows = (batch.select("key", "value", F.pmod(F.xxhash64("key"), F.lit(self.partitions)).cast("int").alias("partition"))
                .withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)).checkpoint())
        counts = rows.groupBy("partition", "task").agg(F.count(F.lit(1)).alias("n"))
        before = F.sum("n").over(Window.partitionBy("partition").orderBy("task")) - F.col("n")
        starts = self._ends(spark, batch_id)
        first = (counts.withColumn("before", before).join(starts, "partition", "left")
                 .select("partition", "task", (F.col("before") + F.coalesce("next_offset", F.lit(0))).alias("first")))
        place = F.row_number().over(Window.partitionBy("partition", "task").orderBy("at")) - 1
        numbered = (rows.withColumn("place", place).join(first, ["partition", "task"])
                    .select("key", "value", F.lit(self.topic).alias("topic"), "partition",
                            (F.col("first") + F.col("place")).alias("offset"), F.current_timestamp().alias("timestamp")))
        numbered.write.mode("overwrite").parquet(f"{self.path}/records/version={batch_id}")
        ends = (counts.groupBy("partition").agg(F.sum("n").alias("n")).join(starts, "partition", "full")
                .select("partition", (F.coalesce("next_offset", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("next_offset")))
        ends.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/ends/version={batch_id}")
        if self.on_written is not None:
            self.on_written(batch_id)

    def _ends(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Where the batch before this one left each partition."""
        written = _read(spark, f"{self.path}/ends", ENDS).where(F.col("version") < batch_id)
        return written.groupBy("partition").agg(F.max("next_offset").alias("next_offset"))


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in (e.getCondition() or ""):
            raise
        return spark.createDataFrame([], schema)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """The output log under ``path``, with the log columns. It is empty if no batch has written yet."""
    return _read(spark, f"{path.rstrip('/')}/records", logs.LOG_SCHEMA)


def _start(result: DataFrame, sink: TopicSink | ChangelogSink, checkpoint: str, mode: str = "update") -> StreamingQuery:
    writer = (result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True).foreachBatch(sink))
    return jobs.start(writer, result.sparkSession)


def account_totals_topic(stream: DataFrame, checkpoint: str, output: str, quarantine: str,
                         on_written: Callable[[int], None] | None = None) -> None:
    """Publish the changed account totals of a stream of transactions as JSON, until the stream's end.

    ``quarantine`` gets the invalid records with their reason, by a second query with
    its own checkpoint. Run it again with the same folders to go on after a stop.
    """
    totals = jobs.account_totals_stream(stream)
    value = J.account_total_json(*(F.col(c) for c in ("clientName", "totalAmount", "transactionCount", "latestTransactionDateTime")))
    records = totals.select(F.col("key").cast("binary").alias("key"), value.cast("binary").alias("value"))
    jobs.run_to_end(jobs.start_quarantine_query(jobs.invalid_transactions_stream(stream), f"{checkpoint}-quarantine", quarantine))
    jobs.run_to_end(_start(records, TopicSink(output, "account-totals", on_written=on_written), checkpoint))


def ticket_summary_topic(stream: DataFrame, registry_table: DataFrame, checkpoint: str, output: str, quarantine: str,
                         on_written: Callable[[int], None] | None = None) -> None:
    """Publish the changed title summaries of a stream of sales in the registered binary format, until the stream's end.

    Null and undecodable values go to ``quarantine``, as in :func:`account_totals_topic`.
    """
    reg = avro.load_registry(registry_table)
    value = avro.encode_framed(F.struct("movieTitle", "ticketsSoldTotal", "seatsSold"), SUMMARY_OUT_ID, reg.schema(SUMMARY_OUT_ID))
    records = jobs.ticket_summary_stream(stream, reg).select(F.col("movieTitle").cast("binary").alias("key"), value.alias("value"))
    jobs.run_to_end(jobs.start_quarantine_query(jobs.invalid_sales_stream(stream, reg), f"{checkpoint}-quarantine", quarantine))
    jobs.run_to_end(_start(records, TopicSink(output, "ticket-summaries", on_written=on_written), checkpoint))


METRICS = "records bigint, null_keys bigint, null_values bigint, value_bytes bigint"


def input_metrics_per_batch(stream: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """What each micro-batch of a stream of log records brought in, before any decoding: batch_id and the metrics.

    A record exported twice counts in the first batch that holds it. The metrics are
    kept below ``output`` under their batch id, so a batch that is run again doesn't
    count twice. Batches without new records are left out.
    """
    sizes = stream.select("topic", "partition", "offset", F.col("key").isNull().alias("no_key"),
                          F.col("value").isNull().alias("no_value"), F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"))
    sink = ChangelogSink(output)

    def measure(batch: DataFrame, batch_id: int) -> None:
        sink(batch.agg(F.count(F.lit(1)).alias("records"), F.count_if("no_key").alias("null_keys"),
                       F.count_if("no_value").alias("null_values"),
                       F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("value_bytes")), batch_id)
    jobs.run_to_end(_start(first_copies(sizes), measure, checkpoint, "append"))
    return (_read(sizes.sparkSession, output, f"{METRICS}, version bigint").where("records > 0")
            .select(F.col("version").alias("batch_id"), "records", "null_keys", "null_values", "value_bytes"))
