"""Keyed log tables: fixed schema, scan, de-duplication, compaction, publishing.

A log table has the columns a log reader delivers: ``key`` and ``value`` bytes,
``topic``, ``partition``, ``offset`` and the log ``timestamp``. Arrival order is
``(partition, offset)``; ``(topic, partition, offset)`` names one record. Dumps may
hold a record twice in full (a segment exported twice); those copies are one
record. A producer retry sits at another offset and is a record of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logfold.operators.ordered import dense_positions

LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]
DECODE_PARTITIONS = "logfold.decodePartitions"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a log table with the fixed log schema (never inferred)."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a folder of log files from the earliest file on.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_stream_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for reading a topic from a broker with the Kafka source.

    They mirror the file scan: from the earliest offset, committed records only.
    Requires the Spark Kafka package on the cluster.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "kafka.isolation.level": "read_committed",
        "failOnDataLoss": "true",
    }


def distinct_records(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per record; rows repeated in full count once.

    Copies of a record (same topic, partition and offset) are equal in every
    column, so in batch this is a plain ``distinct`` of the projected columns: a
    hash aggregation whose shuffle is keyed by the whole (near-unique) row, so it
    spreads evenly whatever the key skew, and whose partial step Spark skips when
    it does not reduce rows. Project and filter before calling it so the shuffle
    carries only the needed columns.

    A streaming DataFrame is de-duplicated on the record id ``id_cols`` instead,
    so that its state holds ids rather than whole rows.
    """
    if df.isStreaming:
        return df.dropDuplicates(id_cols or [c for c in RECORD_ID if c in df.columns])
    return df.distinct()


def spread(df: DataFrame) -> DataFrame:
    """Deal a batch scan out to ``logfold.decodePartitions`` tasks before CPU-heavy decoding.

    Set this for logs in few files that Parquet can't split, such as a small table
    written as one row group. Unset, the scan's own splits are decoded where they
    are read, which suits large logs. Streaming inputs are returned unchanged.
    """
    partitions = df.sparkSession.conf.get(DECODE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions and not df.isStreaming else df


def arrival() -> Column:
    """The arrival order of a record: ``(partition, offset)``."""
    return F.struct(F.col("partition"), F.col("offset"))


def drop_null_records(df: DataFrame) -> DataFrame:
    """Remove records that keyed aggregation skips: null key or null value.

    Empty keys and values are kept; they are judged later.
    """
    return df.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def compact(df: DataFrame) -> DataFrame:
    """Keep each key's last record by arrival, tombstones included.

    Rows repeated in full need no de-duplication first: they can't change which record is last.
    Null keys are dropped and keys compare as bytes. The result is a fixed point:
    compacting it again returns it unchanged.
    """
    last = F.max_by(F.struct(*[F.col(c) for c in df.columns]), arrival())
    return (df.where(F.col("key").isNotNull())
            .groupBy("key").agg(last.alias("_last"))
            .select("_last.*"))


def latest_per_key(df: DataFrame) -> DataFrame:
    """Collapse a changelog to its current state: key, value, partition, offset.

    A key whose latest record is a tombstone (null value) is deleted.
    """
    return (compact(df.select("key", "value", "partition", "offset"))
            .where(F.col("value").isNotNull()))


def assign_log_positions(df: DataFrame, partitions: int, chunk_size: int = 1 << 17) -> DataFrame:
    """Lay records out as a new log of ``partitions`` partitions keyed by ``key``.

    Every key goes to one output partition (a hash of its bytes), and inside a
    partition records get offsets 0, 1, 2, ... in their source arrival order. The
    dense numbering is a chunked prefix count, so no single task has to number a
    whole output partition. Input must have key, value, partition and offset.
    """
    out = (df.select(F.col("key"), F.col("value"),
                     F.col("partition").alias("source_partition"),
                     F.col("offset").alias("source_offset"))
           .withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")))
    out = dense_positions(out, group=["partition"], order_major=["source_partition"],
                          offset="source_offset", chunk_size=chunk_size, name="offset")
    return out.select("key", "value", "partition", "offset", "source_partition", "source_offset")


def write_log(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as a log table split into one folder per output partition."""
    df.write.mode(mode).partitionBy("partition").parquet(path)
