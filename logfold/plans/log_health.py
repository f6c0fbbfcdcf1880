"""Jobs over a log dump itself: scans, text, completeness, skew, retries,
compaction and re-publishing.

They read the log tables with the fixed log schema and treat rows repeated in
full (same topic, partition and offset) as one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.text import utf8_text
from logfold.operators import ordered
from logfold.plans.accounts import TXN_LOG, decode_transactions
from logfold.sources import logs
from logfold.sources.tables import table_path

ACCOUNT_CHANGELOG = "account_changelog"
PUBLISH_PARTITIONS = 9


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return logs.read_log(spark, table_path(tables_dir, name))


def log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction log with its fixed schema, one row per distinct record."""
    return logs.distinct_records(_read(spark, tables_dir, TXN_LOG))


def text_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and values of the transaction log as UTF-8 text, never failing."""
    d = logs.distinct_records(_read(spark, tables_dir, TXN_LOG).select("topic", "partition", "offset", "key", "value"))
    return d.select("partition", "offset", utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text"))


def drop_null_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct transaction records whose key and value are both present."""
    return logs.distinct_records(logs.drop_null_records(_read(spark, tables_dir, TXN_LOG)))


def offset_gaps_from(log: DataFrame, chunk_size: int = ordered.DEFAULT_CHUNK) -> DataFrame:
    """Runs of offsets missing inside each partition's offset range."""
    offsets = log.select("partition", "offset").distinct()
    prev = ordered.previous_row(offsets, group=["partition"], order_major=[], offset="offset", cols=[],
                                name="prev", chunk_size=chunk_size)
    gaps = prev.where(F.col("prev").isNotNull() & (F.col("offset") - F.col("prev.offset") > 1))
    return gaps.select("partition", (F.col("prev.offset") + 1).alias("gap_start"),
                       (F.col("offset") - 1).alias("gap_end"),
                       (F.col("offset") - F.col("prev.offset") - 1).alias("missing"))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness check of the transaction log: missing offset runs per partition."""
    return offset_gaps_from(_read(spark, tables_dir, TXN_LOG))


def key_skew_from(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding more than ``share`` of the keyed records, with their main partition.

    Counting goes (key, partition) -> key with map-side combine at both steps; the
    total is a scalar subquery over the per-key counts.
    """
    recs = logs.distinct_records(log.where(F.col("key").isNotNull()).select("topic", "partition", "offset", "key"))
    per_part = recs.groupBy("key", "partition").agg(F.count(F.lit(1)).alias("n"))
    main = F.max_by("partition", F.struct(F.col("n"), -F.col("partition")))
    per_key = per_part.groupBy("key").agg(F.sum("n").alias("records"), main.alias("partition"))
    total = per_key.agg(F.sum("records")).scalar()
    return (per_key.where(F.col("records") > total * F.lit(share))
            .select("key", "records", (F.col("records") / total).cast("double").alias("share"), "partition"))


def key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot keys of the transaction log that would overload one task."""
    return key_skew_from(_read(spark, tables_dir, TXN_LOG))


def retries_from(log: DataFrame, chunk_size: int = ordered.DEFAULT_CHUNK) -> DataFrame:
    """Records whose key and value repeat those of the next lower offset present."""
    recs = logs.distinct_records(log.select("topic", "partition", "offset", "key", "value"))
    prev = ordered.previous_row(recs, group=["partition"], order_major=[], offset="offset",
                                cols=["key", "value"], name="prev", chunk_size=chunk_size)
    same = (F.col("prev").isNotNull() & F.col("key").isNotNull() & F.col("value").isNotNull()
            & (F.col("prev.key") == F.col("key")) & (F.col("prev.value") == F.col("value")))
    return prev.where(same).select("partition", "offset", F.col("prev.offset").alias("previous_offset"), "key")


def producer_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records resent by producer retries in the transaction log."""
    return retries_from(_read(spark, tables_dir, TXN_LOG))


def log_publish(spark: SparkSession, tables_dir: str, partitions: int = PUBLISH_PARTITIONS) -> DataFrame:
    """Valid transactions laid out as a new log keyed by account.

    Each key lands in one of ``partitions`` partitions and keeps its arrival order;
    offsets in a partition run 0, 1, 2, ... without gaps.
    """
    d = (decode_transactions(_read(spark, tables_dir, TXN_LOG)).where(F.col("reason").isNull())
         .select("topic", "partition", "offset", F.col("raw_key").alias("key"), F.col("raw_value").alias("value")))
    return logs.assign_log_positions(logs.distinct_records(d), partitions)


def log_publish_job(spark: SparkSession, tables_dir: str, output_path: str,
                    partitions: int = PUBLISH_PARTITIONS) -> None:
    """Write the re-published log as a table split by output partition."""
    logs.write_log(log_publish(spark, tables_dir, partitions), output_path)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account-totals changelog collapsed to its current value per key."""
    return logs.latest_per_key(_read(spark, tables_dir, ACCOUNT_CHANGELOG))


def compact_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account-totals changelog compacted: each key's last record, tombstones kept."""
    return logs.compact(_read(spark, tables_dir, ACCOUNT_CHANGELOG))


def compact_changelog_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the compacted changelog as a log table."""
    compact_changelog(spark, tables_dir).write.mode("errorifexists").parquet(output_path)


# Reference SQL (DuckDB dialect) for the reports above, over the log tables
# registered as views under their table names. Tests compare the jobs with them.

LOG_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", timestamp FROM txn_log
"""

NULL_FREE_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", timestamp
FROM txn_log WHERE key IS NOT NULL AND value IS NOT NULL
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT partition, "offset" FROM txn_log),
p AS (SELECT partition, "offset", lag("offset") OVER (PARTITION BY partition ORDER BY "offset") AS prev FROM o)
SELECT partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""

HOT_KEYS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key FROM txn_log WHERE key IS NOT NULL),
kp AS (SELECT key, partition, count(*) AS n FROM r GROUP BY key, partition),
k AS (SELECT key, partition, sum(n) OVER (PARTITION BY key) AS records,
             row_number() OVER (PARTITION BY key ORDER BY n DESC, partition) AS rn FROM kp),
t AS (SELECT sum(n) AS total FROM kp)
SELECT key, CAST(records AS BIGINT) AS records, CAST(records AS DOUBLE) / total AS share, partition
FROM k, t WHERE rn = 1 AND records > 0.01 * total
"""

PRODUCER_RETRIES_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", key, value FROM txn_log),
p AS (SELECT partition, "offset", key, value,
             lag("offset") OVER w AS previous_offset, lag(key) OVER w AS prev_key, lag(value) OVER w AS prev_value
      FROM r WINDOW w AS (PARTITION BY partition ORDER BY "offset"))
SELECT partition, "offset", previous_offset, key FROM p
WHERE key IS NOT NULL AND value IS NOT NULL AND prev_key = key AND prev_value = value
"""

LATEST_VALUE_PER_KEY_SQL = """
WITH r AS (SELECT DISTINCT key, value, partition, "offset" FROM account_changelog WHERE key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY partition DESC, "offset" DESC) AS rn FROM r)
SELECT key, value, partition, "offset" FROM l WHERE rn = 1 AND value IS NOT NULL
"""

COMPACTED_CHANGELOG_SQL = """
WITH r AS (SELECT DISTINCT key, value, topic, partition, "offset", timestamp FROM account_changelog
           WHERE key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY partition DESC, "offset" DESC) AS rn FROM r)
SELECT key, value, topic, partition, "offset", timestamp FROM l WHERE rn = 1
"""
