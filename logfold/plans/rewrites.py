"""Jobs that write a log anew: without deleted accounts, or in the newest sale schema.

Records keep their positions and log times, so readers can go on from their saved
offsets. Rows exported twice are written once. Running a job on its own output
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions import avro
from logfold.operators import records
from logfold.plans import accounts, published, tickets
from logfold.sources import logs
from logfold.sources.tables import read_table, table_path

MARKS = 1 << 20


def purged_log_from(log: DataFrame, changelog: DataFrame) -> DataFrame:
    """The log without records of keys whose latest changelog record is a tombstone.

    Keys compare as bytes. Records without a key stay, as do keys that the
    changelog lacks or that came back after a tombstone.

    Deleted keys are first reduced to at most ``MARKS`` hash marks, which go to all
    tasks. Only records with a marked key are shuffled to be compared with the
    deleted keys themselves, so a busy account that lives on is seldom moved.
    """
    deleted = (logs.compact(changelog.select("key", "value", "partition", "offset"))
               .where(F.col("value").isNull()).select("key"))
    mark = F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(MARKS)))
    marks = F.broadcast(deleted.select(mark.alias("_mark")).distinct())
    log = log.select(*logs.LOG_COLUMNS, mark.alias("_mark"))
    kept = log.join(marks, "_mark", "left_anti").unionByName(
        log.join(marks, "_mark", "left_semi").join(deleted, "key", "left_anti"))
    return logs.distinct_records(kept.select(*logs.LOG_COLUMNS))


def purge_deleted_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction log without the accounts whose published totals were deleted."""
    return purged_log_from(logs.read_log(spark, table_path(tables_dir, accounts.TXN_LOG)),
                           logs.read_log(spark, table_path(tables_dir, published.ACCOUNT_CHANGELOG)))


def purge_deleted_accounts_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the purged transaction log to a new folder."""
    logs.write_log(purge_deleted_accounts(spark, tables_dir), output_path)


def migrated_sales_from(log: DataFrame, reg: avro.Registry) -> DataFrame:
    """The sale log with every readable sale written in the newest sale schema.

    Only values whose header names an older sale schema are decoded and encoded
    again, with defaults for the fields they lack. All other values keep their
    bytes: null and unreadable ones, and those that are up to date.
    """
    newest = reg.latest_id(tickets.SALE_SUBJECT)
    older = [i for i in reg.ids(tickets.SALE_SUBJECT) if i != newest]
    log = logs.distinct_records(log.select(*logs.LOG_COLUMNS))
    if not older:
        return log
    is_older = F.substring("value", 1, avro.HEADER_SIZE).isin([avro.frame(i, b"") for i in older])
    decoded = records.sealed(logs.spread(log).withColumn("sale", avro.decode_framed(
        F.when(is_older, F.col("value")), reg, tickets.SALE_SUBJECT, writer_ids=older)), "sale")
    anew = avro.encode_framed(F.when(F.col("sale.reason").isNull(), F.col("sale")), newest, reg.schema(newest))
    return decoded.withColumn("value", F.coalesce(anew, "value")).select(*logs.LOG_COLUMNS)


def sale_schema_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale log in the newest sale schema, so that older ones can be retired."""
    reg = avro.load_registry(read_table(spark, tables_dir, tickets.REGISTRY))
    return migrated_sales_from(logs.read_log(spark, table_path(tables_dir, tickets.SALE_LOG)), reg)


def sale_schema_migration_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the migrated sale log to a new folder."""
    logs.write_log(sale_schema_migration(spark, tables_dir), output_path)
