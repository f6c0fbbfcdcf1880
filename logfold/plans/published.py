"""Jobs over the published account totals (the compacted totals topic).

Each value of the totals changelog is a JSON object ``{clientName, totalAmount,
transactionCount, latestTransactionDateTime}``: the state of a key after some
update. A null value is a tombstone that deletes the key until it comes back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions import avro
from logfold.functions import json_payloads as J
from logfold.functions.text import utf8_text
from logfold.operators import ordered
from logfold.operators.ordered import add_exact
from logfold.plans import tickets
from logfold.plans.accounts import account_totals
from logfold.sources import logs
from logfold.sources.tables import table_path

ACCOUNT_CHANGELOG = "account_changelog"
TOTAL_FIELDS = ["clientName", "totalAmount", "transactionCount", "latestTransactionDateTime"]


def _changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.read_log(spark, table_path(tables_dir, ACCOUNT_CHANGELOG))


def decode_totals(log: DataFrame, *keep: str) -> DataFrame:
    """Distinct records with a non-null key, decoded: partition, offset, the log columns
    in ``keep``, key (text), value (text), reason, and the total fields (null unless valid)."""
    d = logs.distinct_records(log.where(F.col("key").isNotNull()).select("topic", "partition", "offset", *keep, "key", "value"))
    d = d.select("partition", "offset", *keep, utf8_text("key").alias("key"), utf8_text("value").alias("value"))
    return J.decode_account_total(d, "value")


def account_changelog_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid published account-total version as typed columns."""
    d = decode_totals(_changelog(spark, tables_dir))
    return d.where(F.col("value").isNotNull() & F.col("reason").isNull()).select(
        "partition", "offset", "key", *TOTAL_FIELDS)


def totals_history_from(log: DataFrame, chunk_size: int = ordered.DEFAULT_CHUNK) -> DataFrame:
    """Each valid published version with the log time from which it was current and up to which.

    Log times can step back, so a record takes effect at the largest time of its key
    so far. It ends when the key's next record takes effect, be that a version, a
    tombstone or an unreadable value. A key's last version has a null ``valid_to``.
    """
    records = decode_totals(log, "timestamp").withColumn(
        "live", F.col("value").isNotNull() & F.col("reason").isNull()).drop("value", "reason")
    since = ordered.running_totals(records, group=["key"], order_major=["partition"], offset="offset",
                                   maxes={"valid_from": "timestamp"}, chunk_size=chunk_size)
    # the next record is the previous one of the reversed order
    back = since.withColumns({"_partition": -F.col("partition"), "_offset": -F.col("offset")})
    spans = ordered.previous_row(back, group=["key"], order_major=["_partition"], offset="_offset",
                                 cols=["valid_from"], name="next", chunk_size=chunk_size)
    return spans.where("live").select("key", "partition", "offset", "valid_from", F.col("next.valid_from").alias("valid_to"), *TOTAL_FIELDS)


def account_totals_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published totals as a history table, for look-ups as of any time."""
    return totals_history_from(_changelog(spark, tables_dir))


def account_totals_history_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the history table."""
    account_totals_history(spark, tables_dir).write.mode("errorifexists").parquet(output_path)


def unreadable_records_from(totals: DataFrame, summaries: DataFrame, reg: avro.Registry) -> DataFrame:
    """Records of both published topics whose value is there but can't be read, with the reason.

    ``is_latest`` tells whether the record hides its key's state: no record of the
    key, tombstones included, came after it.
    """
    record = ["topic", "partition", "offset", "key", "value"]
    texts = logs.distinct_records(totals.where(F.col("value").isNotNull()).select(*record)).withColumn("text", utf8_text("value"))
    reason = F.when(F.col("reason").startswith("bad_"), "bad_field").otherwise(F.col("reason"))
    bad = J.decode_account_total(texts, "text").where(F.col("reason").isNotNull()).select(*record, reason.alias("reason"))
    bad = bad.unionByName(tickets.decode_summaries(summaries.where(F.col("value").isNotNull()), reg)
                          .where(F.col("summary.reason").isNotNull()).select(*record, F.col("summary.reason").alias("reason")))
    last = (totals.select("topic", "key", "partition", "offset").unionByName(summaries.select("topic", "key", "partition", "offset"))
            .where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.max(logs.arrival()).alias("last")))
    return bad.join(last, ["topic", "key"], "left").select(
        *record, "reason", F.coalesce(F.col("last") == logs.arrival(), F.lit(False)).alias("is_latest"))


def unreadable_published_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What consumers of the totals and summary topics can't read."""
    summaries = logs.read_log(spark, table_path(tables_dir, tickets.SUMMARY_LOG))
    return unreadable_records_from(_changelog(spark, tables_dir), summaries, tickets.registry(spark, tables_dir))


def unreadable_published_records_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the quarantine table of both published topics."""
    unreadable_published_records(spark, tables_dir).write.mode("errorifexists").parquet(output_path)


def _latest_decoded(log: DataFrame) -> DataFrame:
    """Each text key's latest record by arrival, decoded (only that one is parsed)."""
    d = log.where(F.col("key").isNotNull()).select("partition", "offset", utf8_text("key").alias("key"), "value")
    latest = (d.groupBy("key").agg(F.max_by(F.struct("partition", "offset", "value"), logs.arrival()).alias("_l"))
              .select("key", "_l.partition", "_l.offset", utf8_text("_l.value").alias("value")))
    return J.decode_account_total(latest, "value")


def snapshot_from(log: DataFrame) -> DataFrame:
    """Latest live totals per key; a tombstone or invalid latest value hides the key."""
    latest = _latest_decoded(log)
    return latest.where(F.col("value").isNotNull() & F.col("reason").isNull()).select("key", *TOTAL_FIELDS)


def account_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted totals topic as a table of decoded live totals per key."""
    return snapshot_from(_changelog(spark, tables_dir))


def invalid_snapshot_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the snapshot: keys whose latest value does not decode."""
    latest = _latest_decoded(_changelog(spark, tables_dir))
    return latest.where(F.col("value").isNotNull() & F.col("reason").isNotNull()).select(
        "partition", "offset", "key", "value", "reason")


def reconcile(recomputed: DataFrame, published: DataFrame) -> DataFrame:
    """Keys on one side only, or whose count, amount or latest time differ."""
    r, p = recomputed.alias("r"), published.alias("p")
    j = r.join(p, F.col("r.key") == F.col("p.key"), "full_outer")
    status = (F.when(F.col("p.key").isNull(), F.lit("missing_published"))
              .when(F.col("r.key").isNull(), F.lit("missing_recomputed"))
              .when((F.col("r.transactionCount") != F.col("p.transactionCount"))
                    | (F.col("r.totalAmount") != F.col("p.totalAmount"))
                    | ~F.col("r.latestTransactionDateTime").eqNullSafe(F.col("p.latestTransactionDateTime")),
                    F.lit("different")))
    return j.select(F.coalesce(F.col("r.key"), F.col("p.key")).alias("key"), status.alias("status"),
                    F.col("r.transactionCount").alias("recomputed_count"),
                    F.col("p.transactionCount").alias("published_count"),
                    F.col("r.totalAmount").alias("recomputed_amount"),
                    F.col("p.totalAmount").alias("published_amount")).where(F.col("status").isNotNull())


def totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose recomputed totals disagree with the published ones."""
    return reconcile(account_totals(spark, tables_dir), account_snapshot(spark, tables_dir))


def merge_totals(snapshot: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` totals into ``snapshot`` by exact key.

    Counts and amounts add, the latest time is the larger one, the name is the new
    side's whenever the key has new records (even a null name). Keys only in the
    snapshot come out unchanged.
    """
    s, n = snapshot.alias("s"), new.alias("n")
    j = s.join(n, F.col("s.key") == F.col("n.key"), "full_outer")
    zero = F.lit(0).cast(J.AMOUNT_TYPE)
    has_new = F.col("n.key").isNotNull()
    return j.select(
        F.coalesce(F.col("n.key"), F.col("s.key")).alias("key"),
        F.when(has_new, F.col("n.clientName")).otherwise(F.col("s.clientName")).alias("clientName"),
        add_exact(F.coalesce(F.col("s.totalAmount"), zero), F.coalesce(F.col("n.totalAmount"), zero),
                  J.AMOUNT_TYPE).alias("totalAmount"),
        (F.coalesce(F.col("s.transactionCount"), F.lit(0)) + F.coalesce(F.col("n.transactionCount"), F.lit(0)))
        .cast("long").alias("transactionCount"),
        F.greatest(F.col("s.latestTransactionDateTime"), F.col("n.latestTransactionDateTime"))
        .alias("latestTransactionDateTime"))


def account_totals_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New transactions merged into the latest published totals, by key."""
    return merge_totals(account_snapshot(spark, tables_dir), account_totals(spark, tables_dir))


def upsert_totals_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the merged totals table (keys without new records unchanged)."""
    account_totals_incremental(spark, tables_dir).write.mode("errorifexists").parquet(output_path)
