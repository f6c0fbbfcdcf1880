"""Account jobs over the transaction log.

A transaction is a record of the transaction log whose key is the account id and
whose value is a JSON object ``{clientName, amount, transactionDateTime}``.

Record rules shared by every job here:

* a record is one distinct ``(topic, partition, offset)``; copies exported twice
  count once, producer retries (same key and value at another offset) count again;
* arrival order is ``(partition, offset)``;
* keys and values are UTF-8 text, invalid bytes read as U+FFFD; keys are exact
  (case and blanks make different accounts);
* records with a null key or null value are skipped, and so is the JSON text
  ``null``; other invalid payloads are quarantined with a reason and count nowhere.

Plans are written so that every shuffle is either on a near-unique record id or
after map-side partial aggregation; per-key ordered scans go through
:mod:`logfold.operators.ordered`, which splits a hot account into chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions import json_payloads as J
from logfold.functions.text import utf8_text
from logfold.operators import ordered, records
from logfold.sources import logs
from logfold.sources.tables import table_path

TXN_LOG = "txn_log"
TOTAL_COLUMNS = ["key", "clientName", "totalAmount", "transactionCount", "latestTransactionDateTime"]
SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def _txn_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.read_log(spark, table_path(tables_dir, TXN_LOG))


def _ntz_micros(col: str) -> Column:
    """Microseconds since 1970-01-01T00:00 of a local date-time, zone-free."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")


# ---------------------------------------------------------------------------
# Decoding


def decode_transactions(log: DataFrame, more: dict[str, str] | None = None) -> DataFrame:
    """Records with a non-null key and value, decoded, one row per input row.

    Columns: topic, partition, offset, key (text), value (text), raw_key and
    raw_value (the original bytes), reason, is_json_null, clientName, amount,
    transactionDateTime, and the optional fields that ``more`` names with their kind.

    Decoding runs map-side, next to the scan. Callers filter and project to the
    columns they need and then de-duplicate (:func:`distinct_records`), so the
    de-duplicating shuffle carries only typed, needed columns, and a plan that
    uses the result twice reuses that shuffle instead of decoding again.
    """
    d = logs.spread(logs.drop_null_records(log).select("topic", "partition", "offset", "key", "value"))
    d = d.select(
        "topic", "partition", "offset",
        utf8_text("key").alias("key"), utf8_text("value").alias("value"),
        F.col("key").alias("raw_key"), F.col("value").alias("raw_value"))
    return J.decode_transaction(d, "value", more=more)


TRANSACTION_FIELDS = ("clientName", "amount", "transactionDateTime")


def _valid_rows(log: DataFrame) -> DataFrame:
    """Valid transactions, with rows repeated in full. Enough for maxima and last values."""
    return decode_transactions(log).where(F.col("reason").isNull())


def valid_transactions(log: DataFrame, fields: tuple[str, ...] = TRANSACTION_FIELDS) -> DataFrame:
    """Distinct valid transactions: topic, partition, offset, key and the given fields.

    All columns are shuffled, so name only the fields that are used.
    """
    return logs.distinct_records(_valid_rows(log).select("topic", "partition", "offset", "key", *fields))


def valid_transactions_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the distinct valid transactions as a typed table.

    Reports that run repeatedly can read this table (the ``*_from`` functions take
    it) instead of decoding the log again.
    """
    valid_transactions(_txn_log(spark, tables_dir)).write.mode("errorifexists").parquet(output_path)


def invalid_transactions_from(log: DataFrame, include_json_null: bool = True) -> DataFrame:
    """Quarantine: distinct non-null records whose payload is not a valid transaction.

    Columns: partition, offset, key, value (text), reason. The JSON text ``null``
    is listed as ``not_object`` unless ``include_json_null`` is false.
    """
    d = decode_transactions(log).where(F.col("reason").isNotNull())
    if not include_json_null:
        d = d.where(~F.col("is_json_null"))
    d = logs.distinct_records(d.select("topic", "partition", "offset", "key", "value", "reason"))
    return d.select("partition", "offset", "key", "value", "reason")


# ---------------------------------------------------------------------------
# Totals


def totals_by_key(valid: DataFrame) -> DataFrame:
    """Fold valid transactions per key: last name by arrival (null kept), exact
    sum, count and the latest transaction time (a maximum, not the last)."""
    return valid.groupBy("key").agg(
        F.max_by("clientName", logs.arrival()).alias("clientName"),
        F.sum("amount").cast(J.AMOUNT_TYPE).alias("totalAmount"),
        F.count(F.lit(1)).alias("transactionCount"),
        F.max("transactionDateTime").alias("latestTransactionDateTime"),
    )


def account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account key: count, exact total, latest time and last-seen client name."""
    return totals_by_key(valid_transactions(_txn_log(spark, tables_dir)))


def account_totals_job(spark: SparkSession, tables_dir: str, output_path: str, quarantine_path: str | None = None,
                       on_invalid: str = "quarantine") -> None:
    """Batch job: write the totals table and the quarantined records.

    ``on_invalid="fail"`` instead stops the job at the first invalid payload (the
    JSON text ``null`` is still skipped), and nothing is written.
    """
    log = _txn_log(spark, tables_dir)
    if on_invalid == "fail":
        checked = records.fail_on_invalid(
            decode_transactions(log).where(~F.col("is_json_null")), "reason", ["partition", "offset"])
        valid = logs.distinct_records(checked.where(F.col("reason").isNull()).select(
            "topic", "partition", "offset", "key", "clientName", "amount", "transactionDateTime"))
        totals_by_key(valid).write.mode("errorifexists").parquet(output_path)
        return
    if on_invalid != "quarantine" or quarantine_path is None:
        raise ValueError("on_invalid must be 'fail', or 'quarantine' with a quarantine_path")
    totals_by_key(valid_transactions(log)).write.mode("errorifexists").parquet(output_path)
    invalid_transactions_from(log, include_json_null=False).write.mode("errorifexists").parquet(quarantine_path)


def keyed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid transactions per key; retries count again."""
    valid = valid_transactions(_txn_log(spark, tables_dir), fields=())
    return valid.groupBy("key").agg(F.count(F.lit(1)).alias("transactionCount"))


def keyed_decimal_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact decimal total of valid amounts per key."""
    valid = valid_transactions(_txn_log(spark, tables_dir), fields=("amount",))
    return valid.groupBy("key").agg(F.sum("amount").cast(J.AMOUNT_TYPE).alias("totalAmount"))


def keyed_latest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest transaction time per key; a late arrival never lowers it."""
    valid = _valid_rows(_txn_log(spark, tables_dir))
    return valid.groupBy("key").agg(F.max("transactionDateTime").alias("latestTransactionDateTime"))


def keyed_last_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client name of each key's last valid record by arrival, null kept."""
    valid = _valid_rows(_txn_log(spark, tables_dir))
    return valid.groupBy("key").agg(F.max_by("clientName", logs.arrival()).alias("clientName"))


def account_totals_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole account job over raw text: one JSON account total per key."""
    totals = account_totals(spark, tables_dir)
    return totals.select(
        "key",
        J.account_total_json(F.col("clientName"), F.col("totalAmount"), F.col("transactionCount"),
                             F.col("latestTransactionDateTime")).alias("value"))


def account_totals_json_job(spark: SparkSession, tables_dir: str, output_path: str, quarantine_path: str) -> None:
    """Write the keyed JSON totals (key and value as UTF-8 bytes, like a topic) and
    the quarantine, where the JSON text ``null`` counts as invalid."""
    out = account_totals_json(spark, tables_dir)
    out.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")) \
        .write.mode("errorifexists").parquet(output_path)
    invalid_transactions_from(_txn_log(spark, tables_dir)).write.mode("errorifexists").parquet(quarantine_path)


def invalid_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record set aside as invalid, with its reason, for inspection and replay."""
    return invalid_transactions_from(_txn_log(spark, tables_dir))


def account_totals_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that the totals reject, with their reason; the JSON text ``null`` is skipped by both."""
    return invalid_transactions_from(_txn_log(spark, tables_dir), include_json_null=False)


def channel_report_from(log: DataFrame) -> DataFrame:
    """Per payload field ``channel``: valid transactions, distinct accounts, and the sums of money in and out.

    A first pass sums per channel and account, so that the distinct accounts of a busy
    channel are counted by many tasks.
    """
    rows = decode_transactions(log, more={"channel": "string"}).where(F.col("reason").isNull())
    valid = logs.distinct_records(rows.select("topic", "partition", "offset", "key", "amount", "channel"))
    side = lambda condition: F.sum(F.when(condition, F.col("amount")).otherwise(F.lit(0).cast(J.AMOUNT_TYPE)))
    accounts = valid.groupBy("channel", "key").agg(F.count(F.lit(1)).alias("n"), side(F.col("amount") > 0).alias("credits"),
                                                   side(F.col("amount") < 0).alias("debits"))
    return accounts.groupBy("channel").agg(
        F.sum("n").alias("transactions"), F.count(F.lit(1)).alias("accounts"),
        *(F.sum(x).cast(J.AMOUNT_TYPE).alias(x) for x in ("credits", "debits")))


def channel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account use per channel; transactions without a channel are the row with a null channel."""
    return channel_report_from(_txn_log(spark, tables_dir))


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transaction payloads bound to the fixed schema."""
    valid = valid_transactions(_txn_log(spark, tables_dir))
    return valid.select("partition", "offset", "key", "clientName", "amount", "transactionDateTime")


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions written back as JSON objects (nulls kept, ISO times)."""
    valid = valid_transactions(_txn_log(spark, tables_dir))
    return valid.select("partition", "offset",
                        J.transaction_json(F.col("clientName"), F.col("amount"),
                                           F.col("transactionDateTime")).alias("json"))


# ---------------------------------------------------------------------------
# Ordered per-key analyses


def _ordered_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_transactions(_txn_log(spark, tables_dir)).select(
        "key", "partition", "offset", "clientName", "amount", "transactionDateTime")


def running_totals_from(valid: DataFrame, chunk_size: int = ordered.DEFAULT_CHUNK) -> DataFrame:
    """The account total after every valid record in arrival order."""
    run = ordered.running_totals(
        valid, group=["key"], order_major=["partition"], offset="offset",
        sums={"totalAmount": "amount"}, maxes={"latestTransactionDateTime": "transactionDateTime"},
        count="transactionCount", chunk_size=chunk_size)
    return run.select("key", "partition", "offset", "clientName",
                      F.col("totalAmount").cast(J.AMOUNT_TYPE).alias("totalAmount"),
                      "transactionCount", "latestTransactionDateTime")


def running_account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-record changelog: the account total after each valid transaction."""
    return running_totals_from(_ordered_valid(spark, tables_dir))


def lowest_running_balance_from(valid: DataFrame, chunk_size: int = ordered.DEFAULT_CHUNK) -> DataFrame:
    """Lowest balance reached per key, where it was first reached, final balance."""
    run = ordered.running_totals(valid, group=["key"], order_major=["partition"], offset="offset",
                                 sums={"balance": "amount"}, chunk_size=chunk_size)
    lowest = F.min_by(F.struct("partition", "offset"), F.struct("balance", "partition", "offset"))
    last = F.max_by(F.col("balance"), logs.arrival())
    return (run.groupBy("key")
            .agg(F.min("balance").alias("lowest_balance"), lowest.alias("at"), last.alias("final_balance"))
            .select("key", F.col("lowest_balance").cast(J.AMOUNT_TYPE).alias("lowest_balance"),
                    F.col("at.partition").alias("lowest_at_partition"),
                    F.col("at.offset").alias("lowest_at_offset"),
                    F.col("final_balance").cast(J.AMOUNT_TYPE).alias("final_balance")))


def lowest_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the lowest running balance from zero in arrival order."""
    return lowest_running_balance_from(_ordered_valid(spark, tables_dir))


def name_changes_from(valid: DataFrame, chunk_size: int = ordered.DEFAULT_CHUNK) -> DataFrame:
    """Rows whose client name differs (null-aware) from the key's previous record."""
    prev = ordered.previous_row(valid, group=["key"], order_major=["partition"], offset="offset",
                                cols=["clientName"], name="prev", chunk_size=chunk_size)
    return (prev.where(F.col("prev").isNotNull()
                       & ~F.col("prev.clientName").eqNullSafe(F.col("clientName")))
            .select("key", "partition", "offset",
                    F.col("prev.clientName").alias("previous_name"), F.col("clientName").alias("new_name")))


def name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of an account's client name between consecutive transactions."""
    return name_changes_from(_ordered_valid(spark, tables_dir))


def late_transactions_from(valid: DataFrame, chunk_size: int = ordered.DEFAULT_CHUNK) -> DataFrame:
    """Records dated before the latest time of earlier records of their key."""
    run = ordered.running_totals(valid, group=["key"], order_major=["partition"], offset="offset",
                                 maxes={"running_max": "transactionDateTime"}, inclusive=False,
                                 chunk_size=chunk_size)
    late = run.where(F.col("transactionDateTime") < F.col("running_max"))
    lateness = (_ntz_micros("running_max") - _ntz_micros("transactionDateTime")) / F.lit(1_000_000.0)
    return late.select("key", "partition", "offset", "transactionDateTime", "running_max",
                       lateness.cast("double").alias("lateness_seconds"))


def late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions arriving after a later-dated transaction of the same account."""
    return late_transactions_from(_ordered_valid(spark, tables_dir))


def sessions_from(valid: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Activity sessions per key by transaction time, split at gaps above ``gap_micros``.

    Records are bucketed by ``gap_micros`` of time. Two records of one bucket are
    never more than a gap apart, so a bucket lies inside one session and a session
    starts only at a bucket whose earliest time is more than a gap after the
    previous bucket's latest time. Everything after the per-bucket partial
    aggregate works on one row per (key, bucket), so a hot key costs no more than
    the number of buckets its time span covers.
    """
    us = _ntz_micros("transactionDateTime")
    buckets = (valid.withColumn("_b", F.floor(us / F.lit(gap_micros)))
               .groupBy("key", "_b")
               .agg(F.min("transactionDateTime").alias("_min"), F.max("transactionDateTime").alias("_max"),
                    F.count(F.lit(1)).alias("_n"), F.sum("amount").cast(J.AMOUNT_TYPE).alias("_s")))
    w = Window.partitionBy("key").orderBy("_b")
    prev_max = F.lag("_max").over(w)
    gap = _ntz_micros("_min") - F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', _prev_max)")
    starts = (buckets.withColumn("_prev_max", prev_max)
              .withColumn("_start", F.when(F.col("_prev_max").isNull() | (gap > F.lit(gap_micros)), 1).otherwise(0))
              .withColumn("_sid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (starts.groupBy("key", "_sid")
            .agg(F.min("_min").alias("session_start"), F.max("_max").alias("session_end"),
                 F.sum("_n").alias("transactionCount"), F.sum("_s").cast(J.AMOUNT_TYPE).alias("totalAmount"))
            .drop("_sid"))


def account_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per account separated by more than 30 idle minutes."""
    return sessions_from(_ordered_valid(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reports


def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    The limit runs as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition, so only ``n`` rows ever reach one task.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_accounts_by_count(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The busiest accounts by valid transactions; ties by key in code point order."""
    totals = account_totals(spark, tables_dir)
    top = _ranked_top(totals, [F.col("transactionCount").desc(), F.col("key").asc()], n)
    return top.select("rank", "key", "transactionCount", "totalAmount")


def daily_totals_from(valid: DataFrame) -> DataFrame:
    """Count and exact total per key and calendar day of the transaction time."""
    return (valid.groupBy("key", F.to_date("transactionDateTime").alias("day"))
            .agg(F.count(F.lit(1)).alias("transactionCount"),
                 F.sum("amount").cast(J.AMOUNT_TYPE).alias("totalAmount")))


def daily_account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and day of the transaction time: count and exact total."""
    return daily_totals_from(valid_transactions(_txn_log(spark, tables_dir), fields=("amount", "transactionDateTime")))


def accounts_with_several_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose valid transactions carry two or more distinct client names.

    Distinct (key, name) pairs are formed first, so a busy account contributes
    one row per name to the final count rather than one per record.
    """
    valid = valid_transactions(_txn_log(spark, tables_dir))
    nulls = valid.groupBy("key").agg(F.count(F.when(F.col("clientName").isNull(), 1)).alias("null_names"))
    names = (valid.where(F.col("clientName").isNotNull()).select("key", "clientName").distinct()
             .groupBy("key").agg(F.count(F.lit(1)).alias("names")).where(F.col("names") >= 2))
    return names.join(nulls, "key").select("key", "names", "null_names")


def distinct_accounts_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per UTC day of log time (HyperLogLog++, ``rsd`` error)."""
    log = _txn_log(spark, tables_dir).where(F.col("key").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    return (log.groupBy(day.alias("day"))
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("approx_accounts")))


def amount_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of valid amounts per transaction day.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is at
    most ``n / accuracy``. It works on doubles, which hold about 16 digits, so a
    second pass picks the smallest exact amount of the day that reads as that double.
    """
    valid = valid_transactions(_txn_log(spark, tables_dir), fields=("amount", "transactionDateTime")).select(
        F.to_date("transactionDateTime").alias("day"), "amount", F.col("amount").cast("double").alias("near"))
    names = ["p25", "p50", "p75", "p99"]
    found = valid.groupBy("day").agg(F.count(F.lit(1)).alias("records"),
                                     F.percentile_approx("near", [0.25, 0.5, 0.75, 0.99], accuracy).alias("q"))
    exact = (valid.join(found.select("day", F.explode(F.array_distinct("q")).alias("near")), ["day", "near"])
             .groupBy("day", "near").agg(F.min("amount").alias("amount")))
    amounts = exact.groupBy("day").agg(F.map_from_entries(F.collect_list(F.struct("near", "amount"))).alias("exact"))  # four at most
    return found.join(amounts, "day").select(
        "day", "records", *[F.col("exact")[F.col("q")[i]].cast(J.AMOUNT_TYPE).alias(n) for i, n in enumerate(names)])


def client_account_links_from(valid: DataFrame) -> DataFrame:
    """Group keys that share a client name, directly or through a chain of keys.

    ``group_id`` is the smallest key of the component in code point order.
    """
    from logfold.operators.graph import component_labels

    edges = valid.where(F.col("clientName").isNotNull()).select("key", "clientName")
    labels = component_labels(edges, item="key", attribute="clientName")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("key", F.col("label").alias("group_id"), "group_size")


def client_account_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account keys belonging to one client because they share client names."""
    return client_account_links_from(_valid_rows(_txn_log(spark, tables_dir)))


def anomaly_scores_from(valid: DataFrame, chunk_size: int = ordered.DEFAULT_CHUNK) -> DataFrame:
    """Score each valid transaction for how unusual it is for its account.

    Components, each 0 when the transaction looks ordinary:

    * ``amount_z``: robust distance of the amount from the account's median, in
      units of the interquartile range / 1.349 (the standard deviation for
      normally distributed amounts); quartiles are approximate, per key;
    * ``name_mismatch``: 1 if the client name is not the account's most frequent
      name (null counts as a name);
    * ``lateness_hours``: how far the transaction time lies behind the latest time
      already seen for the account, in hours.

    ``score`` = min(|amount_z|, 10) + 2 x name_mismatch + min(lateness_hours / 24, 3);
    ``flagged`` when the score is at least 3. The per-key statistics come from one
    grouped pass with map-side combine (bounded quantile sketches) and are joined
    back on the key; adaptive execution splits a skewed key's join partition.
    """
    amount = F.col("amount").cast("double")
    stats = (valid.groupBy("key")
             .agg(F.percentile_approx(amount, [0.25, 0.5, 0.75], 1000).alias("_q"),
                  F.mode(F.coalesce(F.col("clientName"), F.lit("\u0000"))).alias("_mode"))
             .select("key", F.col("_q")[1].alias("_med"), (F.col("_q")[2] - F.col("_q")[0]).alias("_iqr"), "_mode"))
    late = ordered.running_totals(valid, group=["key"], order_major=["partition"], offset="offset",
                                  maxes={"_seen": "transactionDateTime"}, inclusive=False, chunk_size=chunk_size)
    j = late.join(stats, "key")
    scale = F.greatest(F.col("_iqr") / F.lit(1.349), F.lit(0.01))
    z = (amount - F.col("_med")) / scale
    mismatch = (F.coalesce(F.col("clientName"), F.lit("\u0000")) != F.col("_mode")).cast("int")
    lag_us = _ntz_micros("_seen") - _ntz_micros("transactionDateTime")
    hours = F.greatest(F.coalesce(lag_us, F.lit(0)), F.lit(0)) / F.lit(3_600_000_000.0)
    out = j.select("key", "partition", "offset", "amount", "clientName", "transactionDateTime",
                   z.alias("amount_z"), mismatch.alias("name_mismatch"), hours.alias("lateness_hours"))
    score = (F.least(F.abs("amount_z"), F.lit(10.0)) + F.lit(2.0) * F.col("name_mismatch")
             + F.least(F.col("lateness_hours") / F.lit(24.0), F.lit(3.0)))
    return out.withColumn("score", score).withColumn("flagged", F.col("score") >= F.lit(3.0))


def transaction_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid transaction scored for how unusual it is for its account."""
    return anomaly_scores_from(_ordered_valid(spark, tables_dir))
