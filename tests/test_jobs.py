"""The writing jobs produce their outputs and the typed tables feed the reports."""

import os
import tempfile

from logfold.plans import accounts, log_health, published, tickets


def test_jobs_write_outputs(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="logfold-jobs-", dir="/tmp")
    accounts.account_totals_job(spark, d, f"{out}/totals", f"{out}/q1")
    accounts.account_totals_json_job(spark, d, f"{out}/json", f"{out}/q2")
    accounts.valid_transactions_job(spark, d, f"{out}/valid")
    tickets.counted_sales_job(spark, d, f"{out}/sales")
    metrics = tickets.ticket_summary_avro_job(spark, d, f"{out}/summaries", f"{out}/q3")
    tickets.sales_as_json_job(spark, d, f"{out}/sales_json")
    log_health.log_publish_job(spark, d, f"{out}/published")
    log_health.compact_changelog_job(spark, d, f"{out}/compacted")
    published.upsert_totals_job(spark, d, f"{out}/upserted")

    raw = spark.read.parquet(os.path.join(d, "sale_log.parquet"))
    assert metrics["records"] == raw.count()
    assert metrics["null_values"] == raw.where("value is null").count()
    totals = sorted(map(tuple, spark.read.parquet(f"{out}/totals").collect()))
    from_table = sorted(map(tuple, accounts.totals_by_key(spark.read.parquet(f"{out}/valid")).collect()))
    assert totals == from_table
    assert (tickets.hourly_from(spark.read.parquet(f"{out}/sales")).count()
            == tickets.hourly_ticket_sales(spark, d).count())
    quarantined = {r.reason for r in spark.read.parquet(f"{out}/q1").collect()}
    assert quarantined and quarantined <= {"malformed", "not_object", "bad_amount", "bad_time"}
    assert spark.read.parquet(f"{out}/json").count() == len(totals)
    assert sorted(os.listdir(f"{out}/published"))[-1].startswith("partition=")
