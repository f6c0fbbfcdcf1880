"""Physical plans keep the shape the jobs are designed for."""

import os
import re

from logfold.plans import accounts, log_health, tickets


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_account_totals_plan(spark, data_root):
    df = accounts.account_totals(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert "EvalPython" not in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "timestamp" not in scan.split("]")[0]


def test_typed_ticket_fold_runs_no_python(spark):
    counted = spark.createDataFrame(
        [(0, 1, "A", 2, ["1", "2"]), (1, 0, "A", 1, ["3"])],
        "partition int, offset bigint, movieTitle string, ticketCount int, seats array<string>")
    plan = _plan(tickets.summarize(counted))
    assert "EvalPython" not in plan
    rows = tickets.summarize(counted).collect()
    assert [(r.movieTitle, r.ticketsSoldTotal, list(r.seatsSold)) for r in rows] == [("A", 3, ["1", "2", "3"])]


def test_chunked_scan_reads_and_decodes_once(spark, data_root):
    df = accounts.running_account_totals(spark, os.path.join(data_root, "sf0.01"))
    rows = df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet") == 1
    assert final.count("Generate inline") == 1
    assert rows and min(r.transactionCount for r in rows) == 1


def test_jobs_shuffle_only_what_they_use(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    shuffled = [x for x in _plan(tickets.keyed_int_sum(spark, tables)).splitlines() if "Exchange hashpartitioning" in x]
    assert shuffled and not any("seats" in x or "priceCents" in x for x in shuffled)
    for job in (log_health.compact_changelog, log_health.latest_per_key, accounts.keyed_latest_time, accounts.keyed_last_value):
        assert _plan(job(spark, tables)).count("Exchange hashpartitioning") == 1
