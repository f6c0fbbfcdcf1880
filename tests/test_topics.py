"""Jobs from topic to topic, with a stop between a batch's write and its commit. All records are made up for the test."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from logfold.plans import accounts, tickets
from logfold.session import new_work_dir
from logfold.sources import logs
from logfold.sources.tables import read_table, table_path
from logfold.streaming import topics
from tests.helpers import sale, txn, write_log, write_registry


def stream_of(spark, tables_dir, name, batches=4):
    """The table as a stream that delivers its offsets in a few batches."""
    log, src = logs.read_log(spark, table_path(tables_dir, name)), new_work_dir(spark, "source")
    for i in range(batches):
        log.where((F.col("offset") >= i * 10) & (F.col("offset") < (i + 1) * 10)).coalesce(1).write.mode("append").parquet(src)
    return lambda: logs.read_log_stream(spark, src, 1)


def stop_once(batch):
    left = [batch]

    def hook(batch_id):
        if left == [batch_id]:
            left.clear()
            raise RuntimeError("stopped before the commit")
    return hook


def published(spark, out):
    """The output log by key, after checking its offsets."""
    rows = topics.read_topic(spark, out).collect()
    places = {}
    for r in rows:
        places.setdefault(r.partition, []).append(r.offset)
    assert all(sorted(x) == list(range(len(x))) for x in places.values())
    by_key = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        assert r.value is not None
        by_key.setdefault(r.key.decode(), []).append((r.partition, bytes(r.value)))
    assert all(len({p for p, _ in x}) == 1 for x in by_key.values())
    return {k: [v for _, v in x] for k, x in by_key.items()}


def test_account_totals_go_out_as_records(spark, tables_dir):
    r = random.Random(1)
    rows = [(f"a{r.randrange(12)}", txn("N", str(r.randrange(-900, 900)), f"2026-02-0{r.randint(1, 9)}T10:00:00"), r.randrange(3), i)
            for i in range(40)]
    write_log(spark, tables_dir, "txn_log", [*rows, rows[5], ("a1", "{", 0, 3), ("a1", "null", 1, 3), (None, "{", 2, 3)])
    stream, out = stream_of(spark, tables_dir, "txn_log"), new_work_dir(spark, "topic")
    hook = stop_once(1)
    with pytest.raises(Exception, match="stopped before the commit"):
        topics.account_totals_topic(stream(), f"{out}-ck", out, f"{out}-bad", hook)
    topics.account_totals_topic(stream(), f"{out}-ck", out, f"{out}-bad", hook)
    got = published(spark, out)
    want = {x.key: x for x in accounts.account_totals(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for key, values in got.items():
        values = [json.loads(v, parse_float=Decimal) for v in values]
        counts = [v["transactionCount"] for v in values]
        assert counts == sorted(set(counts)) and counts[-1] == want[key].transactionCount
        assert Decimal(values[-1]["totalAmount"]) == want[key].totalAmount
    assert [(x.key, x.reason) for x in spark.read.parquet(f"{out}-bad").collect()] == [("a1", "malformed")]


def test_ticket_summaries_go_out_as_records(spark, tables_dir):
    write_registry(spark, tables_dir)
    rows = [(None, sale(f"T{i % 7}", 2, [f"{i}a", f"{i}b"], 101 + i % 2), 0, i) for i in range(40)]
    write_log(spark, tables_dir, "sale_log", [*rows, rows[9], (None, b"text", 1, 3), (None, None, 1, 4)])
    stream, out = stream_of(spark, tables_dir, "sale_log"), new_work_dir(spark, "topic")
    registry, hook = read_table(spark, tables_dir, "schema_registry"), stop_once(2)
    with pytest.raises(Exception, match="stopped before the commit"):
        topics.ticket_summary_topic(stream(), registry, f"{out}-ck", out, f"{out}-bad", hook)
    topics.ticket_summary_topic(stream(), registry, f"{out}-ck", out, f"{out}-bad", hook)
    published(spark, out)
    log = topics.read_topic(spark, out)
    seats = {}
    for x in tickets.decode_summaries(log, tickets.registry(spark, tables_dir)).orderBy("partition", "offset").collect():
        before = seats.get(x.summary.movieTitle, [])
        assert x.summary.seatsSold[:len(before)] == before and len(x.summary.seatsSold) > len(before)
        seats[x.summary.movieTitle] = x.summary.seatsSold
    assert seats == {x.movieTitle: x.seatsSold for x in tickets.ticket_summary(spark, tables_dir).collect()}
    assert spark.read.parquet(f"{out}-bad").count() == 2


def test_metrics_add_up_however_the_stream_is_cut(spark, tables_dir):
    rows = [(None if i % 3 else f"k{i}", None if i % 5 == 0 else "x" * i, i % 2, i) for i in range(40)]
    write_log(spark, tables_dir, "sale_log", [*rows, *rows[:15], rows[39]])
    for batches in (1, 4):
        source, out = new_work_dir(spark, "source"), new_work_dir(spark, "metrics")
        log = logs.read_log(spark, table_path(tables_dir, "sale_log"))
        for i in range(batches):  # copies of a record are in different batches
            log.where(F.monotonically_increasing_id() % batches == i).coalesce(1).write.mode("append").parquet(source)
        got = topics.input_metrics_per_batch(logs.read_log_stream(spark, source, 1), f"{out}-ck", out).collect()
        assert len({x.batch_id for x in got}) == len(got) == batches
        assert [sum(x[i] for x in got) for i in range(1, 5)] == [40, 26, 8, sum(i for i in range(40) if i % 5)]
