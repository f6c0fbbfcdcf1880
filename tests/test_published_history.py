"""History and readability of the published topics, and payload fields named by the caller. All records are made up for the test."""

import json
import random
from decimal import Decimal

from logfold.plans import accounts, published
from logfold.sources import logs
from tests.helpers import T0, txn, write_log, write_registry


def total(count):
    return json.dumps({"clientName": "N", "totalAmount": count, "transactionCount": count, "latestTransactionDateTime": "2026-02-01T00:00:00"})


def test_history_equals_a_plain_pass(spark):
    r = random.Random(2)
    rows = [(r.choice(["a", "a", "b", "c"]), r.choice([total(i), total(i), None, "{"]), i) for i in range(120)]
    log = spark.createDataFrame([(k.encode(), v and v.encode(), "t", 0 if k == "a" else 1, i, T0.replace(minute=max(0, i % 60 - r.randrange(9)), hour=i // 60))
                                 for k, v, i in rows], logs.LOG_SCHEMA)
    times = {(x.partition, x.offset): x.timestamp for x in log.collect()}
    want = []
    for key in "abc":
        mine = [(i, v, times[(0 if key == "a" else 1, i)]) for k, v, i in rows if k == key]
        since = [max(t for *_, t in mine[:n + 1]) for n in range(len(mine))]
        want += [(key, i, since[n], since[n + 1] if n + 1 < len(mine) else None) for n, (i, v, _) in enumerate(mine) if v and v != "{"]
    for chunk in (8, 1 << 17):
        got = published.totals_history_from(log.union(log.limit(30)), chunk).collect()
        assert sorted((x.key, x.offset, x.valid_from) for x in got) == sorted(w[:3] for w in want)
        assert {(x.key, x.offset): x.valid_to for x in got} == {w[:2]: w[3] for w in want}


def test_unreadable_records(spark, tables_dir):
    write_registry(spark, tables_dir)
    write_log(spark, tables_dir, "account_changelog", [
        ("a", "{", 0, 1), ("a", total(1), 0, 2), ("b", "[1]", 0, 3), ("b", "[1]", 0, 3), ("c", '{"totalAmount": 1}', 0, 4),
        ("c", None, 0, 5), (None, "", 0, 6), ("d", "{}", 0, 7)], topic="totals")
    write_log(spark, tables_dir, "summary_changelog", [
        ("a", b"\x00\x00", 0, 9), ("b", b"\x00\x00\x00\x03\xd1x", 0, 10), ("b", b"\x00\x00\x00\x00\x65\x00", 0, 11), ("e", b"\x00\x00\x00\x00\x68\x09", 0, 12)],
        topic="summaries")
    got = published.unreadable_published_records(spark, tables_dir).collect()
    assert sorted((x.topic, x.offset, x.reason, x.is_latest) for x in got) == [
        ("summaries", 9, "bad_magic", True), ("summaries", 10, "unknown_schema", False), ("summaries", 11, "wrong_schema", True),
        ("summaries", 12, "bad_body", True), ("totals", 1, "malformed", False), ("totals", 3, "not_object", True),
        ("totals", 4, "bad_field", False), ("totals", 6, "malformed", False), ("totals", 7, "bad_field", True)]


def test_channels(spark, tables_dir):
    def with_channel(amount, channel):
        return json.dumps({**json.loads(txn("N", amount, "2026-02-01T00:00:00")), "channel": channel})
    rows = [("a", with_channel(5, "web")), ("a", with_channel(-2, "web")), ("b", with_channel(7, "web")), ("b", with_channel(0, "Web")),
            ("b", with_channel(4, 5)), ("c", with_channel(1, None)), ("c", txn("N", 2, "2026-02-01T00:00:00")),
            ("c", with_channel(9, "web") + ',"\\u0000eof"]')]
    write_log(spark, tables_dir, "txn_log", [(k, v, 0, i) for i, (k, v) in enumerate(rows)] + [("a", rows[0][1], 0, 0)])
    got = {x.channel: tuple(x)[1:] for x in accounts.channel_report(spark, tables_dir).collect()}
    assert got == {"web": (3, 2, Decimal(12), Decimal(-2)), "Web": (1, 1, 0, 0), None: (3, 2, Decimal(7), 0)}
    assert [x.reason for x in accounts.account_totals_quarantine(spark, tables_dir).collect()] == ["malformed"]
