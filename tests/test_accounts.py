import datetime as dt
import json
import random
from decimal import Decimal

from logfold.plans import accounts, published
from tests.helpers import txn, write_log

D = dt.datetime


def totals(spark, tables_dir):
    return {r.key: (r.clientName, r.totalAmount, r.transactionCount, r.latestTransactionDateTime)
            for r in accounts.account_totals(spark, tables_dir).collect()}


def test_no_transactions_give_no_rows(spark, tables_dir):
    write_log(spark, tables_dir, "txn_log", [])
    assert accounts.account_totals(spark, tables_dir).collect() == []


def test_totals_equal_a_plain_fold(spark, tables_dir):
    """Names change, times fall and amounts have either sign. All transactions are made up for the test."""
    r, rows, want = random.Random(6), [], {}
    for offset in range(60):
        key, name, amount = r.choice(["x", "X", "y"]), r.choice(["Uma", "Ivo", None]), Decimal(r.randrange(-10**9, 10**9)).scaleb(-r.randrange(9))
        time = D(2025, r.randint(1, 12), r.randint(1, 28), r.randrange(24))
        rows.append((key, json.dumps({"transactionDateTime": time.isoformat(), "clientName": name}).replace("{", f'{{"amount": {amount:f}, '), 4, offset))
        _, total, n, latest = want.get(key, (None, 0, 0, time))
        want[key] = (name, total + amount, n + 1, max(latest, time))
    r.shuffle(rows)
    write_log(spark, tables_dir, "txn_log", rows)
    assert totals(spark, tables_dir) == want


# Made up for the test: names, keys and deliberately broken payloads are invented.
ODD_ROWS = [
    ("k1", '{"clientName": "Zoe", "amount": 0.1, "transactionDateTime": "2024-06-02T09:00:00.123456"}', 0, 0),
    ("k1", '{"amount": 0.2, "clientName": "Zoe", "transactionDateTime": "2024-06-01T09:00:00", "memo": "x"}', 0, 1),
    (None, '{"clientName": "Zoe", "amount": 999, "transactionDateTime": "2024-06-09T09:00:00"}', 0, 2),
    ("k2", '{"clientName": "Max", "amount": 5, "transactionDateTime": "2024-06-03T09:00:00"}', 0, 3),
    ("k2", '{"clientName": "Max", "amount": 5, "transactionDateTime": "2024-06-03T09:00:00"}', 0, 4),
    ("k2", '{"clientName": null, "amount": -10, "transactionDateTime": "2024-06-03T09:00:00"}', 0, 5),
    ("k1", '{"clientName": "Ada", "amount": -0.05, "transactionDateTime": "2024-05-01T09:00:00"}', 0, 6),
    # the same record exported twice
    ("k1", '{"clientName": "Ada", "amount": -0.05, "transactionDateTime": "2024-05-01T09:00:00"}', 0, 6),
    # invalid payloads, one per reason, and records that are skipped
    ("k1", '{"clientName": "Bad", "amount": 1, "transactionDateTime": "2024-06-01T09:00:00"} {"x":1}', 1, 0),
    ("k1", "", 1, 1),
    ("k1", "[1, 2]", 1, 2),
    ("k1", "null", 1, 3),
    ("k1", '{"clientName": "Bad", "amount": "1.5", "transactionDateTime": "2024-06-01T09:00:00"}', 1, 4),
    ("k1", '{"clientName": "Bad", "transactionDateTime": "2024-06-01T09:00:00"}', 1, 5),
    ("k1", '{"clientName": "Bad", "amount": 1, "transactionDateTime": "2024/06/01 09:00:00"}', 1, 6),
    ("k1", '{"clientName": "Bad", "amount": 1}', 1, 7),
    ("k1", '{"clientName": "Bad", "amount": 1, "transactionDateTime": "2024-06-01T09:00:00"', 1, 8),
    ("k1", None, 1, 9),
    # key with an invalid UTF-8 byte and one with a trailing blank: keys of their own
    (b"k\xff1", '{"clientName": "Eve", "amount": 1, "transactionDateTime": "2024-06-01T09:00:00"}', 2, 0),
    ("k1 ", '{"clientName": "Eve", "amount": 2, "transactionDateTime": "2024-06-01T09:00:00"}', 2, 1),
]


def test_odd_rows(spark, tables_dir):
    write_log(spark, tables_dir, "txn_log", ODD_ROWS)
    got = totals(spark, tables_dir)
    assert got == {
        "k1": ("Ada", Decimal("0.25"), 3, D(2024, 6, 2, 9, 0, 0, 123456)),
        "k2": (None, Decimal(0), 3, D(2024, 6, 3, 9)),
        "k�1": ("Eve", Decimal(1), 1, D(2024, 6, 1, 9)),
        "k1 ": ("Eve", Decimal(2), 1, D(2024, 6, 1, 9)),
    }
    reasons = {(r.partition, r.offset): r.reason for r in accounts.invalid_transactions(spark, tables_dir).collect()}
    assert reasons == {(1, 0): "malformed", (1, 1): "malformed", (1, 2): "not_object", (1, 3): "not_object",
                       (1, 4): "bad_amount", (1, 5): "bad_amount", (1, 6): "bad_time", (1, 7): "bad_time",
                       (1, 8): "malformed"}


def test_json_output_parses_back(spark, tables_dir):
    write_log(spark, tables_dir, "txn_log", ODD_ROWS)
    expect = totals(spark, tables_dir)
    for r in accounts.account_totals_json(spark, tables_dir).collect():
        obj = json.loads(r.value, parse_float=Decimal)
        assert set(obj) == {"clientName", "totalAmount", "transactionCount", "latestTransactionDateTime"}
        name, amount, count, latest = expect[r.key]
        assert obj["clientName"] == name and Decimal(obj["totalAmount"]) == amount
        assert obj["transactionCount"] == count
        assert dt.datetime.fromisoformat(obj["latestTransactionDateTime"]) == latest
    for r in accounts.json_encode(spark, tables_dir).collect():
        obj = json.loads(r.json)
        assert len(obj["transactionDateTime"]) == 26 and "clientName" in obj


def test_running_totals_and_derived(spark, tables_dir):
    write_log(spark, tables_dir, "txn_log", ODD_ROWS)
    run = {(r.partition, r.offset): r for r in accounts.running_account_totals(spark, tables_dir).collect()}
    assert run[(0, 1)].totalAmount == Decimal("0.3") and run[(0, 1)].transactionCount == 2
    assert run[(0, 1)].latestTransactionDateTime == D(2024, 6, 2, 9, 0, 0, 123456)
    assert run[(0, 6)].clientName == "Ada" and run[(0, 6)].totalAmount == Decimal("0.25")
    low = {r.key: r for r in accounts.lowest_running_balance(spark, tables_dir).collect()}
    assert (low["k2"].lowest_balance, low["k2"].lowest_at_offset, low["k2"].final_balance) == (0, 5, 0)
    changes = {(r.partition, r.offset): (r.previous_name, r.new_name)
               for r in accounts.name_changes(spark, tables_dir).collect()}
    assert changes == {(0, 5): ("Max", None), (0, 6): ("Zoe", "Ada")}
    late = {(r.partition, r.offset): r.lateness_seconds for r in accounts.late_transactions(spark, tables_dir).collect()}
    assert set(late) == {(0, 1), (0, 6)}
    assert abs(late[(0, 1)] - (86400 + 0.123456)) < 1e-6


def test_snapshot_and_incremental(spark, tables_dir):
    write_log(spark, tables_dir, "txn_log", ODD_ROWS[:7])
    write_log(spark, tables_dir, "account_changelog", [
        ("k1", '{"clientName": "Old", "totalAmount": 1.5, "transactionCount": 2, '
               '"latestTransactionDateTime": "2024-07-01T00:00:00"}', 0, 0),
        ("k9", '{"clientName": "Nine", "totalAmount": 9, "transactionCount": 1, '
               '"latestTransactionDateTime": "2024-01-01T00:00:00"}', 0, 1),
        ("k9", None, 0, 2),
        ("k8", '{"clientName": null, "totalAmount": 8, "transactionCount": 4, '
               '"latestTransactionDateTime": "2024-01-01T00:00:00"}', 1, 0),
        ("k7", '{"clientName": "ok", "totalAmount": 8, "transactionCount": 4, '
               '"latestTransactionDateTime": "2024-01-01T00:00:00"}', 1, 1),
        ("k7", '{"clientName": "cut", "totalAmount": 8', 1, 2),
    ])
    snap = {r.key: r for r in published.account_snapshot(spark, tables_dir).collect()}
    assert set(snap) == {"k1", "k8"}
    merged = {r.key: r for r in published.account_totals_incremental(spark, tables_dir).collect()}
    assert merged["k1"].transactionCount == 5 and merged["k1"].totalAmount == Decimal("1.75")
    assert merged["k1"].clientName == "Ada" and merged["k1"].latestTransactionDateTime == D(2024, 7, 1)
    assert merged["k8"].transactionCount == 4 and merged["k2"].clientName is None
    rec = {r.key: r.status for r in published.totals_reconciliation(spark, tables_dir).collect()}
    assert rec == {"k1": "different", "k2": "missing_published", "k8": "missing_recomputed"}


def test_sessions_match_brute_force(spark, tables_dir):
    import random
    rnd = random.Random(7)
    rows, times = [], {}
    for o in range(300):
        key = rnd.choice(["a", "b", "c"])
        t = D(2024, 6, 1) + dt.timedelta(minutes=rnd.choice([0, 10, 30, 31, 45, 90, 400]) * rnd.randint(0, 12))
        rows.append((key, '{"clientName": "n", "amount": 1, "transactionDateTime": "%s"}' % t.isoformat(), 0, o))
        times.setdefault(key, []).append(t)
    write_log(spark, tables_dir, "txn_log", rows)
    expect = set()
    for key, ts in times.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > dt.timedelta(minutes=30):
                expect.add((key, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        expect.add((key, start, prev, n))
    got = {(r.key, r.session_start, r.session_end, r.transactionCount)
           for r in accounts.account_sessions(spark, tables_dir).collect()}
    assert got == expect


def test_anomaly_scores_flag_outliers(spark, tables_dir):
    # Made-up account history: steady amounts, then an outlier, an unusual name
    # and a transaction dated a week before the latest one.
    rows = [("acc", '{"clientName": "Ann", "amount": %d, "transactionDateTime": "2024-06-%02dT09:00:00"}'
             % (100 + i % 5, 1 + i // 2), 0, i) for i in range(40)]
    rows.append(("acc", '{"clientName": "Ann", "amount": 5000, "transactionDateTime": "2024-06-21T09:00:00"}', 0, 40))
    rows.append(("acc", '{"clientName": "Bob", "amount": 101, "transactionDateTime": "2024-06-21T10:00:00"}', 0, 41))
    rows.append(("acc", '{"clientName": "Ann", "amount": 102, "transactionDateTime": "2024-06-14T10:00:00"}', 0, 42))
    write_log(spark, tables_dir, "txn_log", rows)
    got = {r.offset: r for r in accounts.transaction_anomaly_scores(spark, tables_dir).collect()}
    assert len(got) == 43
    assert got[40].flagged and got[40].amount_z > 10
    # a different name alone scores 2: spelling variants of a name are common
    assert got[41].name_mismatch == 1 and 2 <= got[41].score < 3 and not got[41].flagged
    assert abs(got[42].lateness_hours - 7 * 24) < 1e-9 and got[42].flagged
    assert sum(r.flagged for r in got.values()) == 2


def test_strict_job_stops_on_invalid_payload(spark, tables_dir):
    import os
    import tempfile

    import pytest
    write_log(spark, tables_dir, "txn_log", ODD_ROWS[:7] + [("k1", "null", 1, 3)])
    out = tempfile.mkdtemp(prefix="strict-", dir="/tmp")
    accounts.account_totals_job(spark, tables_dir, os.path.join(out, "ok"), on_invalid="fail")
    assert spark.read.parquet(os.path.join(out, "ok")).count() == 2
    write_log(spark, tables_dir, "txn_log", ODD_ROWS)
    with pytest.raises(Exception, match="invalid record"):
        accounts.account_totals_job(spark, tables_dir, os.path.join(out, "bad"), on_invalid="fail")


def test_snapshot_quarantine_lists_only_undecodable_latest_values(spark, tables_dir):
    write_log(spark, tables_dir, "account_changelog", [
        ("k1", '{"clientName": "ok", "totalAmount": 1, "transactionCount": 1, '
               '"latestTransactionDateTime": "2024-01-01T00:00:00"}', 0, 0),
        ("k1", '{"totalAmount": 1', 0, 1),                       # cut off: the latest value of k1
        ("k2", '{"totalAmount": "1", "transactionCount": 1, "latestTransactionDateTime": "2024-01-01T00:00:00"}', 0, 2),
        ("k2", '{"totalAmount": 2, "transactionCount": 2, "latestTransactionDateTime": "2024-01-02T00:00:00"}', 0, 3),
        ("k3", '{"totalAmount": 2, "transactionCount": 2.5, "latestTransactionDateTime": "2024-01-02T00:00:00"}', 0, 4),
        ("k4", None, 0, 5),
    ])
    got = {r.key: (r.offset, r.reason) for r in published.invalid_snapshot_values(spark, tables_dir).collect()}
    assert got == {"k1": (1, "malformed"), "k3": (4, "bad_count")}
    assert {r.key for r in published.account_snapshot(spark, tables_dir).collect()} == {"k2"}


def test_kafka_options_read_committed_from_earliest():
    from logfold.sources.logs import kafka_stream_options
    opts = kafka_stream_options("broker:9092", "ledger.payments")
    assert opts["startingOffsets"] == "earliest" and opts["kafka.isolation.level"] == "read_committed"
    assert opts["subscribe"] == "ledger.payments"


def test_quantiles_are_exact_amounts(spark, tables_dir):
    """Amounts, made up for the test, with more digits than a double holds."""
    amounts = [f"{i}23457.12345678901234{i}" for i in range(1, 9)] + ["-0.000000000000000001", "0"]
    write_log(spark, tables_dir, "txn_log", [("a", txn("n", x, "2026-02-01T10:00:00"), 0, i) for i, x in enumerate(amounts)])
    row = accounts.amount_quantiles_approx(spark, tables_dir).first()
    ranked = sorted(map(Decimal, amounts))
    assert row.records == 10 and [row.p25, row.p50, row.p75, row.p99] == [ranked[i - 1] for i in (3, 5, 8, 10)]
