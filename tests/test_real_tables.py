"""Jobs on the provided tables equal plain-Python versions of the same rules."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from logfold.functions import avro
from logfold.plans import accounts, log_health, published, tickets
from tests import brute


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def txns(folder):
    return brute.transactions(folder)


def test_running_views(spark, folder, txns):
    low, changes, late, running = {}, set(), set(), {}
    for key, rows in brute.by_key(txns).items():
        bal, best, at, prev, top, n = Decimal(0), None, None, None, None, 0
        for i, r in enumerate(rows):
            bal += r["amount"]
            n += 1
            if best is None or bal < best:
                best, at = bal, (r["partition"], r["offset"])
            if i and r["clientName"] != prev:
                changes.add((key, r["partition"], r["offset"], prev, r["clientName"]))
            if top is not None and r["time"] < top:
                late.add((key, r["partition"], r["offset"], top))
            top = r["time"] if top is None else max(top, r["time"])
            running[(r["partition"], r["offset"])] = (bal, n, top, r["clientName"])
            prev = r["clientName"]
        low[key] = (best, at[0], at[1], bal)
    got = {r.key: (r.lowest_balance, r.lowest_at_partition, r.lowest_at_offset, r.final_balance)
           for r in accounts.lowest_running_balance(spark, folder).collect()}
    assert got == low
    got = {(r.key, r.partition, r.offset, r.previous_name, r.new_name)
           for r in accounts.name_changes(spark, folder).collect()}
    assert got == changes
    got = {(r.key, r.partition, r.offset, r.running_max) for r in accounts.late_transactions(spark, folder).collect()}
    assert got == late
    got = {(r.partition, r.offset): (r.totalAmount, r.transactionCount, r.latestTransactionDateTime, r.clientName)
           for r in accounts.running_account_totals(spark, folder).collect()}
    assert got == running


def test_daily_and_names(spark, folder, txns):
    daily = {}
    names = {}
    for r in txns:
        d = daily.setdefault((r["key"], r["time"].date()), [0, Decimal(0)])
        d[0] += 1
        d[1] += r["amount"]
        n = names.setdefault(r["key"], [set(), 0])
        if r["clientName"] is None:
            n[1] += 1
        else:
            n[0].add(r["clientName"])
    got = {(r.key, r.day): [r.transactionCount, r.totalAmount]
           for r in accounts.daily_account_totals(spark, folder).collect()}
    assert got == daily
    got = {r.key: (r.names, r.null_names) for r in accounts.accounts_with_several_names(spark, folder).collect()}
    assert got == {k: (len(v[0]), v[1]) for k, v in names.items() if len(v[0]) >= 2}


def test_text_decode_and_invalid(spark, folder):
    rows = brute.distinct(brute.read(folder, "txn_log"))
    got = {(r.partition, r.offset): (r.key_text, r.value_text) for r in log_health.text_decode(spark, folder).collect()}
    assert got == {(r["partition"], r["offset"]): (
        None if r["key"] is None else r["key"].decode("utf-8", "replace"),
        None if r["value"] is None else r["value"].decode("utf-8", "replace")) for r in rows}
    expect = {}
    for r in rows:
        if r["key"] is None or r["value"] is None:
            continue
        reason, _ = brute.decode_json(r["value"].decode("utf-8", "replace"), ["amount"], [], ["transactionDateTime"])
        if reason:
            expect[(r["partition"], r["offset"])] = reason
    got = {(r.partition, r.offset): r.reason for r in accounts.invalid_transactions(spark, folder).collect()}
    assert got == expect


def test_account_snapshot(spark, folder):
    latest = {}
    for r in brute.distinct(brute.read(folder, "account_changelog")):
        if r["key"] is not None:
            latest[r["key"].decode("utf-8", "replace")] = r
    expect = {}
    for key, r in latest.items():
        if r["value"] is None:
            continue
        reason, o = brute.decode_json(r["value"].decode("utf-8", "replace"), ["totalAmount"], ["transactionCount"],
                                      ["latestTransactionDateTime"])
        if reason is None:
            expect[key] = (o.get("clientName"), Decimal(o["totalAmount"]), o["transactionCount"],
                           brute.parse_time(o["latestTransactionDateTime"]))
    got = {r.key: (r.clientName, r.totalAmount, r.transactionCount, r.latestTransactionDateTime)
           for r in published.account_snapshot(spark, folder).collect()}
    assert got == expect


def _sales(folder):
    reg = {r["schema_id"]: r for r in brute.read(folder, "schema_registry")}
    reader = avro.parse_schema(reg[102]["schema_json"])
    out, bad = [], {}
    for r in brute.distinct(brute.read(folder, "sale_log")):
        v, pos = r["value"], (r["partition"], r["offset"])
        if v is None:
            bad[pos] = "null_value"
            continue
        if len(v) < 5 or v[0] != 0:
            bad[pos] = "bad_magic"
            continue
        sid = int.from_bytes(v[1:5], "big")
        if sid not in reg:
            bad[pos] = "unknown_schema"
        elif reg[sid]["subject"] != reg[102]["subject"]:
            bad[pos] = "wrong_schema"
        else:
            try:
                rec = avro.decode_body(avro.make_reader(avro.parse_schema(reg[sid]["schema_json"]), reader), v[5:])
                out.append({**rec, "partition": r["partition"], "offset": r["offset"], "timestamp": r["timestamp"]})
            except avro.AvroError:
                bad[pos] = "bad_body"
    return out, bad


def test_ticket_jobs(spark, folder):
    sales, bad = _sales(folder)
    got = {(r.partition, r.offset): r.reason for r in tickets.invalid_sale_payloads(spark, folder).collect()}
    assert got == bad
    counted = [s for s in sales if s["ticketCount"] > 0 and s["ticketCount"] == len(s["seats"])]
    summary, hourly, doubles = {}, {}, {}
    for s in counted:
        t = summary.setdefault(s["movieTitle"], [0, []])
        t[0] += s["ticketCount"]
        t[1] += s["seats"]
        h = s["timestamp"].astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        c = hourly.setdefault((s["movieTitle"], h), [0, 0])
        c[0] += 1
        c[1] += s["ticketCount"]
        for i, seat in enumerate(s["seats"]):
            d = doubles.setdefault((s["movieTitle"], seat), [0, (s["partition"], s["offset"])])
            d[0] += 1
    got = {r.movieTitle: [r.ticketsSoldTotal, list(r.seatsSold)] for r in tickets.ticket_summary(spark, folder).collect()}
    assert got == summary
    got = {(r.movieTitle, r.hour.replace(tzinfo=None) if r.hour.tzinfo is None else
            r.hour.astimezone(dt.timezone.utc).replace(tzinfo=None)): [r.sales, r.tickets]
           for r in tickets.hourly_ticket_sales(spark, folder).collect()}
    assert got == hourly
    got = {(r.movieTitle, r.seat): [r.times_sold, (r.first_partition, r.first_offset)]
           for r in tickets.double_sold_seats(spark, folder).collect()}
    assert got == {k: v for k, v in doubles.items() if v[0] > 1}


def test_client_links(spark, folder, txns):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in txns:
        if r["clientName"] is not None:
            a, b = find(("k", r["key"])), find(("n", r["clientName"]))
            if a != b:
                parent[max(a, b)] = min(a, b)
    keys = {r["key"] for r in txns if r["clientName"] is not None}
    groups = {}
    for k in keys:
        groups.setdefault(find(("k", k)), []).append(k)
    expect = {}
    for members in groups.values():
        for k in members:
            expect[k] = (min(members), len(members))
    got = {r.key: (r.group_id, r.group_size) for r in accounts.client_account_links(spark, folder).collect()}
    assert got == expect


def test_title_variants_and_approximations(spark, folder):
    import unicodedata
    sales, _ = _sales(folder)
    counted = [s for s in sales if s["ticketCount"] > 0 and s["ticketCount"] == len(s["seats"])]
    totals, n_sales, seats = {}, {}, {}
    for s in counted:
        totals[s["movieTitle"]] = totals.get(s["movieTitle"], 0) + s["ticketCount"]
        n_sales[s["movieTitle"]] = n_sales.get(s["movieTitle"], 0) + 1
        seats.setdefault(s["movieTitle"], set()).update(s["seats"])
    norm = {t: " ".join(unicodedata.normalize("NFC", t).split()).lower() for t in totals}
    shared = {}
    for t, n in norm.items():
        shared.setdefault(n, []).append(t)
    expect = {t: (norm[t], totals[t]) for ts in shared.values() if len(ts) > 1 for t in ts}
    got = {r.movieTitle: (r.normal_title, r.ticketsSoldTotal) for r in tickets.title_variants(spark, folder).collect()}
    assert got == expect
    total = len(counted)
    hh = {r.movieTitle: r.approx_sales for r in tickets.title_heavy_hitters_approx(spark, folder).collect()}
    for t, c in n_sales.items():
        if c > 0.01 * total:
            assert t in hh
        if c <= 0.009 * total:
            assert t not in hh
    for t, c in hh.items():
        assert abs(c - n_sales[t]) <= 0.001 * total
    for r in tickets.distinct_seats_per_title_approx(spark, folder).collect():
        exact = len(seats[r.movieTitle])
        assert abs(r.approx_distinct_seats - exact) <= 0.05 * exact


def test_account_approximations(spark, folder, txns):
    per_day = {}
    for r in brute.distinct(brute.read(folder, "txn_log")):
        if r["key"] is not None:
            per_day.setdefault(r["timestamp"].astimezone(dt.timezone.utc).date(), set()).add(r["key"])
    got = {r.day: r.approx_accounts for r in accounts.distinct_accounts_approx(spark, folder).collect()}
    assert set(got) == set(per_day)
    for day, keys in per_day.items():
        assert abs(got[day] - len(keys)) <= 0.05 * len(keys)
    amounts = {}
    for r in txns:
        amounts.setdefault(r["time"].date(), []).append(r["amount"])
    for r in accounts.amount_quantiles_approx(spark, folder).collect():
        vals = sorted(amounts[r.day])
        n = len(vals)
        assert r.records == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_schema_usage_and_publish(spark, folder):
    reg = {r["schema_id"] for r in brute.read(folder, "schema_registry")}
    expect = {}
    for table in ("sale_log", "summary_changelog"):
        for r in brute.distinct(brute.read(folder, table)):
            v = r["value"]
            if v is not None and len(v) >= 5 and v[0] == 0:
                k = (r["topic"], r["timestamp"].astimezone(dt.timezone.utc).date(), int.from_bytes(v[1:5], "big"))
                expect[k] = expect.get(k, 0) + 1
    got = {(r.topic, r.day, r.schema_id): (r.records, r.registered)
           for r in tickets.schema_version_usage(spark, folder).collect()}
    assert got == {k: (n, k[2] in reg) for k, n in expect.items()}
    rows = log_health.log_publish(spark, folder).collect()
    part_of, offsets = {}, {}
    for r in rows:
        assert part_of.setdefault(bytes(r.key), r.partition) == r.partition
        offsets.setdefault(r.partition, []).append(r.offset)
    for offs in offsets.values():
        assert sorted(offs) == list(range(len(offs)))
