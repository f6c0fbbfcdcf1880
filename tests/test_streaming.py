import os
import tempfile
from decimal import Decimal

import pytest

from logfold.plans import accounts, tickets
from logfold.sources.tables import read_table
from logfold.streaming import jobs
from tests.helpers import sale, write_log, write_registry
from tests.test_accounts import ODD_ROWS


def _stage(spark, tables_dir, name, rows, slices):
    """Write ``rows`` as several files with rising modification times."""
    src = tempfile.mkdtemp(prefix="src-", dir=tables_dir)
    size = (len(rows) + slices - 1) // slices
    for i in range(slices):
        part = os.path.join(tables_dir, f"part{i}")
        write_log(spark, part, name, rows[i * size:(i + 1) * size])
        for f in os.listdir(os.path.join(part, f"{name}.parquet")):
            if f.endswith(".parquet"):
                target = os.path.join(src, f"{i:04d}-{f}")
                os.link(os.path.join(part, f"{name}.parquet", f), target)
                os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return src


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_equals_batch_across_a_restart(spark, tables_dir):
    write_log(spark, tables_dir, "txn_log", ODD_ROWS)
    src = _stage(spark, tables_dir, "txn_log", ODD_ROWS, 5)
    ck, out = os.path.join(tables_dir, "ck"), os.path.join(tables_dir, "out")
    state = {"stopped": False}

    def stop_once(batch_id):
        if batch_id == 1 and not state["stopped"]:
            state["stopped"] = True
            raise RuntimeError("stop after the sink write, before the commit")
    with pytest.raises(Exception):
        jobs.run_account_totals(spark, src, ck, out, max_files_per_trigger=1, on_written=stop_once)
    got = jobs.run_account_totals(spark, src, ck, out, max_files_per_trigger=1, on_written=stop_once)
    cols = accounts.TOTAL_COLUMNS
    assert _sorted(got, cols) == _sorted(accounts.account_totals(spark, tables_dir), cols)
    log = spark.read.parquet(out)
    assert log.count() == log.select("key", "version").distinct().count()


def test_ticket_stream_equals_batch(spark, tables_dir):
    write_registry(spark, tables_dir)
    rows = [(None, sale(f"T{i % 4}", 1 + i % 3, [f"{i}S{j}" for j in range(1 + i % 3)]), i % 2, i) for i in range(40)]
    rows.append((None, sale("T0", 2, ["only-one"]), 0, 99))
    write_log(spark, tables_dir, "sale_log", rows)
    src = _stage(spark, tables_dir, "sale_log", rows, 4)
    got = jobs.run_ticket_summary(spark, src, read_table(spark, tables_dir, "schema_registry"),
                                  os.path.join(tables_dir, "ck"), os.path.join(tables_dir, "out"),
                                  max_files_per_trigger=1)
    cols = ["movieTitle", "ticketsSoldTotal", "seatsSold"]
    assert _sorted(got, cols) == _sorted(tickets.ticket_summary(spark, tables_dir), cols)


def test_empty_stream_gives_no_rows(spark, tables_dir):
    src = _stage(spark, tables_dir, "txn_log", [], 1)
    got = jobs.run_account_totals(spark, src, os.path.join(tables_dir, "ck"), os.path.join(tables_dir, "out"))
    assert got.collect() == []


def test_streaming_per_record_changelog_equals_batch(spark, tables_dir):
    write_log(spark, tables_dir, "txn_log", ODD_ROWS)
    src = _stage(spark, tables_dir, "txn_log", ODD_ROWS, 4)
    got = jobs.run_running_account_totals(spark, src, os.path.join(tables_dir, "ck"),
                                          os.path.join(tables_dir, "out"), max_files_per_trigger=1)
    cols = ["key", "partition", "offset", "clientName", "totalAmount", "transactionCount", "latestTransactionDateTime"]
    assert _sorted(got, cols) == _sorted(accounts.running_account_totals(spark, tables_dir), cols)


def test_windowed_totals_emit_each_window_once_and_drop_late_records(spark, tables_dir):
    def t(name, amount, when):
        return '{"clientName": "%s", "amount": %s, "transactionDateTime": "2024-06-01T%s"}' % (name, amount, when)
    # Made-up rows, two per micro-batch. Spark judges lateness against the
    # watermark of the previous batch, so the late row comes two batches after
    # the watermark passes its window.
    rows = [
        ("a", t("n", 1, "10:05:00"), 0, 0), ("a", t("n", 2, "10:40:00"), 0, 1),
        ("b", t("m", 5, "11:10:00"), 0, 2), ("a", t("n", 3, "15:00:00"), 0, 3),   # watermark 13:00
        ("a", t("n", 4, "14:30:00"), 0, 4), ("a", t("n", 4, "14:30:00"), 0, 4),   # one record exported twice
        ("a", t("n", 100, "10:30:00"), 0, 5), ("b", t("m", 7, "18:00:00"), 0, 6),  # too late; watermark 16:00
    ]
    src = _stage(spark, tables_dir, "txn_log", rows, 4)
    got = jobs.run_windowed_account_totals(spark, src, os.path.join(tables_dir, "ck"),
                                           os.path.join(tables_dir, "out"), max_files_per_trigger=1)
    windows = sorted((r.key, r.window_start.hour, r.transactionCount, int(r.totalAmount)) for r in got.collect())
    assert windows == [("a", 10, 2, 3), ("a", 14, 1, 4), ("a", 15, 1, 3), ("b", 11, 1, 5)]


def test_stream_quarantine_and_input_metrics(spark, tables_dir):
    write_registry(spark, tables_dir)
    rows = [(None, sale("T", 1, ["A1"]), 0, 0), (None, None, 0, 1), (None, b"junk", 0, 2),
            (None, sale("T", 2, ["A2", "A3"]), 0, 3)]
    src = _stage(spark, tables_dir, "sale_log", rows, 2)
    quarantine = os.path.join(tables_dir, "quarantine")
    got = jobs.run_ticket_summary(spark, src, read_table(spark, tables_dir, "schema_registry"),
                                  os.path.join(tables_dir, "ck"), os.path.join(tables_dir, "out"),
                                  max_files_per_trigger=1, quarantine=quarantine)
    assert [(r.movieTitle, r.ticketsSoldTotal) for r in got.collect()] == [("T", 3)]
    bad = {(r.offset, r.reason) for r in spark.read.parquet(quarantine).collect()}
    assert bad == {(1, "null_value"), (2, "bad_magic")}


def test_input_tap_reports_metrics_per_micro_batch(spark, tables_dir):
    from logfold.sources import logs
    rows = [(None, sale("T", 1, ["A1"]), 0, 0), ("k", None, 0, 1), (None, b"junk", 0, 2), ("k", b"x", 0, 3)]
    src = _stage(spark, tables_dir, "sale_log", rows, 2)
    q = (jobs.tapped(logs.read_log_stream(spark, src, max_files_per_trigger=1), "ticket_input")
         .writeStream.format("noop").option("checkpointLocation", os.path.join(tables_dir, "ck"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    seen = [p["observedMetrics"]["ticket_input"] for p in q.recentProgress
            if p["numInputRows"] > 0 and "ticket_input" in p.get("observedMetrics", {})]
    assert [(m["records"], m["null_keys"], m["null_values"]) for m in seen] == [(2, 1, 1), (2, 1, 0)]


def test_state_has_its_own_number_of_partitions(spark, tables_dir):
    src = _stage(spark, tables_dir, "txn_log", _made_up_transactions(), 2)
    result = jobs.account_totals_stream(jobs.logs.read_log_stream(spark, src, max_files_per_trigger=1))
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("logfold.statePartitions", "3")
    try:
        q = jobs.start_changelog_query(result, os.path.join(tables_dir, "ck"), os.path.join(tables_dir, "out"))
    finally:
        spark.conf.unset("logfold.statePartitions")
    jobs.run_to_end(q)
    assert {s["numShufflePartitions"] for p in q.recentProgress for s in p["stateOperators"]} == {3}
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffles != "3"


def _made_up_transactions(n=60):
    # Made-up accounts whose records interleave with rising offsets in one partition.
    return [(f"k{i % 4}", '{"clientName": "c%d", "amount": %d.5, "transactionDateTime": "2024-06-%02dT09:00:00"}'
             % (i % 3, i, 1 + (i * 7) % 28), 0, i) for i in range(n)]


def test_account_changelog_versions_are_prefix_totals(spark, tables_dir):
    rows = _made_up_transactions()
    write_log(spark, tables_dir, "txn_log", rows)
    src = _stage(spark, tables_dir, "txn_log", rows, 6)
    out = os.path.join(tables_dir, "out")
    jobs.run_account_totals(spark, src, os.path.join(tables_dir, "ck"), out, max_files_per_trigger=1)
    prefixes = {}
    for r in accounts.running_account_totals(spark, tables_dir).collect():
        prefixes.setdefault(r.key, {})[r.transactionCount] = (
            r.clientName, r.totalAmount, r.latestTransactionDateTime)
    versions = {}
    for r in spark.read.parquet(out).collect():
        assert prefixes[r.key][r.transactionCount] == (r.clientName, r.totalAmount, r.latestTransactionDateTime)
        versions.setdefault(r.key, []).append((r.version, r.transactionCount))
    for vs in versions.values():
        counts = [c for _, c in sorted(vs)]
        assert counts == sorted(counts) and len(set(v for v, _ in vs)) == len(vs)


def test_ticket_changelog_seat_lists_grow_by_prefix(spark, tables_dir):
    write_registry(spark, tables_dir)
    rows = [(None, sale(f"T{i % 3}", 1 + i % 2, [f"S{i}-{j}" for j in range(1 + i % 2)]), 0, i) for i in range(30)]
    write_log(spark, tables_dir, "sale_log", rows)
    src = _stage(spark, tables_dir, "sale_log", rows, 5)
    out = os.path.join(tables_dir, "out")
    final = {r.movieTitle: list(r.seatsSold) for r in jobs.run_ticket_summary(
        spark, src, read_table(spark, tables_dir, "schema_registry"), os.path.join(tables_dir, "ck"), out,
        max_files_per_trigger=1).collect()}
    by_title = {}
    for r in spark.read.parquet(out).collect():
        by_title.setdefault(r.movieTitle, []).append((r.version, list(r.seatsSold)))
    assert set(by_title) == set(final)
    for title, vs in by_title.items():
        lists = [s for _, s in sorted(vs)]
        assert len(lists) > 1
        for earlier, later in zip(lists, lists[1:] + [final[title]]):
            assert later[:len(earlier)] == earlier


def test_running_totals_keep_all_digits():
    """A key's state holds 38 digits. The amounts are made up for the test."""
    class State:
        exists, get = True, ("12345678901234567890.123456789012345678", 1, None)

        def update(self, value):
            self.value = value
    import pandas as pd
    state, amount = State(), Decimal("0.000000000000000001")
    rows = pd.DataFrame([("k", 0, 1, "N", amount, pd.Timestamp(2026, 2, 1))],
                        columns=["key", "partition", "offset", "clientName", "amount", "transactionDateTime"])
    (out,) = jobs._running_step(("k",), iter([rows]), state)
    assert out.totalAmount[0] == Decimal("12345678901234567890.123456789012345679") and state.value[0] == str(out.totalAmount[0])
