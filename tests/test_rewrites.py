"""Logs written anew keep all other records as they are. All records are made up for the test."""

from collections import Counter

from logfold.functions import avro
from logfold.plans import accounts, rewrites, tickets
from logfold.sources import logs
from tests.helpers import sale, txn, write_log, write_registry


def _rows(df):
    return Counter((r.key and bytes(r.key), None if r.value is None else bytes(r.value), r.topic, r.partition, r.offset, r.timestamp)
                   for r in df.select(*logs.LOG_COLUMNS).collect())


def test_purge_removes_deleted_accounts_only(spark, tables_dir, tmp_path):
    value = txn("Ada", 5, "2026-02-01T10:00:00")
    keys = ["gone", "back", "new", "GONE", "gone ", None, "gone", b"\xff", "new"]
    log = [(k, value, i % 2, i) for i, k in enumerate(keys)] + [("new", None, 0, 20), ("new", "broken", 0, 21)]
    write_log(spark, tables_dir, "txn_log", log + log[2:4])
    write_log(spark, tables_dir, "account_changelog", [
        ("gone", "1", 0, 0), ("gone", None, 0, 1), ("back", None, 0, 2), ("back", "2", 0, 3),
        (b"\xff", None, 1, 0), ("unseen", None, 1, 1), (None, None, 1, 2)])
    purged = _rows(rewrites.purge_deleted_accounts(spark, tables_dir))
    before = _rows(logs.read_log(spark, f"{tables_dir}/txn_log.parquet").distinct())
    assert purged == Counter({r: 1 for r in before if r[0] not in (b"gone", b"\xff")})

    totals = {r.key: r for r in accounts.account_totals(spark, tables_dir).collect()}
    rewrites.purge_deleted_accounts_job(spark, tables_dir, str(tmp_path / "purged"))
    new = logs.read_log(spark, str(tmp_path / "purged"))
    assert _rows(new) == purged == _rows(rewrites.purged_log_from(new, logs.read_log(spark, f"{tables_dir}/account_changelog.parquet")))
    after = {r.key: r for r in accounts.totals_by_key(accounts.valid_transactions(new)).collect()}
    assert after == {k: r for k, r in totals.items() if k in after} and {"back", "new", "GONE", "gone "} <= set(after) and "gone" not in after


def test_purge_where_all_or_no_accounts_are_deleted(spark, tables_dir):
    write_log(spark, tables_dir, "txn_log", [("a", "x", 0, 0), ("b", "y", 0, 1)])
    write_log(spark, tables_dir, "account_changelog", [])
    assert len(_rows(rewrites.purge_deleted_accounts(spark, tables_dir))) == 2
    write_log(spark, tables_dir, "account_changelog", [("a", None, 0, 0), ("b", None, 0, 1)])
    assert not _rows(rewrites.purge_deleted_accounts(spark, tables_dir))


def test_migration_rewrites_older_sales_only(spark, tables_dir, tmp_path):
    old = sale("Ö", 2, ["A1", "A1"])
    two_blocks = avro.frame(101, b"\x02T\x04" + b"\x02\x04A1" + b"\x01\x06\x04A2" + b"\x00")
    kept = [sale("New", 1, ["B1"], 102, "Rex", 900), None, b"", b"\x00", old[:-3], avro.frame(977, old[5:]), avro.frame(104, old[5:]), b"\x01" + old[1:]]
    values = [old, two_blocks, sale("", 0, []), sale("Odd", -3, ["C1"])] + kept
    write_log(spark, tables_dir, "sale_log", [(None if i % 2 else f"S-{i}", v, i % 3, i) for i, v in enumerate([*values])] + [("S-0", old, 0, 0)])
    write_registry(spark, tables_dir)
    out = rewrites.sale_schema_migration(spark, tables_dir).collect()
    got = {r.offset: None if r.value is None else bytes(r.value) for r in out}
    assert len(out) == len(got) == len(values)
    assert [got[i] for i in range(4)] == [sale("Ö", 2, ["A1", "A1"], 102), sale("T", 2, ["A1", "A2"], 102), sale("", 0, [], 102), sale("Odd", -3, ["C1"], 102)]
    assert [got[i + 4] for i in range(len(kept))] == kept

    rewrites.sale_schema_migration_job(spark, tables_dir, str(tmp_path / "migrated"))
    new, reg = logs.read_log(spark, str(tmp_path / "migrated")), tickets.registry(spark, tables_dir)
    assert _rows(new) == _rows(rewrites.migrated_sales_from(new, reg))
    resolved = lambda log: sorted(map(str, tickets.resolved_sales_from(log, reg).drop("schema_id").collect()))
    assert resolved(new) == resolved(logs.read_log(spark, f"{tables_dir}/sale_log.parquet"))
    assert {r.schema_id for r in tickets.resolved_sales_from(new, reg).collect()} == {102}
