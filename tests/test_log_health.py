from logfold.plans import log_health
from logfold.sources import logs
from tests.helpers import write_log


# Made-up log rows for the test.
ROWS = [
    ("a", "1", 0, 0), ("a", "1", 0, 1), ("b", "2", 0, 2), ("b", "2", 0, 5), ("b", "2", 0, 5),
    ("c", None, 0, 6), ("c", None, 0, 7), (None, "x", 0, 8), ("a", "1", 0, 9), ("a", "1", 0, 10),
    ("a", "1", 1, 3), ("z", "9", 1, 7), ("a", "1", 1, 8),
]


def test_gaps_retries_and_skew(spark, tables_dir):
    write_log(spark, tables_dir, "txn_log", ROWS)
    gaps = {(r.partition, r.gap_start, r.gap_end, r.missing)
            for r in log_health.offset_gap_report(spark, tables_dir).collect()}
    assert gaps == {(0, 3, 4, 2), (1, 4, 6, 3)}
    retries = {(r.partition, r.offset, r.previous_offset)
               for r in log_health.producer_retry_duplicates(spark, tables_dir).collect()}
    assert retries == {(0, 1, 0), (0, 5, 2), (0, 10, 9)}
    skew = {bytes(r.key): (r.records, r.partition) for r in log_health.key_skew_report(spark, tables_dir).collect()}
    assert skew[b"a"] == (6, 0) and len(log_health.log_scan(spark, tables_dir).collect()) == 12


def test_compaction_laws(spark, tables_dir):
    write_log(spark, tables_dir, "account_changelog", ROWS)
    compacted = log_health.compact_changelog(spark, tables_dir)
    got = {bytes(r.key): (r.partition, r.offset, r.value) for r in compacted.collect()}
    assert got == {b"a": (1, 8, b"1"), b"b": (0, 5, b"2"), b"c": (0, 7, None), b"z": (1, 7, b"9")}
    again = {bytes(r.key): (r.partition, r.offset) for r in logs.compact(compacted).collect()}
    assert again == {k: v[:2] for k, v in got.items()}
    latest = {bytes(r.key) for r in log_health.latest_per_key(spark, tables_dir).collect()}
    assert latest == {b"a", b"b", b"z"}


def test_publish_laws(spark, tables_dir):
    rows = [(f"k{i % 7}", '{"clientName": "n", "amount": 1, "transactionDateTime": "2024-06-01T09:00:00"}',
             i % 3, i) for i in range(60)]
    write_log(spark, tables_dir, "txn_log", rows)
    out = log_health.log_publish(spark, tables_dir).collect()
    assert len(out) == 60
    part_of = {}
    per_part = {}
    for r in out:
        assert part_of.setdefault(bytes(r.key), r.partition) == r.partition
        per_part.setdefault(r.partition, []).append(r)
    for rs in per_part.values():
        assert sorted(r.offset for r in rs) == list(range(len(rs)))
        by_key = {}
        for r in sorted(rs, key=lambda r: r.offset):
            by_key.setdefault(bytes(r.key), []).append((r.source_partition, r.source_offset))
        for seq in by_key.values():
            assert seq == sorted(seq)
