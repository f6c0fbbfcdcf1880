"""The log reports equal their reference SQL run by DuckDB on the same tables."""

import os

import duckdb
import pytest

from logfold.plans import log_health, tickets

CASES = [
    (log_health.log_scan, log_health.LOG_RECORDS_SQL),
    (tickets.schema_version_usage, tickets.SCHEMA_USAGE_SQL),
    (log_health.drop_null_records, log_health.NULL_FREE_RECORDS_SQL),
    (log_health.offset_gap_report, log_health.OFFSET_GAPS_SQL),
    (log_health.key_skew_report, log_health.HOT_KEYS_SQL),
    (log_health.producer_retry_duplicates, log_health.PRODUCER_RETRIES_SQL),
    (log_health.latest_per_key, log_health.LATEST_VALUE_PER_KEY_SQL),
    (log_health.compact_changelog, log_health.COMPACTED_CHANGELOG_SQL),
]


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 12)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) - v.utcoffset()
    return v


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("txn_log", "account_changelog", "sale_log", "summary_changelog", "schema_registry"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expect = sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in row) for row in job(spark, folder).collect()), key=repr)
    assert got == expect
