import os

from logfold.sources import logs
from tests.helpers import write_log


def test_spread_follows_its_setting(spark):
    df = spark.range(100).coalesce(1)
    assert logs.spread(df) is df
    spark.conf.set(logs.DECODE_PARTITIONS, "3")
    try:
        assert logs.spread(df).rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(logs.DECODE_PARTITIONS)


def test_distinct_records_batch_and_stream(spark, tables_dir):
    rows = [("k", "v", 0, 1), ("k", "v", 0, 1), ("k", "v", 0, 2)]
    write_log(spark, tables_dir, "txn_log", rows)
    batch = logs.distinct_records(logs.read_log(spark, os.path.join(tables_dir, "txn_log.parquet")))
    assert sorted(r.offset for r in batch.collect()) == [1, 2]
    stream = logs.read_log_stream(spark, os.path.join(tables_dir, "txn_log.parquet"))
    deduped = logs.distinct_records(stream)
    assert deduped.isStreaming
    assert "Deduplicate" in deduped._jdf.queryExecution().logical().toString()
