import os
import tempfile

from logfold.__main__ import batch_jobs, main


def test_lists_and_runs_jobs(spark, data_root, capsys):
    jobs = batch_jobs()
    assert {"account_totals", "ticket_summary", "offset_gap_report", "summary_snapshot"} <= set(jobs)
    assert "registry" not in jobs
    assert main(["list"]) == 0
    assert "account_totals:" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="logfold-cli-", dir="/tmp"), "keyed_count")
    assert main(["run", "keyed_count", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["key", "transactionCount"]
