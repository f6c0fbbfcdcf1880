"""Run a batch job by name and write its result as Parquet.

    python -m logfold list
    python -m logfold run <job> <tables_dir> <output_path> [--master local[8]]

Jobs are the functions of ``logfold.plans`` that take ``(spark, tables_dir)`` and
return a DataFrame.
The output path must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from logfold.plans import accounts, log_health, published, tickets
from logfold.session import build_session


def batch_jobs() -> dict[str, object]:
    """Every public plan function taking (spark, tables_dir) and returning a DataFrame."""
    found = {}
    for module in (accounts, published, log_health, tickets):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            required = [p.name for p in sig.parameters.values() if p.default is inspect.Parameter.empty]
            if required == ["spark", "tables_dir"] and str(sig.return_annotation) == "DataFrame":
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logfold")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output_path")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = batch_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see `python -m logfold list`")
    spark = build_session(args.master)
    jobs[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
