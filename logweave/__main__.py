"""Command line: list the jobs, or run one over a folder of tables.

    python -m logweave list
    python -m logweave run tumbling_metrics /data/tables [--out /data/results/tumbling] [--show 20]

A run prints the result's schema and first rows, or writes it as Parquet
with --out (the target must not exist).  The session comes from
``logweave.session.local_session`` unless one is already active (for example
under spark-submit).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from logweave import catalog


def _jobs() -> dict:
    return {name: fn for name, fn in vars(catalog).items()
            if inspect.isfunction(fn) and not name.startswith("_")
            and fn.__module__ == catalog.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logweave", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.getActiveSession()
    if spark is None:
        from logweave.session import local_session
        spark = local_session()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
        print(f"wrote {args.out}")
    else:
        result.printSchema()
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
