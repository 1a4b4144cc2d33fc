"""Run any job of the library from the command line, e.g. with spark-submit.

    python -m darkstore list
    python -m darkstore run daily_trend --tables /data/extracts --out /data/reports/daily_trend

``run`` reads the raw extract tables from ``--tables``, runs the named job and
writes its result as Parquet to ``--out`` (replacing it). Jobs are the
``<name>_query`` functions of the ``darkstore.plans`` modules.
"""

from __future__ import annotations

import argparse
import importlib
import sys

PLAN_MODULES = ("star", "reports", "sales", "stock", "quality", "allocation", "iterative",
                "optimum", "transfers", "approx", "forecast", "segments", "loads", "restate")


def available_jobs() -> dict:
    jobs = {}
    for mod_name in PLAN_MODULES:
        module = importlib.import_module(f"darkstore.plans.{mod_name}")
        for attr in dir(module):
            if attr.endswith("_query") and callable(getattr(module, attr)):
                jobs[attr.removesuffix("_query")] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="darkstore")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder of raw extract tables")
    run.add_argument("--out", required=True, help="Parquet folder for the result")
    run.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see `python -m darkstore list`")
    from darkstore.session import build_session
    spark = build_session(args.master, f"darkstore-{args.job}")
    jobs[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
