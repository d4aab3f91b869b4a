"""Command line: run one job over a tables folder and write its result.

    python -m sourcegauge JOB TABLES_DIR OUTPUT [--format parquet|json|csv] [--master local[*]]

``JOB`` is the name of a function in ``sourcegauge.plans.jobs`` or
``sourcegauge.plans.streams``; ``python -m sourcegauge --list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sourcegauge.plans import jobs, streams


def available() -> dict:
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sourcegauge")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    catalogue = available()
    if args.list or not args.job:
        print("\n".join(sorted(catalogue)))
        return 0
    if args.job not in catalogue or not args.tables_dir or not args.output:
        parser.error("need a known JOB, TABLES_DIR and OUTPUT")
    from pyspark.sql import SparkSession

    from sourcegauge.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    catalogue[args.job](spark, args.tables_dir).write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
