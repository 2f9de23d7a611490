"""Run one job over a folder of tables: ``python -m snaplake JOB TABLES_DIR [--out PATH] [--show N]``.

Any ``(spark, tables_dir)`` entry point of :mod:`snaplake.plans` can be named. The result is
shown, or written as Parquet with ``--out``. ``--list`` prints the job names. A local session is
used unless one is already active (as under ``spark-submit``).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snaplake.plans import backfill, catalog, fetch, ingest, lake, report, streams, trends, warehouse

_MODULES = [catalog, fetch, ingest, lake, report, warehouse, backfill, streams, trends]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the plan modules taking exactly (spark, tables_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snaplake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR (see --list)")
    spark = SparkSession.getActiveSession()
    if spark is None:
        from snaplake.session import local_session

        spark = local_session()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
