"""Run one job from the command line.

    python -m ledgerflow --list
    python -m ledgerflow top_spending_cards /data/tables
    python -m ledgerflow card_milestones /data/tables --out /data/reports/card_milestones

Jobs are the ``(spark, folder)`` functions of ``ledgerflow.plans``. Without
``--out`` the first rows are shown; with it the full result is written as
Parquet (the run fails if the path exists). Jobs that store tables need
``spark.checkpoint.dir`` (``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import block_reports, card_reports
from ledgerflow.session import builder_with_defaults


def jobs() -> dict:
    """Every public ``(spark, folder, ...)`` job of the plan modules."""
    found = {}
    for module in (card_reports, block_reports):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> DataFrame | None:
    parser = argparse.ArgumentParser(prog="ledgerflow", description="Run one ledgerflow job.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("folder", nargs="?", help="folder with one Parquet file per table")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return None
    if args.job not in available or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    builder = builder_with_defaults(SparkSession.builder.appName(f"ledgerflow-{args.job}"))
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
