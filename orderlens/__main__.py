"""Command line: run one analysis or job over a folder of raw tables.

    spark-submit --py-files orderlens.zip -m orderlens revenue_by_category \\
        --raw hdfs:///marketplace/raw --out hdfs:///marketplace/reports/revenue_by_category

    python -m orderlens etl_run --raw /data/raw --warehouse /data/warehouse
    python -m orderlens --list

Without ``--out`` the result is printed (up to ``--show`` rows); with it the
result is written as Parquet (or CSV with ``--csv``), replacing the folder.
Jobs that write a warehouse take ``--warehouse``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens import run
from orderlens.session import create_session
from orderlens.sources.csv import write_csv


def available() -> dict[str, object]:
    """Every public function of :mod:`orderlens.run`, by name."""
    return {name: fn for name, fn in inspect.getmembers(run, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == run.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description="Marketplace order analytics on Spark.")
    parser.add_argument("name", nargs="?", help="analysis or job to run (see --list)")
    parser.add_argument("--list", action="store_true", help="list the analyses and jobs")
    parser.add_argument("--raw", help="folder holding the raw tables (<raw>/<table>.parquet)")
    parser.add_argument("--warehouse", help="warehouse folder, for jobs that write one")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--csv", action="store_true", help="write --out as headed CSV instead of Parquet")
    parser.add_argument("--show", type=int, default=50, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)

    functions = available()
    if args.list or not args.name:
        for name, fn in sorted(functions.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:38s} {summary[0] if summary else ''}")
        return 0
    if args.name not in functions:
        parser.error(f"unknown analysis {args.name!r}; see --list")
    if not args.raw:
        parser.error("--raw is required")

    fn = functions[args.name]
    spark = create_session(args.master)
    kwargs = {}
    if args.warehouse and "warehouse_root" in inspect.signature(fn).parameters:
        kwargs["warehouse_root"] = args.warehouse
    result = fn(spark, args.raw, **kwargs)
    if args.out:
        if args.csv:
            write_csv(result, args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
