"""Run one question or job over a folder of input tables.

    python -m starloom trips_by_freezing /data/raw
    python -m starloom trip_fact /data/raw --out /lake/trip_f
    python -m starloom --list

With ``--out`` the result is written there as Parquet (the folder must not
exist); otherwise up to ``--show`` rows are printed.  The Spark session comes
from the environment (``spark-submit`` settings or local defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starloom.plans import queries


def available() -> dict:
    """Every public ``(spark, tables_dir)`` function of ``starloom.plans.queries``."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ == queries.__name__ and not name.startswith("_"):
            if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run the question or job, and print or write its result."""
    parser = argparse.ArgumentParser(prog="python -m starloom", description=__doc__.splitlines()[0])
    parser.add_argument("question", nargs="?", help="name of the question or job")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the available questions and jobs")
    args = parser.parse_args(argv)
    found = available()
    if args.list or not args.question:
        for name, fn in sorted(found.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.question not in found or not args.tables_dir:
        parser.error(f"unknown question {args.question!r} or missing tables folder; use --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"starloom-{args.question}").getOrCreate()
    result = found[args.question](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
