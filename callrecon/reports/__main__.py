"""Run one report over a source folder and write its result as Parquet.

    python -m callrecon.reports <report> <source folder> <output folder>
    python -m callrecon.reports --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from callrecon.reports import calls, checklists, phones, registrations, runs, sheet, surveys, verifications

MODULES = (calls, checklists, phones, registrations, runs, sheet, surveys, verifications)


def available() -> dict:
    """Report name -> function of (spark, folder)."""
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ == m.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one callrecon report.")
    parser.add_argument("report", nargs="?")
    parser.add_argument("sources", nargs="?", help="folder holding <table>.parquet for every source")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    reports = available()
    if args.list or not args.report:
        print("\n".join(sorted(reports)))
        return
    if args.report not in reports or not args.sources or not args.output:
        parser.error("need a known report, a source folder and an output folder")
    spark = SparkSession.builder.appName(f"callrecon-{args.report}").getOrCreate()
    reports[args.report](spark, args.sources).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
