"""Run one job from the command line.

    python -m tablewright list
    python -m tablewright <job> <table_folder> [--show N] [--out PATH] [--master URL]

The table folder holds the job's Parquet tables (books.parquet, ratings.parquet,
lyrics.parquet, text_lines.parquet). Without ``--out`` the first rows are shown; with
it the result is published as the newest version of PATH.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tablewright.plans import catalog, events, lyrics, models, text_files

MODULES = (catalog, events, lyrics, text_files, models)


def jobs() -> dict:
    """Every job: public functions of the plan modules taking (spark, base_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablewright", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not saving")
    parser.add_argument("--out", help="publish the result as Parquet at this path")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in available or not args.tables:
        parser.error("unknown job or missing table folder; try: python -m tablewright list")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tablewright-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        from tablewright.sources.commits import publish

        print(publish(result, args.out))
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
