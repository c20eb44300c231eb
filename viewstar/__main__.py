"""Command line: list the queries, or run one and write its result.

    python -m viewstar list
    python -m viewstar run content_performance --data s3://bucket/raw --out s3://bucket/reports/content
    python -m viewstar run daily_traffic --data /data/raw --out /data/daily --format csv

The session takes its master and settings from ``spark-submit`` or the
environment; results are written to a new folder (an existing one is an
error, never replaced).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from viewstar.plans import runs


def available_queries() -> dict:
    """Every ``(spark, data_dir)`` entry point defined in :mod:`viewstar.plans.runs`."""
    found = {}
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != runs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="viewstar", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query and write its result")
    run.add_argument("query")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="new output folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.command == "list":
        for name in sorted(queries):
            print(name)
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'python -m viewstar list'")

    from viewstar.session import build_session

    spark = build_session(app_name=f"viewstar-{args.query}")
    result = queries[args.query](spark, args.data)
    writer = result.write.mode("error")
    if args.format == "csv":
        from viewstar.sources.csv_export import CSV_OPTIONS

        writer = writer.options(**CSV_OPTIONS)
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
