"""Command line: run the scheduled refresh or one report.

    python -m adoptlens refresh --data /data/erp [--target /shared/adoptlens]
    python -m adoptlens report channel_by_period --data /data/erp --out /shared/reports/cbp
    python -m adoptlens list

A report is written as a new complete Parquet (or CSV) version under --out;
nothing is printed but a one-line summary.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from adoptlens.plans import adoption, dashboard, loading, prep, quality, refresh, revenue, star, streams
from adoptlens.session import build_session
from adoptlens.sources import store

MODULES = (star, revenue, adoption, dashboard, quality, prep, loading, streams)


def reports() -> dict:
    """Every plan function that takes (spark, folder): name -> function."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and \
                    sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adoptlens")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="reload raw tables, model, opportunities and action plan")
    r.add_argument("--data", required=True)
    r.add_argument("--target")
    q = sub.add_parser("report", help="run one report and write it")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    sub.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(reports())))
        return 0
    spark = build_session(app_name=f"adoptlens-{args.command}")
    if args.command == "refresh":
        rows = refresh.refresh_all(spark, args.data, target=args.target).collect()
        print(f"refreshed {len(rows)} tables")
        return 0
    fn = reports().get(args.name)
    if fn is None:
        parser.error(f"unknown report {args.name}")
    options = {"header": "true"} if args.format == "csv" else {}
    path = store.write_version(fn(spark, args.data), args.out, fmt=args.format, **options)
    print(f"wrote {path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
