"""Command line: run the lake load or one report.

    python -m lakezones load   --root s3a://bucket/lake --database lake
    python -m lakezones resume --root s3a://bucket/lake --database lake
    python -m lakezones report seller_scorecard --source s3a://bucket/snapshot --output s3a://bucket/out/scorecard

On a cluster, submit this file with the package in ``--py-files``.

``load`` and ``resume`` print one row per registered table; ``report``
writes the report as Parquet to ``--output`` (replacing what is there).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from lakezones.config import Zones
from lakezones.plans import (
    approx,
    cube,
    customers,
    geo,
    graph,
    lake,
    models,
    nearby,
    orders,
    overlap,
    payments,
    quality,
    reviews,
    sales,
    timing,
)
from lakezones.sources.sinks import write_parquet

_REPORT_MODULES = (
    approx, cube, customers, geo, graph, models, nearby, orders, overlap, payments, quality, reviews, sales, timing,
)


def reports() -> dict:
    """Every public job of the report modules taking (spark, source_root)."""
    found = {}
    for module in _REPORT_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakezones")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("load", "resume"):
        p = sub.add_parser(command)
        p.add_argument("--root", required=True, help="folder holding landing/, processing/ and curated/")
        p.add_argument("--database", default="lake")
        p.add_argument("--state", default="RJ", help="state of the customer subset")
    p = sub.add_parser("report")
    p.add_argument("name", choices=sorted(reports()))
    p.add_argument("--source", required=True, help="folder holding <table>.parquet datasets")
    p.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lakezones-{args.command}").getOrCreate()
    if args.command in ("load", "resume"):
        lk = lake.Lake(Zones.under(args.root), args.database, subset_value=args.state)
        run = lake.lake_full_reload if args.command == "load" else lake.lake_resume
        run(spark, lk).show(100, truncate=False)
    else:
        write_parquet(reports()[args.name](spark, args.source), args.output, sources=[args.source])


if __name__ == "__main__":
    main()
