"""Command line: run the whole job from the published files, run the layers over stored tables, or print a report.

    python -m tierlake run --manifest FILES.parquet --lake ROOT [--name taxi] [--first 2023-01 --last 2023-07]
    python -m tierlake layers --data DIR --lake ROOT [--name taxi] [--first 2023-01 --last 2023-07]
    python -m tierlake report NAME --data DIR [--limit 50 | --out DIR]

Spark settings come from the environment (spark-submit options or
spark-defaults.conf); the command only builds or reuses the session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tierlake.plans import approx_reports, graph_reports, models, quality_reports, trip_reports, zone_reports

REPORT_MODULES = (trip_reports, zone_reports, quality_reports, approx_reports, graph_reports, models)


def _reports() -> dict:
    out = {}
    for mod in REPORT_MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_") \
                    and not name.endswith("_of") and fn.__code__.co_varnames[:2] == ("spark", "data_dir"):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tierlake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="land the published files, then load bronze, refine silver, refresh gold")
    run.add_argument("--manifest", required=True, help="Parquet table of the published files")
    layers = sub.add_parser("layers", help="load bronze, refine silver, refresh gold from stored trip tables")
    layers.add_argument("--data", required=True, help="folder of the trip, manifest and zone tables")
    for job in (run, layers):
        job.add_argument("--lake", required=True, help="root folder of the lake tables")
        job.add_argument("--name", default="tierlake", help="lake name, the prefix of the layer schemas")
        job.add_argument("--first", default="2023-01")
        job.add_argument("--last", default="2023-07")
    report = sub.add_parser("report", help="print one report")
    report.add_argument("name", choices=sorted(_reports()))
    report.add_argument("--data", required=True)
    report.add_argument("--limit", type=int, default=50)
    report.add_argument("--out", help="new folder for all rows as Parquet; without it the first --limit rows are printed")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tierlake").getOrCreate()
    if args.command in ("run", "layers"):
        from tierlake.plans.pipeline import TripSource, open_lake, run_layers, run_published

        lake = open_lake(spark, args.lake, args.name)
        if args.command == "run":
            report = run_published(lake, spark.read.parquet(args.manifest), args.first, args.last)
        else:
            report = run_layers(lake, TripSource.from_dir(spark, args.data), args.first, args.last)
        report.orderBy("period").show(1000, False)
    elif args.out:
        _reports()[args.name](spark, args.data).write.parquet(args.out)
    else:
        _reports()[args.name](spark, args.data).show(args.limit, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
