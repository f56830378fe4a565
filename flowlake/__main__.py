"""Command line: run the layered refresh, or print one report.

    python -m flowlake refresh SOURCE ROOT [--source lines|csv] [--format parquet|json] [--resume]
    python -m flowlake report NAME DATA_DIR [--rows N]
    python -m flowlake report NAME ROOT --stored [--rows N]

With spark-submit, pass this module's path; the session comes from the
submit configuration (master, checkpoint directory, memory). A scheduler runs
`refresh` once per day; after a failure, `--resume` reuses finished layers.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flowlake")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="bronze, silver and gold from CSV exports")
    r.add_argument("source_path", help="export-line table (parquet) or folder of CSV files")
    r.add_argument("root", help="output root for bronze/, silver/, gold/")
    r.add_argument("--source", choices=["lines", "csv"], default="lines")
    r.add_argument("--format", choices=["parquet", "json"], default="parquet")
    r.add_argument("--resume", action="store_true", help="reuse finished layers built from the same input")
    q = sub.add_parser("report", help="show one report over a data directory")
    q.add_argument("name", help="a function of flowlake.plans.views, e.g. attack_rate_by_port")
    q.add_argument("data_dir", help="the input tables' folder, or with --stored a refresh's output root")
    q.add_argument("--stored", action="store_true", help="read the silver layer of the last refresh instead of cleaning the flows")
    q.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("flowlake").getOrCreate()
    if args.command == "refresh":
        from flowlake.plans.refresh import refresh
        counts = refresh(spark, args.source_path, args.root, fmt=args.format, reuse=args.resume,
                         source=args.source)
        counts.show(truncate=False)
        return 0
    from flowlake.plans import views
    report = getattr(views, args.name, None)
    if report is None or args.name.startswith("_"):
        print(f"unknown report {args.name!r}", file=sys.stderr)
        return 2
    if args.stored and args.name not in views.SILVER_REPORTS:
        print(f"{args.name!r} does not read silver; use one of {', '.join(views.SILVER_REPORTS)}", file=sys.stderr)
        return 2
    if args.stored:
        from flowlake.plans.refresh import read_silver
        table = views.SILVER_REPORTS[args.name](read_silver(spark, args.data_dir))
    else:
        table = report(spark, args.data_dir)
    table.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
