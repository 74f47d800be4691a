"""Command-line entry: load months from the web, run the processing job, a backfill, or any named job.

    spark-submit -m fareline load --url "https://host/trips_{year}-{month}.parquet" \
        --zones-url https://host/zones.csv file:///data/zones.csv --years 2020 --months 01 02 \
        --lake /lake --output /warehouse/trips
    spark-submit -m fareline process --input trips/2020-01.parquet --zones zones.csv \
        --output /warehouse/trips
    spark-submit -m fareline backfill --tables /data/tables --years 2020 2021 \
        --months 01 02 --output /warehouse/trips
    spark-submit -m fareline job vendor_share_by_month /data/tables --output /reports/vendors

Outputs are appended (process, backfill) or overwritten (job) as Parquet unless
``--format`` names another writer format; ``--option key=value`` passes writer options
(for example a warehouse connector's table and staging bucket).
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import SparkSession


def _options(pairs: list[str] | None) -> dict[str, str]:
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fareline", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("process", help="process raw trip files and append them to a table")
    p.add_argument("--input", nargs="+", required=True, help="raw trip Parquet files")
    p.add_argument("--zones", required=True, help="zone lookup (header CSV or Parquet)")
    p.add_argument("--output", required=True, help="table path or catalog table name")
    p.add_argument("--format", default="parquet")
    p.add_argument("--option", action="append")

    w = sub.add_parser("load", help="fetch requested months from the web, store, process and append them")
    w.add_argument("--url", required=True, help="address of a monthly file, with {year} and {month}")
    w.add_argument("--zones-url", nargs="+", required=True, help="addresses of the zone lookup, tried in order")
    w.add_argument("--years", nargs="+", default=["2020"])
    w.add_argument("--months", nargs="+", default=["01", "02"])
    w.add_argument("--lake", required=True, help="folder for the raw months and the zone lookup")
    w.add_argument("--output", required=True)

    b = sub.add_parser("backfill", help="process requested months of a table folder")
    b.add_argument("--tables", required=True, help="folder of <table>.parquet datasets")
    b.add_argument("--years", nargs="+", default=["2020"])
    b.add_argument("--months", nargs="+", default=["01", "02"])
    b.add_argument("--output", required=True)

    j = sub.add_parser("job", help="run a named job of fareline.jobs and write its result")
    j.add_argument("name")
    j.add_argument("tables", help="folder of <table>.parquet datasets")
    j.add_argument("--output", required=True)
    j.add_argument("--format", default="parquet")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fareline-{args.command}").getOrCreate()

    from fareline import jobs
    from fareline.plans import process, warehouse
    from fareline.schema import TRIP_COLUMNS
    from fareline.sources import tables

    if args.command == "process":
        zones = (spark.read.parquet(args.zones) if args.zones.rstrip("/").endswith(".parquet")
                 else tables.read_zone_csv(spark, args.zones))
        files = [tables.conform_trips(tables.read_trip_files(spark, path), columns=TRIP_COLUMNS)
                 for path in args.input]
        raw = reduce(lambda one, other: one.unionByName(other), files)
        rows = process.process_trips(raw, zones)
        warehouse.append_rows(rows, args.output, fmt=args.format,
                              options=_options(args.option) or None)
    elif args.command == "load":
        from fareline.plans.web_load import load_months
        load_months(spark, args.url, args.zones_url, args.lake, args.output, args.years, args.months)
    elif args.command == "backfill":
        raw = tables.read_all_trips(spark, args.tables)
        zones = tables.read_table(spark, args.tables, tables.ZONES)
        rows = process.backfill_months(raw, zones, args.years, args.months)
        warehouse.append_analysis_rows(process.stamp_load(rows), args.output)
    else:
        run = getattr(jobs, args.name, None)
        if run is None or args.name.startswith("_"):
            parser.error(f"unknown job {args.name}")
        run(spark, args.tables).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
