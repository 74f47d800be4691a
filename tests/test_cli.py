"""The command line: process raw files into a table, and run a named job."""

from __future__ import annotations

import os

from fareline.cli import main


def test_process_appends_and_job_writes(spark, sf0001, tmp_path):
    out = str(tmp_path / "trips")
    args = ["process", "--input", os.path.join(sf0001, "trip_records.parquet"),
            "--zones", os.path.join(sf0001, "taxi_zones.parquet"), "--output", out]
    main(args)
    first = spark.read.parquet(out).count()
    main(args)
    assert spark.read.parquet(out).count() == 2 * first > 0
    report = str(tmp_path / "report")
    main(["job", "season_summary", sf0001, "--output", report])
    assert spark.read.parquet(report).count() >= 1


def test_backfill_appends_requested_months(spark, sf001, tmp_path):
    out = str(tmp_path / "analysis")
    main(["backfill", "--tables", sf001, "--years", "2020", "--months", "1", " 02", "--output", out])
    months = {(r[0], r[1]) for r in spark.read.parquet(out)
              .select("source_year", "source_month").distinct().collect()}
    assert months == {(2020, 1), (2020, 2)}
    assert "loaded_at" in spark.read.parquet(out).columns
