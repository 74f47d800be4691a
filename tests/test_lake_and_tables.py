"""Landing, seeding, appending, replacing and deduplicating loads, in fresh folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from fareline.plans import lake, month_table, process
from fareline.schema import ANALYSIS_SCHEMA, SOURCE_COLUMNS
from fareline.sources import tables
from rows import raw_frame, zone_frame


def _snapshot(df):
    """The rows as they are now, detached from files a later write replaces."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_months_together_equal_union_of_months_alone(spark, sf001):
    raw = tables.read_all_trips(spark, sf001)
    zones = tables.read_table(spark, sf001, tables.ZONES)
    together = process.backfill_months(raw, zones, ["2019", "2020"], ["12", "01"])
    alone = None
    for y, m in [("2019", "12"), ("2019", "01"), ("2020", "12"), ("2020", "01")]:
        one = process.backfill_months(raw, zones, y, m)
        alone = one if alone is None else alone.unionByName(one)
    assert _same(together, alone)
    # the older layout (2019) arrives with zoned times and integer passenger counts
    assert together.where(F.col("source_year") == 2019).count() > 0
    assert dict(together.dtypes)["passenger_count"] == "double"


def test_land_twice_and_other_months(spark, sf001, tmp_path):
    raw = tables.read_all_trips(spark, sf001)
    path = str(tmp_path / "lake")
    lake.land_raw_months(raw, path, "2020", ["01", "02"])
    first = _snapshot(lake.read_lake(spark, path))
    lake.land_raw_months(raw, path, "2020", ["01", "02"])
    assert _same(first, lake.read_lake(spark, path))
    lake.land_raw_months(raw, path, "2019", "03")
    after = lake.read_lake(spark, path)
    assert _same(after.where(F.col("source_year") == 2020), first)
    expected = raw.where(((F.col("source_year") == 2020) & F.col("source_month").isin(1, 2))
                         | ((F.col("source_year") == 2019) & (F.col("source_month") == 3)))
    assert _same(after, expected)


def test_seed_once_keeps_first_copy(spark, odd, tmp_path):
    zones = tables.read_table(spark, odd, tables.ZONES)
    path = str(tmp_path / "zones")
    assert lake.seed_zone_lookup(spark, zones, path) is True
    changed = zones.withColumn("Zone", F.lit("changed"))
    assert lake.seed_zone_lookup(spark, changed, path) is False
    stored = tables.read_zone_csv(spark, path)
    assert _same(stored, zones)
    assert stored.where(F.col("Zone").isin("NA", "None")).count() == 2
    assert stored.where(F.col("service_zone").isNull()).count() == zones.where(
        F.col("service_zone").isNull()).count()


def test_seed_into_empty_folder(spark, tmp_path):
    path = tmp_path / "empty"
    os.makedirs(path)
    assert lake.seed_zone_lookup(spark, zone_frame(spark), str(path)) is True
    assert tables.read_zone_csv(spark, str(path)).count() == 265


def _analysis_rows(spark, year, month, loaded_at):
    rows = process.process_trips(raw_frame(spark, year=year, month=month), zone_frame(spark),
                                 keep=tuple(SOURCE_COLUMNS))
    return process.stamp_load(rows, loaded_at)


def test_month_with_only_invalid_rows_becomes_empty(spark, tmp_path):
    path = str(tmp_path / "months")
    both = _analysis_rows(spark, 2020, 1, None).unionByName(_analysis_rows(spark, 2020, 2, None))
    month_table.replace_months(both, both, path)
    raw = raw_frame(spark, year=2020, month=1).withColumn("total_amount", F.lit(-1.0))
    fresh = process.process_trips(raw, zone_frame(spark), keep=tuple(SOURCE_COLUMNS))
    month_table.replace_months(process.stamp_load(fresh), raw, path)
    after = month_table.read(spark, path, ANALYSIS_SCHEMA)
    assert [tuple(r) for r in after.groupBy("source_month").count().collect()] == [(2, 8)]
    replaced = [r.folder for r in month_table.replaced_folders(spark, path).collect()]
    assert len(replaced) == 1 and replaced[0].endswith("/source_year=2020/source_month=1")


def test_load_that_dies_before_its_log_entry_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "months")
    rows = _analysis_rows(spark, 2020, 1, dt.datetime(2020, 2, 1))
    month_table.replace_months(rows, rows, path)

    def lost():
        raise RuntimeError("made-up crash after the rows are written")

    monkeypatch.setattr(month_table.time, "time_ns", lost)
    with pytest.raises(RuntimeError, match="made-up crash"):
        month_table.replace_months(rows.limit(1), rows, path)
    assert _same(month_table.read(spark, path, ANALYSIS_SCHEMA), rows)


def test_rows_without_a_source_month_are_a_month_of_their_own(spark, tmp_path):
    path = str(tmp_path / "months")
    rows = _analysis_rows(spark, 2020, 1, None)
    stray = rows.withColumn("source_month", F.lit(None).cast("int"))
    month_table.create(spark, path)
    assert month_table.read(spark, path, ANALYSIS_SCHEMA).count() == 0
    for _ in range(2):
        month_table.replace_months(stray, stray, path)
        month_table.replace_months(rows, rows, path)
    after = month_table.read(spark, path, ANALYSIS_SCHEMA)
    assert {r.source_month: r["count"] for r in after.groupBy("source_month").count().collect()} == {None: 8, 1: 8}


def test_replace_source_months_job(spark, sf001):
    from fareline import jobs
    out = jobs.replace_source_months(spark, sf001)
    loaded = tables.read_table(spark, sf001, tables.LOADED)
    trips = tables.read_table(spark, sf001, tables.TRIPS)
    months = {(r[0], r[1]) for r in trips.select(*SOURCE_COLUMNS).distinct().collect()}
    in_set = F.struct(*SOURCE_COLUMNS).isin([F.struct(F.lit(y), F.lit(m)) for y, m in months])
    assert _same(out.where(~in_set), loaded.where(~in_set).select(*out.columns))
    fresh = process.process_trips(tables.conform_trips(trips), tables.read_table(
        spark, sf001, tables.ZONES), keep=tuple(SOURCE_COLUMNS))
    assert _same(out.where(in_set).drop("loaded_at"), fresh)
    assert out.where(in_set).select("loaded_at").distinct().count() == 1
