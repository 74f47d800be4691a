"""Streams over a raw lake that grows between runs: restarts neither lose nor repeat rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.cleaning import clean_trips, quarantine_trips, valid_trips
from fareline.plans import dashboards, lake, month_table, process, quality
from fareline.schema import ANALYSIS_SCHEMA, PROCESSED_COLUMNS, RAW_TRIP_SCHEMA, SOURCE_COLUMNS
from fareline.sources import tables
from fareline.streaming import trips as streams
from rows import raw_frame


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_months(raw):
    first = raw.where((F.col("source_year") == 2020))
    second = raw.where((F.col("source_year") == 2021))
    return first, second


def _grow_and_follow(spark, raw, tmp_path, run, parts=1):
    """Land 2020, run the stream, land 2021, run again; each month lands in ``parts`` files."""
    lake_path = str(tmp_path / "lake")
    for year in _split_months(raw):
        lake.land_all_months(year.repartition(parts), lake_path)
        run(lake_path)


ANALYSIS_ROWS = T.StructType([ANALYSIS_SCHEMA[c] for c in PROCESSED_COLUMNS + SOURCE_COLUMNS])


def test_incremental_load_holds_each_month_once_after_restarts_and_repeats(spark, sf0001, tmp_path):
    raw = tables.conform_trips(tables.read_table(spark, sf0001, tables.TRIPS))
    zones = tables.read_table(spark, sf0001, tables.ZONES)
    table, ckpt = str(tmp_path / "analysis"), str(tmp_path / "ckpt")

    def run(lake_path):
        streams.incremental_trip_load(spark, lake_path, zones, table, ckpt)

    _grow_and_follow(spark, raw, tmp_path, run, parts=2)
    expected = process.process_trips(raw, zones, keep=tuple(SOURCE_COLUMNS))
    assert _same(month_table.read(spark, table, ANALYSIS_ROWS), expected)
    _grow_and_follow(spark, raw.where("source_month < 3"), tmp_path, run)  # landed again, unchanged
    assert _same(month_table.read(spark, table, ANALYSIS_ROWS), expected)


def test_stream_dedupe_across_restarts(spark, sf0001, tmp_path):
    raw = tables.conform_trips(tables.read_table(spark, sf0001, tables.TRIPS))
    # copies of 2020 rows arrive again inside the 2021 files
    copies = raw.where(F.col("source_year") == 2020).limit(50).withColumn(
        "source_year", F.lit(2021))
    grown = raw.unionByName(copies).unionByName(copies)
    table, ckpt = str(tmp_path / "distinct"), str(tmp_path / "ckpt")
    _grow_and_follow(spark, grown, tmp_path,
                     lambda lake_path: streams.dedupe_trips(spark, lake_path, table, ckpt), parts=2)
    assert _same(month_table.read(spark, table, RAW_TRIP_SCHEMA), quality.distinct_raw_trips(grown))


def test_stream_routes_every_row_once(spark, sf0001, tmp_path):
    raw = tables.conform_trips(tables.read_table(spark, sf0001, tables.TRIPS))
    onward, quarantine, ckpt = (str(tmp_path / name) for name in ("onward", "quarantine", "ckpt"))

    def run(lake_path):
        streams.validate_and_route(spark, lake_path, onward, quarantine, ckpt)

    _grow_and_follow(spark, raw, tmp_path, run)
    _grow_and_follow(spark, raw.where("source_month < 3"), tmp_path, run)  # landed again, unchanged
    assert _same(month_table.read(spark, quarantine, streams.REJECTED_SCHEMA), quarantine_trips(raw))
    assert _same(month_table.read(spark, onward, streams.ONWARD_SCHEMA), clean_trips(raw))


def test_stream_zone_hour_counts_keep_late_rows(spark, sf0001, tmp_path):
    raw = tables.conform_trips(tables.read_table(spark, sf0001, tables.TRIPS))
    table, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")

    def run(lake_path):
        streams.zone_hour_counts(spark, lake_path, table, ckpt)

    _grow_and_follow(spark, raw, tmp_path, run, parts=2)
    _grow_and_follow(spark, raw.where("source_month < 3"), tmp_path, run)  # landed again, unchanged
    expected = dashboards.zone_hourly_demand(valid_trips(raw)).select(
        F.col("hour_start").alias("window_start"), "PULocationID", "trips")
    assert _same(streams.read_zone_hour_counts(spark, table), expected)


def test_closed_hours_do_not_depend_on_files(spark, sf0001, tmp_path):
    raw = tables.conform_trips(tables.read_table(spark, sf0001, tables.TRIPS))
    got = []
    for parts in (1, 4):
        folder = tmp_path / str(parts)
        table, faults, ckpt = (str(folder / name) for name in ("hours", "faults", "ckpt"))
        _grow_and_follow(spark, raw, folder,
                         lambda path: streams.month_hour_counts(spark, path, table, faults, ckpt), parts)
        got.append(streams.read_closed_hours(spark, table))
    assert _same(*got)
    strays = month_table.read(spark, faults, streams.REJECTED_SCHEMA).count()
    counted = got[0].agg(F.sum("trips"), F.sum("late_trips")).first()
    in_table = month_table.read(spark, table, streams.MONTH_HOUR_SCHEMA).agg(F.sum("trips")).first()[0]
    assert in_table + strays == valid_trips(raw).count()  # every valid row is counted somewhere
    assert counted[0] > 0.95 * in_table and sum(counted) <= in_table


def test_hours_close_and_stray_clocks_are_kept_aside(spark, tmp_path):
    # made-up pickups: (time, source month)
    pickups = [("2020-01-10 10:20:00", 1), ("2020-01-31 22:30:00", 1), ("2031-01-01 00:00:00", 1), (None, 1),
               ("2020-01-31 19:10:00", 2), ("2020-01-31 22:40:00", 2), ("2020-02-20 08:00:00", 2)]
    rows = [(f"r{i}", at, None, 1, 1, 1, 2, 1, 0, 10) for i, (at, _) in enumerate(pickups)]
    raw = raw_frame(spark, rows[:4], month=1).unionByName(raw_frame(spark, rows[4:], month=2))
    lake_path, table, faults, ckpt = (str(tmp_path / name) for name in ("lake", "hours", "faults", "ckpt"))
    lake.land_all_months(raw, lake_path)
    streams.month_hour_counts(spark, lake_path, table, faults, ckpt)
    hours = {(str(r.window_start), r.trips, r.late_trips) for r in streams.read_closed_hours(spark, table).collect()}
    assert hours == {("2020-01-10 10:00:00", 1, 0), ("2020-01-31 19:00:00", 0, 1), ("2020-01-31 22:00:00", 2, 0)}
    aside = month_table.read(spark, faults, streams.REJECTED_SCHEMA).collect()
    assert {r.reason for r in aside} == {"pickup_missing", "pickup_after_month"} and len(aside) == 2
