"""Lookups with unusual values, older trip files on the command line, and cut-off downloads."""

from __future__ import annotations

import io

import pytest

from fareline import cli
from fareline.functions.keys import integer_or_null
from fareline.plans import fleet, lake, quality
from fareline.schema import ZONE_COLUMNS
from fareline.sources import remote
from fareline.sources.tables import read_zone_csv


def test_lookup_values_survive_the_stored_copy(spark, tmp_path):
    rows = [("1", "", "two\nlines", None), ("2", None, ' a "quoted", name ', "NA"), ("3", "None", "\\back", "")]
    zones = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ZONE_COLUMNS))
    assert lake.seed_zone_lookup(spark, zones, f"{tmp_path}/zones")
    assert sorted(map(tuple, read_zone_csv(spark, f"{tmp_path}/zones").collect())) == rows


def test_ids_of_any_length_are_compared(spark):
    rows = [("9" * 60, "B", "one", "s"), ("0" + "9" * 60, "B", "two", "s"), ("7", "B", "three", "s")]
    zones = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ZONE_COLUMNS))
    assert {r[0] for r in quality.zone_lookup_validation(zones).collect()} == {rows[0][0], rows[1][0]}


def test_older_files_give_the_same_hours_in_any_session_zone(spark, sf0001, tmp_path):
    zones, sums = f"{sf0001}/taxi_zones.parquet", []
    for i, zone in enumerate(("UTC", "America/New_York")):
        spark.conf.set("spark.sql.session.timeZone", zone)
        cli.main(["process", "--input", f"{sf0001}/trip_records_early.parquet", f"{sf0001}/trip_records.parquet",
                  "--zones", zones, "--output", f"{tmp_path}/{i}"])
        sums.append(spark.read.parquet(f"{tmp_path}/{i}").agg({"hour": "sum"}).first()[0])
    spark.conf.unset("spark.sql.session.timeZone")
    assert sums[0] == sums[1]


def test_short_download_is_an_error():
    class Response(io.BytesIO):
        length = 10  # bytes that the server announced and never sent

    with pytest.raises(remote.FetchError):
        remote._copy(Response(b"only a part"), io.BytesIO())


def test_damaged_lookup_counts_as_none(spark, tmp_path):
    zones = spark.createDataFrame([("1", "B", "one", "s"), ("00000000000000000002", "B", "two", "s")], ", ".join(f"{c} string" for c in ZONE_COLUMNS))
    for name, content in (("part-0.csv", b"made-up error page"), ("part-0.csv.gz", b"made-up bytes that are no archive"), ("part-0.csv", b"")):
        path = tmp_path / f"zones-{len(content)}"
        path.mkdir()
        (path / name).write_bytes(content)
        assert lake.seed_zone_lookup(spark, zones, str(path))
        assert not lake.seed_zone_lookup(spark, zones, str(path))
        assert lake.read_zone_lookup(spark, str(path)).count() == 2


def test_storage_fault_is_no_missing_lookup(spark, monkeypatch, tmp_path):
    def fault(*_):
        raise OSError("made-up fault of the storage")

    monkeypatch.setattr(lake, "read_zone_csv", fault)
    with pytest.raises(OSError):
        lake.seed_zone_lookup(spark, spark.range(1), str(tmp_path))


def test_long_ids_match_their_number(spark):
    rows = spark.createDataFrame([("00000000000000000001",), (" +7 ",), ("9" * 30,), ("1.5",)], "id string")
    assert [r[0] for r in rows.select(integer_or_null(rows["id"])).collect()] == [1, 7, None, None]


def test_hours_with_trips_under_way(spark):
    """Made-up trips: one over three hours, two in a row, one of no length, one that ends as the day does."""
    times = [("2020-01-01 10:30", "2020-01-01 13:15"), ("2020-01-01 10:40", "2020-01-01 11:00"), ("2020-01-01 11:00", "2020-01-01 11:30"),
             ("2020-01-01 15:00", "2020-01-01 15:00"), ("2020-01-02 23:00", "2020-01-03 00:00"), (None, "2020-01-01 11:00")]
    rows = spark.createDataFrame(times, "a string, b string").selectExpr(
        "cast(a as timestamp_ntz) tpep_pickup_datetime", "cast(b as timestamp_ntz) tpep_dropoff_datetime")
    found = {r.hour_start.strftime("%d %H"): (r.peak_trips, round(r.avg_trips, 6)) for r in fleet.trips_under_way_by_hour(rows).collect()}
    assert found == {"01 10": (2, 0.833333), "01 11": (2, 1.5), "01 12": (1, 1.0), "01 13": (1, 0.25), "02 23": (1, 1.0)}
