"""The processing job on hand-made rows: cleaning, lookups, labels, time zones, plan."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fareline.functions.labels import CALENDAR_DEFAULT_SEASON, CALENDAR_SEASONS
from fareline.operators.cleaning import clean_trips, quarantine_trips
from fareline.operators.features import trip_features
from fareline.operators.lookups import enrich_locations
from fareline.plans.process import process_trips
from fareline.schema import PROCESSED_COLUMNS, TRIP_COLUMNS
from rows import GOLDEN, raw_frame, zone_frame

# Expected labels per kept golden row:
# payment, pickup zone, drop-off zone, year, month, day, weekday, hour, season
EXPECTED = {
    "g1": ("Credit card", "Zone 1", "Zone 2", 2020, 1, 5, "Sunday", 0, "Winter"),
    "g2": ("Cash", "Zone 56", "Zone 56", 2020, 3, 8, "Sunday", 2, "Spring"),
    "g3": ("Others", "NV", "NA", 2020, 7, 4, "Saturday", 12, "Autumn"),
    "g4": ("Others", None, None, 2020, 10, 12, "Monday", 8, "Summer"),
    "g5": ("Others", "Zone 103", None, 2019, 12, 31, "Tuesday", 23, "Winter"),
    "g6": ("Credit card", "Zone 3", "Zone 3", None, None, None, None, None, "Summer"),
    "g7": ("Cash", "Zone 4", "Zone 5", 2020, 2, 29, "Saturday", 18, "Winter"),
    "g8": ("Credit card", "Zone 1", "Zone 2", 2020, 1, 5, "Sunday", 0, "Winter"),
}


def _labelled(spark):
    out = process_trips(raw_frame(spark), zone_frame(spark))
    rows = out.collect()
    got = {}
    for r in rows:
        key = next(g[0] for g in GOLDEN
                   if (g[1] and dt.datetime.fromisoformat(g[1]) == r.tpep_pickup_datetime
                       or (g[1] is None and r.tpep_pickup_datetime is None))
                   and (r.total_amount == g[9]))
        got.setdefault(key, []).append(tuple(r[c] for c in (
            "payment_type", "pickup_location", "dropoff_location", "year", "month",
            "day_of_month", "day", "hour", "season")))
    return out, got


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_golden_rows_under_any_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        out, got = _labelled(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out.columns == PROCESSED_COLUMNS
    assert out.count() == 8
    # g1 and g8 are identical rows and both stay
    assert sorted(got) == ["g1", "g2", "g3", "g4", "g5", "g6", "g7"]
    assert len(got["g1"]) == 2
    for key, labels in got.items():
        for lab in labels:
            assert lab == EXPECTED[key], key


def test_cleaning_rules_and_quarantine(spark):
    raw = raw_frame(spark)
    kept = clean_trips(raw)
    rejected = quarantine_trips(raw)
    assert kept.columns == TRIP_COLUMNS
    assert kept.count() == 8
    reasons = {r.total_amount if r.total_amount is not None else "null": r.reason
               for r in rejected.collect()}
    assert sorted(rejected.groupBy("reason").count().collect()) == sorted([
        ("passenger_count_null", 1), ("total_amount_not_positive", 3),
        ("trip_distance_not_positive", 3)])
    assert reasons[0.0] == "total_amount_not_positive"
    # kept and rejected rows make up the input exactly
    nine = raw.select(*TRIP_COLUMNS)
    assert nine.exceptAll(kept.unionByName(rejected.select(*TRIP_COLUMNS))).count() == 0
    # NaN passes both numeric tests
    nan_rows = kept.where(F.isnan("trip_distance")).collect()
    assert len(nan_rows) == 1 and math.isnan(nan_rows[0].passenger_count)


def test_cleaning_is_idempotent(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    once = clean_trips(raw)
    twice = clean_trips(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_missing_required_column_fails(spark):
    raw = raw_frame(spark).drop("tip_amount")
    with pytest.raises(AnalysisException):
        clean_trips(raw).collect()


def test_duplicate_lookup_key_multiplies_rows(spark):
    zones = zone_frame(spark)
    doubled = zones.unionByName(zones.where(F.col("LocationID") == "1"))
    trips = raw_frame(spark).select(*TRIP_COLUMNS).where(F.col("tip_amount") == 2)
    out = enrich_locations(trips, doubled)
    # g1 and g8 start in zone 1 (listed twice) and end in zone 2 (listed once)
    assert out.count() == 4
    unique = enrich_locations(trips, zones)
    assert unique.count() == trips.count()


def test_lookup_ids_that_are_not_integers_never_match(spark):
    zones = spark.createDataFrame(
        [(" 1", "B", "Padded", "x"), ("2.7", "B", "Fraction", "x"), ("abc", "B", "Text", "x")],
        "LocationID string, Borough string, Zone string, service_zone string")
    trips = raw_frame(spark).select(*TRIP_COLUMNS)
    names = {r.pickup_location for r in enrich_locations(trips, zones).collect()}
    assert names == {"Padded", None}


def test_whole_domain_labels(spark):
    rows = [(dt.datetime(2021, m, 1, 12, 0),) for m in range(1, 13)] + [(None,)]
    df = spark.createDataFrame([(r[0], None, None, None, 1, 1, code, None, None)
                                for r in rows for code in (None,)],
                               "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,"
                               " passenger_count double, trip_distance double, PULocationID bigint,"
                               " DOLocationID bigint, payment_type bigint, tip_amount double,"
                               " total_amount double")
    season = {r.month: r.season for r in trip_features(df).collect()}
    assert season == {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring",
                      5: "Spring", 6: "Autumn", 7: "Autumn", 8: "Autumn", 9: "Summer",
                      10: "Summer", 11: "Summer", None: "Summer"}
    corrected = {r.month: r.season for r in
                 trip_features(df, CALENDAR_SEASONS, CALENDAR_DEFAULT_SEASON).collect()}
    assert corrected[7] == "Summer" and corrected[10] == "Autumn"
    days = [(dt.datetime(2021, 1, 3) + dt.timedelta(days=i),) for i in range(7)]
    wd = spark.createDataFrame(days, "tpep_pickup_datetime timestamp_ntz").withColumns(
        {"payment_type": F.lit(None).cast("bigint")})
    names = [r.day for r in trip_features(wd).orderBy("tpep_pickup_datetime").collect()]
    assert names == ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                     "Saturday"]
    codes = spark.createDataFrame([(c,) for c in (0, 1, 2, 3, 4, 5, 99, -1, None)],
                                  "payment_type bigint").withColumn(
        "tpep_pickup_datetime", F.lit(None).cast("timestamp_ntz"))
    labels = {r.code: r.payment_type for r in trip_features(
        codes.withColumn("code", F.col("payment_type"))).collect()}
    assert labels == {0: "Others", 1: "Credit card", 2: "Cash", 3: "Others", 4: "Others",
                      5: "Others", 99: "Others", -1: "Others", None: "Others"}


def test_flagship_plan_is_scan_filter_two_broadcasts_no_shuffle(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    zones = spark.read.parquet(f"{sf0001}/taxi_zones.parquet")
    plan = process_trips(raw, zones)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(passenger_count)" in plan
    # column pruning: the scan reads only the nine columns the job uses
    assert "fare_amount" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    from fareline.functions.times import (
        epoch_micros,
        from_epoch_micros,
        plus_hours,
        seconds_between,
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2020-03-08 does not exist in New York; the wall clock still counts it
        df = spark.createDataFrame(
            [("2020-03-08 01:30:00", "2020-03-08 02:30:00"),
             ("2020-03-08 02:30:00", "2020-03-08 03:30:00"),
             ("2020-11-01 01:50:00", "2020-11-01 01:10:00.5")],
            "a string, b string").select(F.col("a").cast("timestamp_ntz").alias("a"),
                                         F.col("b").cast("timestamp_ntz").alias("b"))
        rows = df.select(
            seconds_between(F.col("a"), F.col("b")).alias("s"),
            (from_epoch_micros(epoch_micros(F.col("a"))) == F.col("a")).alias("round_trip"),
            plus_hours(F.col("a"), 1).alias("later")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.s for r in rows] == [3600, 3600, -2399]
    assert all(r.round_trip for r in rows)
    assert rows[0].later == dt.datetime(2020, 3, 8, 2, 30)
