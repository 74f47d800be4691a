"""The processing job: clean, name zones, label, and the month-by-month backfill."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.labels import JOB_DEFAULT_SEASON, JOB_SEASONS
from fareline.functions.periods import PeriodError, batch_filter, batch_label, normalize_periods
from fareline.operators.cleaning import clean_trips
from fareline.operators.features import trip_features
from fareline.operators.lookups import enrich_locations
from fareline.schema import PROCESSED_COLUMNS, SOURCE_COLUMNS

DEFAULT_YEARS = "2020"
DEFAULT_MONTHS = ("01", "02")


def process_trips(raw: DataFrame, zones: DataFrame, keep: tuple[str, ...] = (),
                  seasons: Mapping[str, Sequence[int]] = JOB_SEASONS,
                  default_season: str = JOB_DEFAULT_SEASON) -> DataFrame:
    """Raw trips -> analysis rows: clean, replace zone ids by names, label, add calendar.

    The plan is a single scan with the cleaning filters pushed into it, two broadcast
    hash joins against the lookup and one projection: no shuffle, no Python.
    ``keep`` carries extra raw columns (such as the source month) after the fifteen.
    """
    cleaned = clean_trips(raw, keep=keep)
    named = enrich_locations(cleaned, zones)
    labelled = trip_features(named, seasons, default_season)
    return labelled.select(*PROCESSED_COLUMNS, *keep)


def select_batches(raw: DataFrame, years: str | Iterable[str] = DEFAULT_YEARS,
                   months: str | Iterable[str] = DEFAULT_MONTHS,
                   require_rows: bool = True) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Rows of the requested source months, after validating the arguments.

    With ``require_rows`` every requested month must have rows; the error names each one
    that has none. The check reads only the two source-month columns of the requested
    months (partition values in a lake) and brings back at most one row per batch.
    """
    batches = normalize_periods(years, months)
    selected = raw.where(batch_filter(batches))
    if require_rows:
        present = {(int(r[0]), int(r[1]))
                   for r in selected.select(*SOURCE_COLUMNS).distinct().collect()}
        missing = [batch_label(y, m) for y, m in batches if (y, m) not in present]
        if missing:
            raise PeriodError("no trip rows for requested months: " + ", ".join(missing))
    return selected, batches


def backfill_months(raw: DataFrame, zones: DataFrame, years: str | Iterable[str] = DEFAULT_YEARS,
                    months: str | Iterable[str] = DEFAULT_MONTHS) -> DataFrame:
    """Process every requested (year, month) batch in one plan, keeping the source month.

    ``raw`` is the conformed union of all raw layouts (see ``sources.read_all_trips``).
    Processing months together equals the union of processing each month alone, because
    every step is row-local apart from the lookup joins.
    """
    selected, _ = select_batches(raw, years, months)
    return process_trips(selected, zones, keep=tuple(SOURCE_COLUMNS))


def stamp_load(df: DataFrame, loaded_at: datetime.datetime | None = None) -> DataFrame:
    """Add the ``loaded_at`` column: one wall-clock value for the whole load (default: now).

    The value is fixed on the Python side before the plan runs, so a retried task or a
    second evaluation cannot give part of the load another time.
    """
    when = loaded_at or datetime.datetime.now()
    text = when.strftime("%Y-%m-%d %H:%M:%S.%f")
    return df.withColumn("loaded_at", F.lit(text).cast("timestamp_ntz"))


# The processing job stated in SQL over the raw table and the lookup (DuckDB dialect).
PROCESS_TRIPS_SQL = """WITH z AS (SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS id, Zone FROM taxi_zones)
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance,
  CASE t.payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' ELSE 'Others' END AS payment_type,
  t.tip_amount, t.total_amount, p.Zone AS pickup_location, d.Zone AS dropoff_location,
  CAST(year(t.tpep_pickup_datetime) AS INT) AS year, CAST(month(t.tpep_pickup_datetime) AS INT) AS month,
  CAST(day(t.tpep_pickup_datetime) AS INT) AS day_of_month, dayname(t.tpep_pickup_datetime) AS day,
  CAST(hour(t.tpep_pickup_datetime) AS INT) AS hour,
  CASE WHEN month(t.tpep_pickup_datetime) IN (12, 1, 2) THEN 'Winter'
       WHEN month(t.tpep_pickup_datetime) IN (3, 4, 5) THEN 'Spring'
       WHEN month(t.tpep_pickup_datetime) IN (6, 7, 8) THEN 'Autumn' ELSE 'Summer' END AS season
FROM trip_records t LEFT JOIN z p ON t.PULocationID = p.id LEFT JOIN z d ON t.DOLocationID = d.id
WHERE t.passenger_count IS NOT NULL AND t.trip_distance > 0 AND t.total_amount > 0"""

# The default backfill (2020-01 and 2020-02 over both layouts) in SQL.
BACKFILL_MONTHS_SQL = """WITH all_trips AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, PULocationID,
    DOLocationID, payment_type, tip_amount, total_amount, source_year, source_month FROM trip_records
  UNION ALL
  SELECT timezone('UTC', tpep_pickup_datetime), timezone('UTC', tpep_dropoff_datetime),
    CAST(passenger_count AS DOUBLE), trip_distance, PULocationID, DOLocationID, payment_type,
    tip_amount, total_amount, source_year, source_month FROM trip_records_early),
z AS (SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS id, Zone FROM taxi_zones)
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance,
  CASE t.payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' ELSE 'Others' END AS payment_type,
  t.tip_amount, t.total_amount, p.Zone AS pickup_location, d.Zone AS dropoff_location,
  CAST(year(t.tpep_pickup_datetime) AS INT) AS year, CAST(month(t.tpep_pickup_datetime) AS INT) AS month,
  CAST(day(t.tpep_pickup_datetime) AS INT) AS day_of_month, dayname(t.tpep_pickup_datetime) AS day,
  CAST(hour(t.tpep_pickup_datetime) AS INT) AS hour,
  CASE WHEN month(t.tpep_pickup_datetime) IN (12, 1, 2) THEN 'Winter'
       WHEN month(t.tpep_pickup_datetime) IN (3, 4, 5) THEN 'Spring'
       WHEN month(t.tpep_pickup_datetime) IN (6, 7, 8) THEN 'Autumn' ELSE 'Summer' END AS season,
  t.source_year, t.source_month
FROM all_trips t LEFT JOIN z p ON t.PULocationID = p.id LEFT JOIN z d ON t.DOLocationID = d.id
WHERE t.passenger_count IS NOT NULL AND t.trip_distance > 0 AND t.total_amount > 0
  AND t.source_year = 2020 AND t.source_month IN (1, 2)"""

CLEAN_TRIPS_SQL = """SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  PULocationID, DOLocationID, payment_type, tip_amount, total_amount FROM trip_records
WHERE passenger_count IS NOT NULL AND trip_distance > 0 AND total_amount > 0"""

LOAD_ZONES_SQL = """SELECT LocationID, Zone FROM taxi_zones"""

ENRICH_LOCATIONS_SQL = """WITH z AS (SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS id, Zone FROM taxi_zones)
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance,
  t.payment_type, t.tip_amount, t.total_amount, p.Zone AS pickup_location, d.Zone AS dropoff_location
FROM trip_records t LEFT JOIN z p ON t.PULocationID = p.id LEFT JOIN z d ON t.DOLocationID = d.id"""

TRIP_FEATURES_SQL = """SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  PULocationID, DOLocationID,
  CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' ELSE 'Others' END AS payment_type,
  tip_amount, total_amount,
  CAST(year(tpep_pickup_datetime) AS INT) AS year, CAST(month(tpep_pickup_datetime) AS INT) AS month,
  CAST(day(tpep_pickup_datetime) AS INT) AS day_of_month, dayname(tpep_pickup_datetime) AS day,
  CAST(hour(tpep_pickup_datetime) AS INT) AS hour,
  CASE WHEN month(tpep_pickup_datetime) IN (12, 1, 2) THEN 'Winter'
       WHEN month(tpep_pickup_datetime) IN (3, 4, 5) THEN 'Spring'
       WHEN month(tpep_pickup_datetime) IN (6, 7, 8) THEN 'Autumn' ELSE 'Summer' END AS season
FROM trip_records"""
