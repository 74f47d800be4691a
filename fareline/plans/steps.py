"""Each step of the processing job on its own, over a table folder.

The processing job is a chain of small operators: read, keep nine columns, three
filters, two lookup joins, calendar parts and labels. Running one step alone over the
raw table is how a data team checks that step, so each is available here as a
``(spark, data_dir)`` job, with a DuckDB statement stating what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.labels import payment_label, season_label, weekday_name
from fareline.operators.cleaning import positive_or_nan
from fareline.operators.lookups import attach_zone
from fareline.schema import PICKUP, TRIP_COLUMNS
from fareline.sources import tables


def _nine(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.TRIPS).select(*TRIP_COLUMNS)


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.ZONES)


_NINE_SQL = ("tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
             "PULocationID, DOLocationID, payment_type, tip_amount, total_amount")
_ZONES_SQL = "z AS (SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS id, Zone FROM taxi_zones)"


def scan_trips_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with the file's own schema."""
    return tables.read_trip_files(spark, tables.table_path(data_dir, tables.TRIPS))


SCAN_TRIPS_PARQUET_SQL = "SELECT * FROM trip_records"


def project_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine columns the job needs, by name and in order."""
    return _nine(spark, data_dir)


PROJECT_TRIP_COLUMNS_SQL = f"SELECT {_NINE_SQL} FROM trip_records"


def filter_passenger_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a passenger count (zero and negative counts stay)."""
    return _nine(spark, data_dir).where(F.col("passenger_count").isNotNull())


FILTER_PASSENGER_NOT_NULL_SQL = (f"SELECT {_NINE_SQL} FROM trip_records "
                                 "WHERE passenger_count IS NOT NULL")


def filter_positive_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a positive distance (NaN passes, null fails)."""
    return _nine(spark, data_dir).where(F.coalesce(positive_or_nan(F.col("trip_distance")),
                                                   F.lit(False)))


FILTER_POSITIVE_DISTANCE_SQL = f"SELECT {_NINE_SQL} FROM trip_records WHERE trip_distance > 0"


def filter_positive_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a positive total (NaN passes, null fails)."""
    return _nine(spark, data_dir).where(F.coalesce(positive_or_nan(F.col("total_amount")),
                                                   F.lit(False)))


FILTER_POSITIVE_TOTAL_SQL = f"SELECT {_NINE_SQL} FROM trip_records WHERE total_amount > 0"


def join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with PULocationID replaced by the pickup zone name (left join)."""
    out = attach_zone(_nine(spark, data_dir), _zones(spark, data_dir), "PULocationID",
                      {"Zone": "pickup_location"})
    return out.select(*[c for c in TRIP_COLUMNS if c != "PULocationID"], "pickup_location")


JOIN_PICKUP_ZONE_SQL = f"""WITH {_ZONES_SQL}
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  DOLocationID, payment_type, tip_amount, total_amount, z.Zone AS pickup_location
FROM trip_records t LEFT JOIN z ON t.PULocationID = z.id"""


def join_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with DOLocationID replaced by the drop-off zone name (left join)."""
    out = attach_zone(_nine(spark, data_dir), _zones(spark, data_dir), "DOLocationID",
                      {"Zone": "dropoff_location"})
    return out.select(*[c for c in TRIP_COLUMNS if c != "DOLocationID"], "dropoff_location")


JOIN_DROPOFF_ZONE_SQL = f"""WITH {_ZONES_SQL}
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  PULocationID, payment_type, tip_amount, total_amount, z.Zone AS dropoff_location
FROM trip_records t LEFT JOIN z ON t.DOLocationID = z.id"""


def _with(spark: SparkSession, data_dir: str, name: str, value) -> DataFrame:
    return _nine(spark, data_dir).withColumn(name, value)


def pickup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with the calendar year of the pickup."""
    return _with(spark, data_dir, "year", F.year(PICKUP))


PICKUP_YEAR_SQL = (f"SELECT {_NINE_SQL}, CAST(year(tpep_pickup_datetime) AS INT) AS year "
                   "FROM trip_records")


def pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with the month (1-12) of the pickup."""
    return _with(spark, data_dir, "month", F.month(PICKUP))


PICKUP_MONTH_SQL = (f"SELECT {_NINE_SQL}, CAST(month(tpep_pickup_datetime) AS INT) AS month "
                    "FROM trip_records")


def pickup_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with the day of the month (1-31) of the pickup."""
    return _with(spark, data_dir, "day_of_month", F.dayofmonth(PICKUP))


PICKUP_DAY_OF_MONTH_SQL = (f"SELECT {_NINE_SQL}, CAST(day(tpep_pickup_datetime) AS INT) "
                           "AS day_of_month FROM trip_records")


def pickup_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with the weekday number of the pickup, 1 = Sunday ... 7 = Saturday."""
    return _with(spark, data_dir, "day", F.dayofweek(PICKUP))


PICKUP_DAY_OF_WEEK_SQL = (f"SELECT {_NINE_SQL}, CAST(dayofweek(tpep_pickup_datetime) + 1 AS INT) "
                          "AS day FROM trip_records")


def pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with the hour (0-23) of the pickup."""
    return _with(spark, data_dir, "hour", F.hour(PICKUP))


PICKUP_HOUR_SQL = (f"SELECT {_NINE_SQL}, CAST(hour(tpep_pickup_datetime) AS INT) AS hour "
                   "FROM trip_records")


def label_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with payment_type replaced in place by its label."""
    return _with(spark, data_dir, "payment_type", payment_label(F.col("payment_type")))


LABEL_PAYMENT_TYPE_SQL = """SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
  trip_distance, PULocationID, DOLocationID,
  CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' ELSE 'Others' END AS payment_type,
  tip_amount, total_amount FROM trip_records"""


def label_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with the pickup month and its season label as the job assigns it."""
    month = F.month(PICKUP)
    return _nine(spark, data_dir).withColumns({"month": month, "season": season_label(month)})


LABEL_SEASON_SQL = f"""SELECT {_NINE_SQL}, CAST(month(tpep_pickup_datetime) AS INT) AS month,
  CASE WHEN month(tpep_pickup_datetime) IN (12, 1, 2) THEN 'Winter'
       WHEN month(tpep_pickup_datetime) IN (3, 4, 5) THEN 'Spring'
       WHEN month(tpep_pickup_datetime) IN (6, 7, 8) THEN 'Autumn' ELSE 'Summer' END AS season
FROM trip_records"""


def label_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with the weekday name of the pickup."""
    return _with(spark, data_dir, "day", weekday_name(F.col(PICKUP)))


LABEL_WEEKDAY_SQL = f"SELECT {_NINE_SQL}, dayname(tpep_pickup_datetime) AS day FROM trip_records"


def scan_zones_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup stored as header CSV (seeded into a new folder), read back as text."""
    from fareline.plans import lake
    from fareline.session import fresh_dir
    path = fresh_dir(spark, "zone-lookup")
    lake.seed_zone_lookup(spark, _zones(spark, data_dir), path)
    return tables.read_zone_csv(spark, path)


SCAN_ZONES_CSV_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"
