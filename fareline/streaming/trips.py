"""Streaming loads and reports over the raw lake.

The raw lake (see ``fareline.plans.lake``) is a Parquet folder partitioned by source
month; a new monthly file is a new input file for these streams. Every job keeps a
checkpoint, so a stopped job resumes where it left off.

The stream tells which source months changed, and each job replaces those months whole
(see ``fareline.plans.month_table``). The result doesn't depend on how a month is split
into files, in which order files arrive, or how often a month is landed or a batch
repeated, and the jobs keep no state but their own tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.times import hour_start, month_start, next_month_start, plus_days, plus_hours
from fareline.operators.cleaning import rejection_reason, valid_trips
from fareline.plans import month_table
from fareline.plans.process import process_trips
from fareline.plans.quality import distinct_raw_trips
from fareline.schema import PICKUP, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA, SOURCE_COLUMNS, TRIP_COLUMNS

_SOURCE_FIELDS = [T.StructField(c, T.IntegerType()) for c in SOURCE_COLUMNS]
MONTH_HOUR_SCHEMA = T.StructType([
    *_SOURCE_FIELDS, T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("trips", T.LongType()), T.StructField("last_pickup", T.TimestampNTZType())])
ZONE_HOUR_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("PULocationID", T.LongType()),
    T.StructField("trips", T.LongType())])
ONWARD_SCHEMA = T.StructType([RAW_TRIP_SCHEMA[c] for c in TRIP_COLUMNS])
#: Trips set aside, with the reason.
REJECTED_SCHEMA = T.StructType([
    *[RAW_TRIP_SCHEMA[c] for c in TRIP_COLUMNS], *_SOURCE_FIELDS, T.StructField("reason", T.StringType())])


def _run(writer, available_now: bool = True):
    """Start a query; with ``available_now`` process all input present, then stop."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def follow_months(spark: SparkSession, lake_path: str, checkpoint: str,
                  replace: Callable[[DataFrame, DataFrame], None], available_now: bool = True):
    """Call ``replace(rows, months)`` for the source months whose files are new in the lake.

    ``rows`` are all rows that the lake now holds for those months. The stream itself
    reads only the months' folder names. A file that is gone by the time its batch runs
    was replaced by a newer one, which brings a batch of its own.
    """
    changed = (spark.readStream.schema(RAW_TRIP_SCHEMA).option("ignoreMissingFiles", True)
               .parquet(lake_path).select(*SOURCE_COLUMNS))

    def replace_changed(batch: DataFrame, batch_id: int) -> None:
        found = batch.distinct().collect()  # one row a month
        if not found:
            return
        session = batch.sparkSession
        in_batch = reduce(or_, [F.col("source_year").eqNullSafe(F.lit(r[0]))
                                & F.col("source_month").eqNullSafe(F.lit(r[1])) for r in found])
        lake = session.read.schema(RAW_TRIP_SCHEMA).parquet(lake_path).select(*RAW_TRIP_COLUMNS)
        months = session.createDataFrame(found, batch.schema)
        replace(lake.where(in_batch), months)

    writer = (changed.writeStream.foreachBatch(replace_changed)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def incremental_trip_load(spark: SparkSession, lake_path: str, zones: DataFrame, table_path: str,
                          checkpoint: str, available_now: bool = True):
    """Process arriving raw months into the analysis table, a month table.

    A month that is landed again replaces its earlier rows.
    """
    month_table.create(spark, table_path)

    def load(rows: DataFrame, months: DataFrame) -> None:
        month_table.replace_months(process_trips(rows, zones, keep=tuple(SOURCE_COLUMNS)),
                                   months, table_path)

    return follow_months(spark, lake_path, checkpoint, load, available_now)


def zone_hour_counts(spark: SparkSession, lake_path: str, table_path: str, checkpoint: str,
                     available_now: bool = True):
    """Keep valid pickups per (wall-clock hour, zone id) up to date as months arrive.

    The month table has a row for each source month, hour and zone. No row is too late: it
    counts in its hour, which :func:`read_zone_hour_counts` adds up over the months.
    """
    month_table.create(spark, table_path)

    def count(rows: DataFrame, months: DataFrame) -> None:
        counts = (valid_trips(rows).where(F.col(PICKUP).isNotNull())
                  .groupBy(*SOURCE_COLUMNS, hour_start(F.col(PICKUP)).alias("window_start"), "PULocationID")
                  .agg(F.count(F.lit(1)).alias("trips")))
        month_table.replace_months(counts, months, table_path)

    return follow_months(spark, lake_path, checkpoint, count, available_now)


def read_zone_hour_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Current pickup counts per (window_start, PULocationID)."""
    return (month_table.read(spark, table_path, ZONE_HOUR_SCHEMA).groupBy("window_start", "PULocationID")
            .agg(F.sum("trips").alias("trips")))


def _clock_fault() -> Column:
    """Why a pickup time can't belong to its source month's file, or null when it can."""
    start = month_start(F.col("source_year"), F.col("source_month"))
    end = next_month_start(F.col("source_year"), F.col("source_month"))
    return (F.when(F.col(PICKUP).isNull(), "pickup_missing")
            .when(start.isNull(), "source_month_missing")
            .when(F.col(PICKUP) < plus_days(start, -1), "pickup_before_month")
            .when(F.col(PICKUP) >= plus_days(end, 1), "pickup_after_month"))


def month_hour_counts(spark: SparkSession, lake_path: str, table_path: str, faults_path: str,
                      checkpoint: str, available_now: bool = True):
    """Keep valid pickups per source month and clock hour up to date as months arrive.

    Rows whose pickup lies more than a day outside their source month, or is missing, go
    to the month table ``faults_path`` with a reason. :func:`read_closed_hours` gives the
    hours that are closed.
    """
    month_table.create(spark, table_path)
    month_table.create(spark, faults_path)

    def count(rows: DataFrame, months: DataFrame) -> None:
        checked = valid_trips(rows).withColumn("reason", _clock_fault())
        month_table.replace_months(
            checked.where(F.col("reason").isNotNull()).select(*REJECTED_SCHEMA.names), months, faults_path)
        hours = (checked.where(F.col("reason").isNull())
                 .groupBy(*SOURCE_COLUMNS, hour_start(F.col(PICKUP)).alias("window_start"))
                 .agg(F.count(F.lit(1)).alias("trips"), F.max(PICKUP).alias("last_pickup")))
        month_table.replace_months(hours, months, table_path)

    return follow_months(spark, lake_path, checkpoint, count, available_now)


def read_closed_hours(spark: SparkSession, table_path: str, lateness_hours: int = 2) -> DataFrame:
    """Hourly pickups of the hours that are closed, with the trips that came too late.

    Months count as arriving in calendar order. Once a month is in, the watermark stands
    at its latest pickup, or at its end if that is earlier, less the lateness allowance.
    Hours that end by then are closed: rows of later months no longer change ``trips``
    and are counted in ``late_trips``. Hours that end after the last month's watermark
    are still open and left out.
    """
    counts = month_table.read(spark, table_path, MONTH_HOUR_SCHEMA)
    end = next_month_start(F.col("source_year"), F.col("source_month"))
    reached = counts.groupBy(*SOURCE_COLUMNS).agg(F.max("last_pickup").alias("last"))
    reached = reached.select(*SOURCE_COLUMNS, plus_hours(F.least("last", end), -lateness_hours).alias("mark"))
    # the window sorts one row a month
    so_far = Window.orderBy(*SOURCE_COLUMNS)
    marks = reached.select(
        *SOURCE_COLUMNS,
        F.max("mark").over(so_far.rowsBetween(Window.unboundedPreceding, -1)).alias("closed_before"),
        F.max("mark").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("closed_now"))
    late = F.coalesce(F.col("window_end") <= F.col("closed_before"), F.lit(False))
    return (counts.join(marks, SOURCE_COLUMNS)
            .withColumn("window_end", plus_hours(F.col("window_start"), 1))
            .where(F.col("window_end") <= F.col("closed_now"))
            .groupBy("window_start", "window_end")
            .agg(F.sum(F.when(late, 0).otherwise(F.col("trips"))).alias("trips"),
                 F.sum(F.when(late, F.col("trips")).otherwise(0)).alias("late_trips")))


def dedupe_trips(spark: SparkSession, lake_path: str, table_path: str, checkpoint: str,
                 available_now: bool = True):
    """Pass each distinct raw row on once, dropping exact copies, across restarts.

    The source month is part of a row, so all copies of a row belong to one month, and
    comparing the rows of the months that changed finds every copy.
    """
    month_table.create(spark, table_path)

    def keep_distinct(rows: DataFrame, months: DataFrame) -> None:
        month_table.replace_months(distinct_raw_trips(rows), months, table_path)

    return follow_months(spark, lake_path, checkpoint, keep_distinct, available_now)


def validate_and_route(spark: SparkSession, lake_path: str, onward_path: str, quarantine_path: str,
                       checkpoint: str, available_now: bool = True):
    """Send arriving rows that pass every cleaning rule onward and the others to quarantine.

    Both are month tables. Quarantined rows carry the first rule that they fail as ``reason``.
    """
    month_table.create(spark, onward_path)
    month_table.create(spark, quarantine_path)

    def route(rows: DataFrame, months: DataFrame) -> None:
        checked = rows.select(*TRIP_COLUMNS, *SOURCE_COLUMNS, rejection_reason().alias("reason"))
        month_table.replace_months(checked.where(F.col("reason").isNotNull()), months, quarantine_path)
        month_table.replace_months(checked.where(F.col("reason").isNull()).drop("reason"), months, onward_path)

    return follow_months(spark, lake_path, checkpoint, route, available_now)


# What the streams hold once all input has arrived, stated in SQL (DuckDB dialect).
INCREMENTAL_TRIP_LOAD_SQL = """WITH z AS (SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS id, Zone FROM taxi_zones)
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
FROM trip_records t LEFT JOIN z p ON t.PULocationID = p.id LEFT JOIN z d ON t.DOLocationID = d.id
WHERE t.passenger_count IS NOT NULL AND t.trip_distance > 0 AND t.total_amount > 0"""

STREAM_ZONE_HOUR_COUNTS_SQL = """SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start,
  PULocationID, count(*) AS trips
FROM trip_records WHERE passenger_count IS NOT NULL AND trip_distance > 0 AND total_amount > 0
  AND tpep_pickup_datetime IS NOT NULL GROUP BY ALL"""

STREAM_DEDUPE_TRIPS_SQL = """SELECT DISTINCT * FROM trip_records"""
