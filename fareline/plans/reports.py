"""A stored report of trips and revenue that is kept up to date from changed rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.plans import month_table
from fareline.plans.process import PROCESS_TRIPS_SQL
from fareline.plans.warehouse import LATEST_LOADS_VIEW
from fareline.schema import PICKUP, SOURCE_COLUMNS
from fareline.session import fresh_dir

KEYS = ["pickup_date", "pickup_location"]

#: The report is stored in parts, one for each calendar month of ``pickup_date``.
SCHEMA = StructType()
for _name, _type in {"pickup_date": "date", "pickup_location": "string", "trips": "long", "amount": "decimal(38,6)",
                     "not_numbers": "long", "source_year": "integer", "source_month": "integer"}.items():
    SCHEMA.add(_name, _type)
_SUMS = ["trips", "amount", "not_numbers"]


def _totals(trips: DataFrame, sign: int = 1) -> DataFrame:
    """What some trips add to the report, or take from it.

    Amounts are added up as decimals, so that taking a trip away leaves what was there before
    it came. An infinite amount or NaN can't be taken from a sum and is counted instead.
    """
    number = F.abs("total_amount") < float("inf")  # NaN is greater than all numbers
    return (trips.where(F.col(PICKUP).isNotNull()).groupBy(F.to_date(PICKUP).alias("pickup_date"), "pickup_location")
            .agg((sign * F.count("*")).alias("trips"),
                 (sign * F.coalesce(F.sum(F.when(number, F.col("total_amount")).cast("decimal(28,6)")), F.lit(0))).alias("amount"),
                 (sign * F.count_if(~number)).alias("not_numbers")))


def _shaped(totals: DataFrame) -> DataFrame:
    months = totals.withColumns({"source_year": F.year("pickup_date"), "source_month": F.month("pickup_date")})
    return months.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMA])


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in _SUMS])


def store_daily_report(trips: DataFrame, path: str) -> None:
    """Make the report of all ``trips`` at ``path``."""
    month_table.create(trips.sparkSession, path)
    refresh_daily_report(trips.limit(0), trips, path)


def refresh_daily_report(removed: DataFrame, added: DataFrame, path: str) -> None:
    """Bring the report at ``path`` up to date after trips were removed and others added.

    Both are reduced to one row for each date and zone before they meet, and only those that
    change reach the report. Months that hold one of them are written again, in one step;
    all others stay as they are. A row left without trips goes. Without changes nothing is written.
    """
    spark = added.sparkSession
    changes = _added_up(_totals(removed, -1).unionByName(_totals(added))).where(" or ".join(f"{c} <> 0" for c in _SUMS))
    folder = fresh_dir(spark, "report-changes")
    _shaped(changes).write.parquet(folder)
    changes = spark.read.schema(SCHEMA).parquet(folder)
    if changes.isEmpty():
        return
    months = changes.select(*SOURCE_COLUMNS).distinct()
    stored = month_table.read(spark, path, SCHEMA).join(months, SOURCE_COLUMNS, "left_semi")
    month_table.replace_months(_shaped(_added_up(stored.unionByName(changes)).where("trips > 0")), months, path)


def read_daily_report(spark: SparkSession, path: str) -> DataFrame:
    """``pickup_date``, ``pickup_location``, ``trips`` and ``revenue``; the latter is NaN if an amount is no number."""
    revenue = F.when(F.col("not_numbers") > 0, float("nan")).otherwise(F.col("amount").cast("double"))
    return month_table.read(spark, path, SCHEMA).select(*KEYS, "trips", revenue.alias("revenue"))


REFRESHED_DAILY_REPORT_SQL = f"""WITH {LATEST_LOADS_VIEW},
new AS ({PROCESS_TRIPS_SQL}),
trips AS (SELECT tpep_pickup_datetime, pickup_location, total_amount FROM latest
    WHERE (source_year, source_month) NOT IN (SELECT (source_year, source_month) FROM trip_records)
  UNION ALL SELECT tpep_pickup_datetime, pickup_location, total_amount FROM new)
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pickup_location, count(*) AS trips, sum(total_amount) AS revenue
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL"""
