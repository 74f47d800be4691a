"""The raw lake: monthly raw trip rows partitioned by source month, and the zone lookup.

Landing rewrites exactly the months it lands (dynamic partition overwrite), so rerunning
a month replaces it and leaves every other month as it was.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.plans.process import DEFAULT_MONTHS, DEFAULT_YEARS, select_batches
from fareline.schema import RAW_TRIP_COLUMNS, SOURCE_COLUMNS, ZONE_COLUMNS
from fareline.sources.tables import read_zone_csv


def land_raw_months(raw: DataFrame, lake_path: str, years: str | Iterable[str] = DEFAULT_YEARS,
                    months: str | Iterable[str] = DEFAULT_MONTHS) -> list[tuple[int, int]]:
    """Store the requested months' raw rows, all columns, unchanged, in the lake.

    ``raw`` is the conformed union of every raw layout. Arguments are validated as for a
    backfill, and a requested month without rows is an error. Each task writes only the
    month folders of the rows it holds: raw files are monthly, so no shuffle is needed.
    Returns the landed batches.
    """
    selected, batches = select_batches(raw, years, months)
    (selected.select(*RAW_TRIP_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*SOURCE_COLUMNS)
     .parquet(lake_path))
    return batches


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The lake's rows with the 21 raw columns in file order (partition columns as int)."""
    df = spark.read.parquet(lake_path)
    return df.select(*[F.col(c).cast("int").alias(c) if c in SOURCE_COLUMNS else F.col(c)
                       for c in RAW_TRIP_COLUMNS])


#: What Spark's readers say of a lookup that isn't there, and of one that can't be unpacked.
_MISSING = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
_DAMAGED = ("ZipException", "EOFException", "incorrect header check", "MalformedInput", "not a gzip file")


def _lookup_state(spark: SparkSession, folder: str) -> str:
    """``readable``, ``damaged`` or ``missing``; a fault of the storage is raised, not judged."""
    try:
        stored = read_zone_csv(spark, folder)
        if set(ZONE_COLUMNS) <= set(stored.columns) and stored.limit(1).count() == 1:
            return "readable"
        return "damaged" if stored.columns else "missing"
    except Exception as exc:
        text = str(exc)
        if any(m in text for m in _MISSING):
            return "missing"
        if any(m in text for m in _DAMAGED):
            return "damaged"
        raise


def _lookup_folder(spark: SparkSession, path: str) -> tuple[str, bool]:
    """The folder with the readable copy, or the one to write it to, and whether it has one.

    A damaged copy is left alone; the next one lies in a folder of its own below it.
    """
    for number in itertools.count():
        folder = f"{path}/_copy-{number}" if number else path
        state = _lookup_state(spark, folder)
        if state != "damaged":
            return folder, state == "readable"


def has_zone_lookup(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a CSV lookup with the expected header and at least one row."""
    return _lookup_folder(spark, path)[1]


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The lookup that :func:`seed_zone_lookup` keeps at ``path``, as text."""
    return read_zone_csv(spark, _lookup_folder(spark, path)[0])


def seed_zone_lookup(spark: SparkSession, zones: DataFrame, path: str) -> bool:
    """Store the zone lookup at ``path`` as header CSV unless a readable copy is there.

    Returns True when this call wrote the lookup; :func:`read_zone_lookup` reads it. An existing readable copy is kept even
    if ``zones`` differs. An empty or damaged one counts as none, while a fault of the storage
    is an error, so that it never leads to a second copy. Every value is written with its white space, and quoted where
    it needs to be, so names such as "NA" or "None", padded and empty ones read back
    exactly; a null stays null. The lookup is a small fixed dimension, so it is written as a single file.
    """
    folder, known = _lookup_folder(spark, path)
    if known:
        return False
    (zones.select(*[F.col(c).cast("string") for c in ZONE_COLUMNS]).coalesce(1)
     .write.mode("append").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(folder))
    if not has_zone_lookup(spark, path):
        raise RuntimeError(f"the zone lookup at {path} is still unreadable after seeding")
    return True


def land_all_months(raw: DataFrame, lake_path: str) -> None:
    """Land every source month present in ``raw`` (replacing those months only)."""
    (raw.select(*RAW_TRIP_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*SOURCE_COLUMNS)
     .parquet(lake_path))


# What landing the default batches (2020-01, 2020-02) stores, stated in SQL.
LAND_RAW_MONTHS_SQL = """SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
  trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  congestion_surcharge, airport_fee, source_year, source_month
FROM trip_records WHERE source_year = 2020 AND source_month IN (1, 2)
UNION ALL
SELECT VendorID, timezone('UTC', tpep_pickup_datetime), timezone('UTC', tpep_dropoff_datetime),
  CAST(passenger_count AS DOUBLE), trip_distance, RatecodeID, store_and_fwd_flag, PULocationID,
  DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, NULL::DOUBLE, NULL::DOUBLE, source_year, source_month
FROM trip_records_early WHERE source_year = 2020 AND source_month IN (1, 2)"""

SEED_ZONE_LOOKUP_SQL = """SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"""
