"""Reading trip files and the zone lookup, and conforming trip layouts to one schema.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``; this is
how the job's inputs are laid out, and every ``(spark, data_dir)`` job reads from one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.times import wall_clock
from fareline.schema import OPTIONAL_RAW_COLUMNS, RAW_TRIP_FIELDS

TRIPS = "trip_records"
TRIPS_EARLY = "trip_records_early"
ZONES = "taxi_zones"
LOADED = "loaded_trips"
REQUESTS = "load_requests"
ATTEMPTS = "fetch_attempts"
METERED = "metered_trips"
REVIEWS = "trip_reviews"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trip_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read raw trip Parquet files with their own schema (no schema is imposed).

    Imposing a schema would turn a missing column into nulls; reading first and selecting
    by name makes a missing required column fail at analysis time instead.
    """
    return spark.read.parquet(*paths)


def conform_trips(raw: DataFrame, time_zone: str = "UTC",
                  columns: list[str] | None = None) -> DataFrame:
    """Cast a raw trip frame of any layout to the 21-column current layout, by name.

    Zoned (``timestamp``) times are read as wall-clock times in ``time_zone``; numeric
    columns of another width are cast; congestion_surcharge and airport_fee, which older
    layouts lack, become null. Any other missing column is an analysis error. ``columns``
    names those to keep, for files that don't carry all of them.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for name, dtype in RAW_TRIP_FIELDS:
        if columns is not None and name not in columns:
            continue
        if name not in types and name in OPTIONAL_RAW_COLUMNS:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        c = F.col(name)
        if isinstance(types.get(name), T.TimestampType):
            c = wall_clock(c, time_zone)
        cols.append(c.cast(dtype).alias(name))
    return raw.select(*cols)


def read_all_trips(spark: SparkSession, data_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Both raw layouts of a table folder, conformed and unioned by name."""
    current = conform_trips(read_table(spark, data_dir, TRIPS), time_zone)
    early = conform_trips(read_table(spark, data_dir, TRIPS_EARLY), time_zone)
    return current.unionByName(early)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup stored as CSV with a header row; every column is text.

    No schema inference and no null markers other than a field without quotes or text, so
    names such as "NA" and "None" stay names, and empty strings in quotes, line breaks and
    white space are kept.
    """
    return (spark.read.option("header", True)
            .option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8")
            .option("multiLine", True)
            .option("emptyValue", "").option("nullValue", "\x01")
            .csv(path))
