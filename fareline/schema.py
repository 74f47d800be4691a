"""Column names and types of the raw trip files, the cleaned trips and the analysis table."""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Every column of a raw monthly trip file in the current layout, in file order.
RAW_TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    (PICKUP, T.TimestampNTZType()),
    (DROPOFF, T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("source_year", T.IntegerType()),
    ("source_month", T.IntegerType()),
]
RAW_TRIP_COLUMNS = [name for name, _ in RAW_TRIP_FIELDS]
RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS])

# Columns that older file layouts lack; they load as null instead of failing.
OPTIONAL_RAW_COLUMNS = ("congestion_surcharge", "airport_fee")

# The nine columns the processing job keeps, in order.
TRIP_COLUMNS = [
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "tip_amount",
    "total_amount",
]

SOURCE_COLUMNS = ["source_year", "source_month"]

# The fifteen columns of a processed trip row, in order.
PROCESSED_COLUMNS = [
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "payment_type",
    "tip_amount",
    "total_amount",
    "pickup_location",
    "dropoff_location",
    "year",
    "month",
    "day_of_month",
    "day",
    "hour",
    "season",
]

# The analysis table: processed rows, their source month and the time of the load.
ANALYSIS_COLUMNS = PROCESSED_COLUMNS + SOURCE_COLUMNS + ["loaded_at"]

_TEXT_COLUMNS = {"payment_type", "pickup_location", "dropoff_location", "day", "season"}
_TIME_COLUMNS = {PICKUP, DROPOFF, "loaded_at"}
_DOUBLE_COLUMNS = {"passenger_count", "trip_distance", "tip_amount", "total_amount"}


def _analysis_type(column: str) -> T.DataType:
    if column in _TEXT_COLUMNS:
        return T.StringType()
    if column in _TIME_COLUMNS:
        return T.TimestampNTZType()
    return T.DoubleType() if column in _DOUBLE_COLUMNS else T.IntegerType()


ANALYSIS_SCHEMA = T.StructType([T.StructField(c, _analysis_type(c)) for c in ANALYSIS_COLUMNS])

# The zone lookup as stored: four text columns.
ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]
ZONE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ZONE_COLUMNS])
