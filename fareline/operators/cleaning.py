"""The three cleaning rules of the processing job, and the rows they reject.

A trip is valid when its passenger count is present and its distance and total are
positive. Null fails a test. NaN passes, since Spark orders NaN above every number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.schema import SOURCE_COLUMNS, TRIP_COLUMNS

# Rejection reasons, in the order the rules are applied.
REASON_PASSENGER = "passenger_count_null"
REASON_DISTANCE = "trip_distance_not_positive"
REASON_TOTAL = "total_amount_not_positive"


def positive_or_nan(c: Column) -> Column:
    """``c > 0`` with NaN passing and null failing.

    ``NaN > 0`` is already true in Spark, but Parquet row-group statistics ignore NaN, so
    a pushed-down ``c > 0`` may skip a row group holding only NaN and non-positive values.
    The explicit ``isnan`` keeps this test out of the Parquet filter and keeps those rows.
    """
    return (c > 0) | F.isnan(c)


def passenger_present() -> Column:
    return F.col("passenger_count").isNotNull()


def valid_trip() -> Column:
    """The job's validity test over raw or cleaned trip rows (null counts as false)."""
    return F.coalesce(
        passenger_present()
        & positive_or_nan(F.col("trip_distance"))
        & positive_or_nan(F.col("total_amount")),
        F.lit(False),
    )


def rejection_reason() -> Column:
    """The first rule a row fails, or null when it passes all three."""
    return (
        F.when(F.col("passenger_count").isNull(), REASON_PASSENGER)
        .when(~F.coalesce(positive_or_nan(F.col("trip_distance")), F.lit(False)), REASON_DISTANCE)
        .when(~F.coalesce(positive_or_nan(F.col("total_amount")), F.lit(False)), REASON_TOTAL)
    )


def _present() -> Column:
    # Null tests are safe to push into the Parquet scan; they prune row groups by null count.
    return (F.col("passenger_count").isNotNull() & F.col("trip_distance").isNotNull()
            & F.col("total_amount").isNotNull())


def valid_trips(raw: DataFrame) -> DataFrame:
    """Raw rows, all columns kept, that pass the three rules."""
    return raw.where(_present()).where(valid_trip())


def clean_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the nine trip columns, by name and in order, and drop invalid trips.

    ``keep`` names extra columns to carry along after the nine, such as the source month.
    A missing required column is an analysis error. Zero or negative passenger counts,
    negative tips, odd times and repeated rows all stay. Idempotent.
    """
    return raw.select(*TRIP_COLUMNS, *keep).where(_present()).where(valid_trip())


def quarantine_trips(raw: DataFrame) -> DataFrame:
    """The rows :func:`clean_trips` drops: nine columns, source month and the failed rule."""
    return (raw.select(*TRIP_COLUMNS, *SOURCE_COLUMNS)
            .withColumn("reason", rejection_reason())
            .where(F.col("reason").isNotNull()))


def split_by_validity(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept nine-column rows, rejected rows with reason); together they hold every row once."""
    return clean_trips(raw), quarantine_trips(raw)
