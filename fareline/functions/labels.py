"""Payment, weekday and season labels as native Spark expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment code -> label; every other code, and a missing one, is OTHER_PAYMENT.
PAYMENT_LABELS: Mapping[int, str] = {1: "Credit card", 2: "Cash"}
OTHER_PAYMENT = "Others"

# Weekday names in Spark's dayofweek order, 1 = Sunday ... 7 = Saturday.
WEEKDAY_NAMES: Sequence[str] = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# Season of each month as the processing job has always labelled it. Note that June to
# August is labelled "Autumn" and September to November "Summer"; the analysis table was
# built with these labels, so they are the default. CALENDAR_SEASONS is the corrected map.
JOB_SEASONS: Mapping[str, Sequence[int]] = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Autumn": (6, 7, 8),
}
JOB_DEFAULT_SEASON = "Summer"

CALENDAR_SEASONS: Mapping[str, Sequence[int]] = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
}
CALENDAR_DEFAULT_SEASON = "Autumn"


def payment_label(code: Column, labels: Mapping[int, str] = PAYMENT_LABELS,
                  other: str = OTHER_PAYMENT) -> Column:
    """Label of a payment code; unknown codes and null give ``other``."""
    expr = None
    for value, label in labels.items():
        expr = (F.when(code == value, label) if expr is None
                else expr.when(code == value, label))
    return F.lit(other) if expr is None else expr.otherwise(other)


def weekday_name(ts: Column, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Weekday name of a timestamp; null for a null timestamp."""
    return F.get(F.array(*[F.lit(n) for n in names]), F.dayofweek(ts) - 1)


def season_label(month: Column, seasons: Mapping[str, Sequence[int]] = JOB_SEASONS,
                 default: str = JOB_DEFAULT_SEASON) -> Column:
    """Season label of a month number; months not listed, and null, give ``default``."""
    expr = None
    for label, months in seasons.items():
        cond = month.isin(*months)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
