"""Payment label and calendar columns of the pickup time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.labels import (
    JOB_DEFAULT_SEASON,
    JOB_SEASONS,
    payment_label,
    season_label,
    weekday_name,
)
from fareline.schema import PICKUP

CALENDAR_COLUMNS = ["year", "month", "day_of_month", "day", "hour", "season"]


def trip_features(trips: DataFrame, seasons: Mapping[str, Sequence[int]] = JOB_SEASONS,
                  default_season: str = JOB_DEFAULT_SEASON) -> DataFrame:
    """Label payment_type in place and append year, month, day_of_month, day, hour, season.

    The pickup time must be a wall-clock ``timestamp_ntz`` so the parts do not depend on
    the session time zone. All parts are null for a null pickup, whose season is the
    default label. One projection, so everything stays in generated code.
    """
    ts = F.col(PICKUP)
    month = F.month(ts)
    return trips.withColumns({
        "payment_type": payment_label(F.col("payment_type")),
        "year": F.year(ts),
        "month": month,
        "day_of_month": F.dayofmonth(ts),
        "day": weekday_name(ts),
        "hour": F.hour(ts),
        "season": season_label(month, seasons, default_season),
    })
