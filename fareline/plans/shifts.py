"""Dates on which a zone's daily demand moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.times import month_start, next_month_start
from fareline.schema import PICKUP


def level_stretches(counts: np.ndarray, min_days: int, penalty: float) -> list[int]:
    """First days of the stretches that a series of daily counts is best split into.

    The best split has the greatest sum of ``S * ln(S / L) - penalty`` over its stretches, with
    ``S`` trips in ``L`` days, ``L`` at least ``min_days``; of equal ones that with fewest
    stretches, then that with the earlier start where they first differ. Sums that differ
    by rounding alone are equal. The best splits of all tails are found from the last day back.
    """
    days = len(counts)
    upto = np.concatenate(([0], np.cumsum(counts))).astype(float)
    best, parts, following = np.full(days + 1, -np.inf), np.zeros(days + 1, dtype=int), np.full(days + 1, days)
    best[days] = 0.0
    for start in range(days - min_days, -1, -1):
        ends = np.arange(start + min_days, days + 1)
        trips = upto[ends] - upto[start]
        value = trips * np.log(np.maximum(trips, 1) / (ends - start)) - penalty + best[ends]
        top = value.max()
        equal = ends[value >= top - 1e-12 * (1 + abs(top))]
        chosen = equal[np.argmin(parts[equal])]
        best[start], parts[start], following[start] = value[chosen - ends[0]], parts[chosen] + 1, chosen
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def demand_level_shifts(raw: DataFrame, valid: DataFrame, min_days: int = 14, penalty: float = 10.0) -> DataFrame:
    """Stretches of days in which a zone's daily pickups keep one level.

    The days run from the first source month of ``raw`` to its last. Each zone with pickups
    in ``valid`` in that time gives one row a stretch: ``location_id``, ``start_date`` and
    ``end_date``, both included, ``trips`` and ``mean_trips`` a day. A stretch has at least
    ``min_days`` days, and ``penalty`` is what a further one must gain, see
    :func:`level_stretches`. Trips are counted by zone and day first, so a task gets one
    number for each day of a zone, however many trips it has. Without rows there are no stretches.
    """
    first, end = raw.agg(F.min(month_start(F.col("source_year"), F.col("source_month"))),
                         F.max(next_month_start(F.col("source_year"), F.col("source_month")))).first()
    span = (end - first).days if first else 0
    start_date = F.lit(str(first.date()) if first else None).cast("date")
    daily = (valid.select(F.col("PULocationID").alias("location_id"), F.date_diff(F.to_date(PICKUP), start_date).alias("day"))
             .where(F.col("location_id").isNotNull() & F.col("day").between(0, span - 1))
             .groupBy("location_id", "day").agg(F.count("*").alias("trips")))

    def split(zone: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(span, dtype=np.int64)
        counts[zone["day"]] = zone["trips"]
        starts = level_stretches(counts, min_days, penalty)
        return pd.DataFrame({"location_id": zone["location_id"].iloc[0], "first": starts, "next": [*starts[1:], span],
                             "trips": np.add.reduceat(counts, starts)})

    found = daily.groupBy("location_id").applyInPandas(split, "location_id long, first int, next int, trips long")
    return found.select("location_id", F.date_add(start_date, F.col("first")).alias("start_date"),
                        F.date_add(start_date, F.col("next") - 1).alias("end_date"), "trips",
                        (F.col("trips") / (F.col("next") - F.col("first"))).alias("mean_trips"))
