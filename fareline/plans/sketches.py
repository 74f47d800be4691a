"""Approximate answers that stay cheap at any scale, and the stratified sample.

Each estimate is a grouped aggregate over mergeable sketches (HyperLogLog++ and
Greenwald-Khanna quantile summaries): every task keeps one small sketch per group and
only the sketches are shuffled, so a hot group costs no more memory than a cold one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.schema import PICKUP, SOURCE_COLUMNS

ROUTE = ["PULocationID", "DOLocationID"]


def approx_distinct_routes_per_day(valid: DataFrame, method: str = "exact",
                                   rsd: float = 0.01) -> DataFrame:
    """Distinct (pickup, drop-off) zone-id routes per pickup date.

    Routes per day are bounded by the zone pairs, so by default the count is exact: a
    partial aggregate collapses each task's rows to distinct (date, route) keys, and a
    second aggregate counts them per date; nothing is gathered in one place. With
    ``method="hll"`` it is a HyperLogLog++ estimate with relative standard deviation
    ``rsd``, whose per-group memory is fixed; at a few dozen routes a day its hash
    collisions can cost one route, so the exact count is the default.
    """
    rows = valid.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull()
                       & F.col("DOLocationID").isNotNull())
    day = F.to_date(PICKUP).alias("pickup_date")
    if method == "hll":
        return (rows.groupBy(day)
                .agg(F.approx_count_distinct(F.xxhash64(*ROUTE), rsd=rsd)
                     .cast("double").alias("routes_estimate")))
    pairs = rows.select(day, *ROUTE).distinct()
    return pairs.groupBy("pickup_date").agg(
        F.count(F.lit(1)).cast("double").alias("routes_estimate"))


def approx_fare_quantiles_by_hour(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip count and estimated 50th, 90th and 99th percentile total per pickup hour.

    The rank error is at most about n / ``accuracy``.
    """
    rows = valid.where(F.col(PICKUP).isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(F.hour(PICKUP).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("hour", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def top_routes(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest zone-id routes with their trip counts.

    Routes are bounded by the zone-id space, so counting them exactly with a partial
    aggregate is as cheap as a sketch; the top ``k`` are then taken per task and merged
    (TakeOrderedAndProject), never sorting all routes in one place.
    """
    rows = valid.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    counts = rows.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("est_trips"))
    return counts.orderBy(F.col("est_trips").desc(), *ROUTE).limit(k)


def stratified_sample(df: DataFrame, fraction: float | Mapping[tuple, float] = 0.01,
                      seed: int = 42, row: Column | None = None, strata: tuple[str, ...] = tuple(SOURCE_COLUMNS)) -> DataFrame:
    """Bernoulli sample of each stratum: every row is kept independently.

    ``fraction`` is one rate for all strata or a mapping from stratum key (a tuple of
    ``strata`` values) to its rate; strata not listed are not sampled. A stratum of
    n rows yields fraction * n rows give or take a few standard deviations; no stratum
    is ever gathered in one place. ``row`` is a column that names each input row, such as
    a hash of its file and row number: the same seed then chooses the same rows however
    the input is split. Without it, the choice depends on the partitions.
    """
    if isinstance(fraction, Mapping):
        rate = None
        for key, value in fraction.items():
            cond = None
            for col, v in zip(strata, key):
                c = F.col(col) == v
                cond = c if cond is None else cond & c
            rate = F.when(cond, value) if rate is None else rate.when(cond, value)
        rate = F.lit(0.0) if rate is None else rate.otherwise(0.0)
    else:
        rate = F.lit(float(fraction))
    if row is None:
        return df.where(F.rand(seed) < rate)
    steps = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.lit(seed), row), F.lit(steps)) < rate * steps)
