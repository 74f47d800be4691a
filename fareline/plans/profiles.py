"""Zone demand profiles and per-trip anomaly scores."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.times import seconds_between
from fareline.operators.broadcast import bounded_broadcast
from fareline.schema import DROPOFF, PICKUP

HOURS_OF_WEEK = 168


def _total(arr):
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def zone_demand_clusters(valid: DataFrame, k: int = 6, min_trips: int = 1,
                         seed: int = 7) -> DataFrame:
    """Group pickup zones by the shape of their weekly demand profile (k-means).

    A zone's profile is its share of pickups in each of the 168 hours of the week, so
    zones group by when they are busy, not by how busy. Pickups are first counted per
    (zone, hour of week) with a partial aggregate; each zone's at most 168 counts are
    then folded into one dense vector, so the clustering input has one row per zone.
    """
    how = ((F.dayofweek(PICKUP) - 1) * 24 + F.hour(PICKUP)).alias("how")
    counts = (valid.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
              .groupBy(F.col("PULocationID").alias("location_id"), how)
              .agg(F.count(F.lit(1)).alias("c")))
    per_zone = counts.groupBy("location_id").agg(
        F.map_from_entries(F.collect_list(F.struct("how", "c"))).alias("_m"),
        F.sum("c").alias("trips")).where(F.col("trips") >= min_trips)
    slots = F.sequence(F.lit(0), F.lit(HOURS_OF_WEEK - 1))
    shares = F.transform(slots, lambda h: F.coalesce(F.element_at("_m", h), F.lit(0)).cast("double")
                         / F.col("trips"))
    data = per_zone.select("location_id", "trips", shares.alias("profile")).withColumn(
        "features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    weekend = F.filter(F.transform(slots, lambda h: F.when((h < 24) | (h >= 144),
                                                           F.col("profile")[h])),
                       lambda x: x.isNotNull())
    night = F.filter(F.transform(slots, lambda h: F.when((h % 24 >= 22) | (h % 24 < 6),
                                                         F.col("profile")[h])),
                     lambda x: x.isNotNull())
    return model.transform(data).select(
        "location_id", F.col("cluster").cast("int").alias("cluster"), "trips",
        _total(weekend).alias("weekend_share"), _total(night).alias("night_share"),
        (F.array_position("profile", F.array_max("profile")) - 1).cast("int")
        .alias("peak_hour_of_week"))


# The least spread that a zone's trips are taken to have, so that a small difference in a
# zone of near-equal trips is no anomaly: miles, seconds and dollars.
MIN_SPREAD = {"_dist": 0.5, "duration_s": 60.0, "_total": 1.0}


def _route_surprise(raw: DataFrame) -> DataFrame:
    """Per pair of zones: how many times halved its trips are against what the zones' own
    numbers of trips suggest (0 when there are as many or more).

    Counted per pair first, so the windows run over pairs, not trips.
    """
    pairs = (raw.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
             .groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("c")))
    trips = F.sum("c")
    expected = (trips.over(Window.partitionBy("PULocationID")) / trips.over(Window.partitionBy())
                * trips.over(Window.partitionBy("DOLocationID")))
    return pairs.select("PULocationID", "DOLocationID",
                        F.greatest(F.log2((expected + 1) / (F.col("c") + 1)), F.lit(0.0)).alias("route_z"))


def trip_anomaly_scores(raw: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Score every raw trip for how unusual its distance, duration, amounts and zones are.

    Distance, duration and total are compared with robust statistics (approximate
    median and interquartile range) of trips from the same pickup zone; each gives a
    robust z-score. ``route_z`` tells how rare the pair of zones is: at 6, it has 1/64 of the
    trips that the two zones suggest. The score is the largest of them, raised to
    ``threshold`` when a hard fault is present: missing or reversed times, a non-positive
    or NaN distance, a negative total, a total that disagrees with its parts, or no pickup
    zone. The statistics come from grouped aggregates and are joined back after a size check.
    """
    dur = seconds_between(F.col(PICKUP), F.col(DROPOFF)).cast("double")
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in (
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "congestion_surcharge", "airport_fee")), F.lit(0.0))
    rows = raw.withColumns({
        "duration_s": dur,
        "_dist": F.when(~F.isnan("trip_distance"), F.col("trip_distance")),
        "_total": F.when(~F.isnan("total_amount"), F.col("total_amount")),
    })
    q = [0.25, 0.5, 0.75]
    stats = rows.groupBy("PULocationID").agg(
        F.percentile_approx("_dist", q, 1000).alias("qd"),
        F.percentile_approx("duration_s", q, 1000).alias("qt"),
        F.percentile_approx("_total", q, 1000).alias("qa"))

    def z(value: str, qs: str):
        spread = (F.col(qs)[2] - F.col(qs)[0]) / 1.349
        return F.coalesce(F.abs(F.col(value) - F.col(qs)[1])
                          / F.greatest(spread, F.lit(MIN_SPREAD[value])), F.lit(0.0))

    scored = (rows.join(bounded_broadcast(stats), "PULocationID", "left")
              .join(bounded_broadcast(_route_surprise(raw)), ["PULocationID", "DOLocationID"], "left")).withColumns({
        "route_z": F.coalesce("route_z", F.lit(0.0)),
        "distance_z": z("_dist", "qd"), "duration_z": z("duration_s", "qt"),
        "amount_z": z("_total", "qa")})
    fault = (F.col(PICKUP).isNull() | F.col(DROPOFF).isNull()
             | (F.col(DROPOFF) < F.col(PICKUP))
             | ~F.coalesce((F.col("trip_distance") > 0) & ~F.isnan("trip_distance"), F.lit(False))
             | F.coalesce(F.col("total_amount") < 0, F.lit(False))
             | F.coalesce(F.abs(F.col("total_amount") - parts) > 0.01, F.lit(False))
             | F.col("PULocationID").isNull())
    score = F.greatest("distance_z", "duration_z", "amount_z", "route_z")
    score = F.when(fault, F.greatest(score, F.lit(threshold))).otherwise(score)
    return scored.select(
        "VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance",
        "total_amount", "source_year", "source_month", "duration_s", "distance_z", "duration_z",
        "amount_z", "route_z", fault.alias("hard_fault"), score.alias("anomaly_score"),
        (score >= threshold).alias("is_anomaly"))
