"""Which trips to review next: the chance that a trip has a meter or fare fault."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.times import micros_between
from fareline.operators.broadcast import bounded_broadcast
from fareline.plans.zone_map import zone_positions
from fareline.schema import DROPOFF, PICKUP

#: Stands for a feature that a trip's missing values leave open; far from all others.
UNKNOWN = -20.0

FEATURES = ["detour", "pace", "fare_for_miles", "fare_for_trip", "tolls", "miles", "minutes"]


def _times(value: Column, usual: Column, least: float) -> Column:
    """By how many powers of e a value exceeds what is usual, both taken as ``least`` or more."""
    return F.ln(F.greatest(value, F.lit(least)) / F.greatest(usual, F.lit(least)))


def _usual(trips: DataFrame, label: str, by: list[str]) -> Column:
    """What ``label`` usually is for trips with the values ``by``: a line that outliers don't bend."""
    known = trips.select(label, *by).where(" and ".join(f"{c} between 0.01 and 1000" for c in (label, *by)))
    if known.isEmpty():
        return F.lit(None).cast("double")
    line = Pipeline(stages=[VectorAssembler(inputCols=by, outputCol="features"),
                            LinearRegression(labelCol=label, loss="huber", maxIter=50)]).fit(known).stages[-1]
    return sum((F.col(c) * float(k) for c, k in zip(by, line.coefficients, strict=True)), F.lit(float(line.intercept)))


def _measured(trips: DataFrame, earlier: Column) -> DataFrame:
    """Trips with ``FEATURES``; what is usual is learned from the ``earlier`` ones."""
    zones = bounded_broadcast(zone_positions(trips.where(earlier)))
    rows = trips.withColumns({
        "miles": F.when(F.col("trip_distance") < float("inf"), F.col("trip_distance")),
        "minutes": micros_between(F.col(PICKUP), F.col(DROPOFF)) / 60_000_000,
        "fare": F.abs("fare_amount"), "tolls": F.abs("tolls_amount")})
    past = rows.where(earlier)  # without the zones, which the lines don't need
    ends = [zones.select(F.col("location_id").alias(key), F.struct("x_miles", "y_miles").alias(role))
            for key, role in (("PULocationID", "start"), ("DOLocationID", "end"))]
    for end in ends:
        rows = rows.join(F.broadcast(end), end.columns[0], "left")
    apart = F.hypot(F.col("start.x_miles") - F.col("end.x_miles"), F.col("start.y_miles") - F.col("end.y_miles"))
    measured = rows.withColumns({
        "detour": _times(F.col("miles"), apart, 0.5),
        "pace": _times(F.col("minutes"), _usual(past, "minutes", ["miles"]), 1.0),
        "fare_for_miles": _times(F.col("fare"), _usual(past, "fare", ["miles"]), 1.0),
        "fare_for_trip": _times(F.col("fare"), _usual(past, "fare", ["miles", "minutes"]), 1.0)})
    # a comparison with null is no ratio: greatest() would skip the null
    needs = {"detour": ["miles", "start", "end"], "pace": ["miles", "minutes"], "fare_for_miles": ["miles", "fare"],
             "fare_for_trip": ["miles", "minutes", "fare"]}
    for name in FEATURES:
        known = F.lit(True)
        for c in needs.get(name, []):
            known = known & F.col(c).isNotNull()
        measured = measured.withColumn(f"f_{name}", F.when(known, F.nanvl(F.col(name), F.lit(UNKNOWN))))
    return measured.fillna(UNKNOWN, [f"f_{c}" for c in FEATURES])


def meter_fault_scores(trips: DataFrame, reviews: DataFrame, trained_on: str = "2022-10-01", trees: int = 200,
                       depth: int = 6, seed: int = 7) -> DataFrame:
    """``fault_probability`` of each trip whose source month is not before the date ``trained_on``.

    A forest learns from the verdicts that were given before that date on trips of earlier
    months. Its features tell how far distance, time and fare are from what is usual: for the
    two zones on a map drawn from earlier trips, and for the trip's own miles and minutes. Each
    tree sees other reviews, and a leaf needs several, so a few mistaken verdicts carry little
    weight. Missing values and NaN are features too, and refunds count by their amount. Without
    both verdicts to learn from, all trips get the share of faulty ones, or 0.
    """
    day = F.lit(trained_on).cast("date")
    earlier = F.make_date("source_year", "source_month", F.lit(1)) < day
    rows = _measured(trips, earlier)
    verdicts = reviews.where(F.col("reviewed_at") < day.cast("timestamp_ntz")).where("verdict is not null").select(
        "trip_id", (F.col("verdict") == "faulty").cast("double").alias("label"))
    # the forest reads them several times
    known = rows.where(earlier).join(verdicts, "trip_id").select("label", *[f"f_{c}" for c in FEATURES]).persist()
    later = rows.where(~earlier)
    share, kinds = known.agg(F.coalesce(F.avg("label"), F.lit(0.0)), F.count_distinct("label")).first()
    if kinds < 2:
        known.unpersist()
        return later.select("trip_id", F.lit(share).alias("fault_probability"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, maxBins=64, subsamplingRate=0.8, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=[f"f_{c}" for c in FEATURES], outputCol="features"), forest]).fit(known)
    known.unpersist()
    return model.transform(later).select("trip_id", vector_to_array("probability")[1].alias("fault_probability"))
