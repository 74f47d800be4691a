"""Trips that two records describe with slightly different readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.times import epoch_micros
from fareline.schema import DROPOFF, PICKUP

#: What two records of one trip have in common, but for small differences.
READING = ["PULocationID", "DOLocationID", PICKUP, DROPOFF, "trip_distance"]

#: Length of a slice of time, in the greatest difference of two pickups. Longer slices have
#: fewer readings at their edges, and more to compare.
SLICE = 5


def double_recorded_trips(valid: DataFrame, seconds: int = 60, miles: float = 0.105) -> DataFrame:
    """Each trip row that another row also describes, with ``matches``, the number of those.

    Two rows match if they have the same zones, pickups and drop-offs at most ``seconds``
    apart, and distances that are equal or less than ``miles`` apart. NaN equals NaN; a row
    without a zone or a time matches none. Exact copies of a row match each other.

    A row meets the readings of its route whose pickups lie in the same slice of time, so a
    busy route is the work of many tasks; readings near the edge of a slice are copied to the
    next one. Those that are alone in their slice are left out early, and equal ones are
    counted as one, so copies of a row aren't compared with each other. Rows and readings are
    shuffled once, by route and slice, and every step takes place there.
    """
    micros = seconds * 1_000_000
    width = SLICE * micros
    route = ["PULocationID", "DOLocationID", "slice"]

    def slice_of(at: Column) -> Column:
        return F.call_function("div", at - F.pmod(at, F.lit(width)), F.lit(width))

    up, down = epoch_micros(F.col(PICKUP)), epoch_micros(F.col(DROPOFF))
    rows = (valid.dropna(subset=READING[:4]).withColumn("slice", slice_of(up))
            .withColumn("_row", F.monotonically_increasing_id()))
    others = (valid.select(*READING).dropna(subset=READING[:4])
              .select("PULocationID", "DOLocationID", up.alias("other_up"), down.alias("other_down"), F.col("trip_distance").alias("other_distance"),
                      F.explode(F.sequence(slice_of(up - micros), slice_of(up + micros))).alias("slice"))
              .withColumn("together", F.count("*").over(Window.partitionBy(*route))).where("together > 1")
              .groupBy(*route, "other_up", "other_down", "other_distance").agg(F.count("*").alias("n")))
    near = ((F.abs(up - F.col("other_up")) <= micros) & (F.abs(down - F.col("other_down")) <= micros)
            & ((F.col("trip_distance") == F.col("other_distance")) | (F.abs(F.col("trip_distance") - F.col("other_distance")) < miles)))
    same = (up == F.col("other_up")) & (down == F.col("other_down")) & (F.col("trip_distance") == F.col("other_distance"))
    # a row also meets its own reading: its copies count, the row itself doesn't
    return (rows.join(others, route).where(near).withColumn("meets", F.col("n") - F.when(same, 1).otherwise(0)).where("meets > 0")
            .groupBy(*route, "_row").agg(*[F.first(c).alias(c) for c in valid.columns if c not in route], F.sum("meets").alias("matches"))
            .select(*valid.columns, "matches"))


DOUBLE_RECORDED_TRIPS_SQL = """WITH v AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM trip_records
  WHERE passenger_count IS NOT NULL AND trip_distance > 0 AND total_amount > 0),
m AS (SELECT a.id, count(*) AS matches FROM v a JOIN v b ON a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID
    AND a.id <> b.id AND abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 60000000
    AND abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) <= 60000000
    AND (a.trip_distance = b.trip_distance OR abs(a.trip_distance - b.trip_distance) < 0.105)
  GROUP BY a.id)
SELECT v.* EXCLUDE (id), m.matches FROM v JOIN m ON v.id = m.id"""
