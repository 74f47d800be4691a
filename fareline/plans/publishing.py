"""Trip counts that are safe to publish, because no count stands for a few trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.keys import integer_or_null
from fareline.functions.times import hour_start
from fareline.operators.broadcast import bounded_broadcast
from fareline.schema import PICKUP

PLACES = ["pickup_place", "dropoff_place"]


def _assigned(cells: DataFrame, places: list[str], level_periods: dict[int, list[str]], least: int) -> DataFrame:
    """Give each cell the first level at which enough trips without a level share its group.

    A level's period is named together with the longer ones around it, the longest first, so
    that cells which lie together by places and the longest period serve every level.
    """
    for level, periods in level_periods.items():
        left = F.sum(F.when(F.col("level").isNull(), F.col("trips"))).over(Window.partitionBy(*places, *periods))
        cells = cells.withColumn("level", F.coalesce("level", F.when(left >= least, level)))
    return cells


def publishable_trip_counts(valid: DataFrame, zones: DataFrame, least: int = 10) -> DataFrame:
    """Count each trip at the finest place and time that at least ``least`` trips share.

    Levels are 1 zones and hour, 2 zones and date, 3 boroughs and hour, 4 boroughs and date, 5
    boroughs and month. Groups of ``least`` trips or more are published, and the trips of all
    others go on to the next level; those left at the end are not published. Exact repeats
    count once. Trips without a pickup time, or with a zone id that isn't in the lookup
    exactly once, are left out.

    Trips are added up by zone ids and hour, and what is left after level 2 by boroughs and
    hour, so no task orders the trips of a busy borough. One shuffle by names and date then
    serves the first two levels, and one by boroughs and month the others. Zones that share a
    name go by the least of their ids, so that names needn't travel with the cells.
    """
    known = (zones.select(integer_or_null(F.col("LocationID")).alias("id"), "Zone", "Borough").where("id is not null")
             .groupBy("id").agg(F.count("*").alias("n"), F.first("Zone").alias("zone"), F.first("Borough").alias("borough"))
             .where("n = 1").drop("n"))
    lookup = bounded_broadcast(known.withColumn("name_id", F.min("id").over(Window.partitionBy("zone"))))
    roles = {"from": "PULocationID", "to": "DOLocationID"}

    trips = valid.where(F.col(PICKUP).isNotNull()).distinct()
    cells = (trips.groupBy(*roles.values(), hour_start(F.col(PICKUP)).alias("hour"))
             .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("total"))
             .withColumn("day", F.to_date("hour")))
    for role, key in roles.items():
        cells = cells.join(lookup.select(F.col("id").alias(key), F.col("name_id").alias(f"{role}_name")), key)
    names = ["from_name", "to_name"]
    cells = cells.repartition(*names, "day").withColumn("level", F.lit(None).cast("int"))
    cells = _assigned(cells, names, {1: ["day", "hour"], 2: ["day"]}, least)

    for role, key in roles.items():
        cells = cells.join(lookup.select(F.col("id").alias(key), F.col("zone").alias(f"{role}_zone"), F.col("borough").alias(f"{role}_borough")), key)
    left = F.col("level").isNull()
    groups = (cells.groupBy("level", *[F.when(left, F.col(f"{role}_borough")).otherwise(F.col(f"{role}_zone")).alias(place)
                                       for role, place in zip(roles, PLACES, strict=True)],
                            F.when(F.col("level") == 2, F.col("day").cast("timestamp_ntz")).otherwise(F.col("hour")).alias("hour"))
              .agg(F.sum("trips").alias("trips"), F.sum("total").alias("total"))
              .withColumn("day", F.to_date("hour").cast("timestamp_ntz"))
              .withColumn("month", F.make_date(F.year("day"), F.month("day"), F.lit(1)).cast("timestamp_ntz"))
              .repartition(*PLACES, "month"))
    groups = _assigned(groups, PLACES, {3: ["month", "day", "hour"], 4: ["month", "day"], 5: ["month"]}, least)
    period = F.when(F.col("level") == 5, F.col("month")).when(F.col("level") == 4, F.col("day")).otherwise(F.col("hour"))
    return (groups.where(F.col("level").isNotNull()).groupBy("level", *PLACES, "month", period.alias("period_start"))
            .agg(F.sum("trips").alias("trips"), (F.sum("total") / F.sum("trips")).alias("mean_total")).drop("month"))


def _level_sql(level: int, places: str, period: str) -> str:
    """Groups of one level, and the trips that no group up to it has published."""
    return f"""g{level} AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY a{places}, b{places}, date_trunc('{period}', pickup)) AS n FROM r{level - 1}),
r{level} AS MATERIALIZED (SELECT * EXCLUDE (n) FROM g{level} WHERE n < 10),
p{level} AS (SELECT {level} AS level, a{places} AS pickup_place, b{places} AS dropoff_place,
  CAST(date_trunc('{period}', pickup) AS TIMESTAMP) AS period_start, count(*) AS trips, avg(total_amount) AS mean_total
  FROM g{level} WHERE n >= 10 GROUP BY ALL)"""


_LEVELS = [(1, "zone", "hour"), (2, "zone", "day"), (3, "borough", "hour"), (4, "borough", "day"), (5, "borough", "month")]

PUBLISHABLE_TRIP_COUNTS_SQL = f"""WITH z AS (SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS id, any_value(Zone) AS zone, any_value(Borough) AS borough
  FROM taxi_zones GROUP BY ALL HAVING count(*) = 1),
v AS (SELECT DISTINCT * FROM trip_records WHERE passenger_count IS NOT NULL AND trip_distance > 0 AND total_amount > 0
  AND tpep_pickup_datetime IS NOT NULL),
r0 AS MATERIALIZED (SELECT a.zone AS azone, b.zone AS bzone, a.borough AS aborough, b.borough AS bborough, tpep_pickup_datetime AS pickup, total_amount
  FROM v JOIN z a ON PULocationID = a.id JOIN z b ON DOLocationID = b.id),
{", ".join(_level_sql(*level) for level in _LEVELS)}
{" UNION ALL ".join(f"SELECT * FROM p{level[0]}" for level in _LEVELS)}"""
