"""How busy the fleet is: trips at the same time, waits for the next pickup, and rides to share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.times import epoch_micros, from_epoch_micros

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def _units(value: Column, size: int) -> Column:
    """Whole number of units, rounded down, without floating point."""
    return F.call_function("div", value - F.pmod(value, F.lit(size)), F.lit(size))


def _before(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)


def trips_under_way_by_hour(valid: DataFrame) -> DataFrame:
    """For each clock hour, the most trips under way at one instant, and how many on average.

    A trip counts from its pickup up to its drop-off, which must be later. Each gives a
    step up and a step down. Steps are added up by instant, then in order within their
    hour; what is under way when an hour begins comes from sums by hour and by day. So only
    the days, a row each, are ever ordered in one place. Hours without a step in them
    appear while trips are under way; others don't. Rows with a missing time count nothing.
    """
    times = valid.select(epoch_micros(F.col("tpep_pickup_datetime")).alias("up"),
                         epoch_micros(F.col("tpep_dropoff_datetime")).alias("down")).where("down > up")
    steps = (times.select(F.explode(F.array(F.struct(F.col("up").alias("at"), F.lit(1).alias("step")),
                                            F.struct(F.col("down").alias("at"), F.lit(-1).alias("step")))).alias("e"))
             .groupBy("e.at").agg(F.sum("e.step").alias("step")))
    steps = steps.withColumn("hour", _units(F.col("at"), _HOUR))
    level = F.sum("step").over(Window.partitionBy("hour").orderBy("at"))
    within = (F.col("hour") + 1) * _HOUR - F.col("at")
    hours = (steps.withColumn("level", level).groupBy("hour").agg(
        F.sum("step").alias("change"), F.max("level").alias("peak"), F.min("at").alias("first"),
        F.sum(F.col("step") * within).alias("time"))
        .withColumn("day", _units(F.col("hour"), 24))
        # until the hour's first step, what was under way before still is
        .withColumn("peak", F.when(F.col("first") > F.col("hour") * _HOUR, F.greatest("peak", F.lit(0))).otherwise(F.col("peak"))))

    by_day = Window.orderBy("day")
    days = hours.groupBy("day").agg(F.sum("change").alias("change"), F.min("hour").alias("start")).select(
        "day", F.coalesce(F.sum("change").over(_before(by_day)), F.lit(0)).alias("day_base"), F.lead("start").over(by_day).alias("next_day"))
    in_day = Window.partitionBy("day").orderBy("hour")
    placed = (hours.withColumn("base", F.coalesce(F.sum("change").over(_before(in_day)), F.lit(0)))
              .withColumn("next", F.lead("hour").over(in_day)).join(days, "day")
              .withColumn("base", F.col("base") + F.col("day_base"))
              .withColumn("next", F.coalesce("next", "next_day", F.col("hour") + 1)))
    left = F.col("base") + F.col("change")
    with_steps = placed.select("hour", (F.col("base") + F.col("peak")).alias("peak"), (F.col("base") * _HOUR + F.col("time")).alias("time"))
    without = (placed.where((left > 0) & (F.col("next") > F.col("hour") + 1))
               .select(F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), left.alias("peak"), (left * _HOUR).alias("time")))
    return with_steps.union(without).where("time > 0").select(
        from_epoch_micros(F.col("hour") * _HOUR).alias("hour_start"), F.col("peak").alias("peak_trips"),
        (F.col("time") / _HOUR).alias("avg_trips"))


def next_pickup_wait_by_zone(valid: DataFrame) -> DataFrame:
    """After drop-offs in a zone, how long until the next pickup there, by hour of the day.

    A drop-off later than its pickup waits for the earliest pickup in its zone at or after
    it. Events are put in order within each zone and day, and the first pickup of a later
    day is carried over from a table with a row for each zone and day, so a zone with most
    of the trips is many tasks' work. Returns ``location_id``, ``hour``, ``dropoffs``, ``waits``
    (those with a later pickup) and ``median_wait_s``, the lower median, null without waits.
    """
    pickup, dropoff = epoch_micros(F.col("tpep_pickup_datetime")), epoch_micros(F.col("tpep_dropoff_datetime"))
    events = valid.select(F.explode(F.array(
        F.struct(F.col("PULocationID").alias("zone"), pickup.alias("at"), F.lit(None).cast("int").alias("hour")),
        F.struct(F.when(dropoff > pickup, F.col("DOLocationID")).alias("zone"), dropoff.alias("at"), F.hour("tpep_dropoff_datetime").alias("hour")),
    )).alias("e")).select("e.*").where("zone is not null and at is not null")
    # equal events are one row with their number
    events = (events.groupBy("zone", "at", "hour").agg(F.count("*").alias("n"))
              .withColumn("day", _units(F.col("at"), _DAY)).withColumn("pickup", F.when(F.col("hour").isNull(), F.col("at"))))
    later = Window.partitionBy("zone", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = events.groupBy("zone", "day").agg(F.min("pickup").alias("first")).select(
        "zone", "day", F.min("first").over(_before(Window.partitionBy("zone").orderBy(F.desc("day")))).alias("carried"))
    waits = (events.withColumn("next", F.min("pickup").over(later)).where("hour is not null").join(days, ["zone", "day"])
             .select(F.col("zone").alias("location_id"), "hour", "n", (F.coalesce("next", "carried") - F.col("at")).alias("wait")))
    counted = waits.groupBy("location_id", "hour", "wait").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("location_id", "hour")
    met = F.when(F.col("wait").isNotNull(), F.col("n"))
    ranked = counted.select("location_id", "hour", "wait", "n", met.alias("met"), F.sum(met).over(group).alias("all"),
                            F.sum(met).over(group.orderBy(F.asc_nulls_last("wait"))).alias("upto"))
    return ranked.groupBy("location_id", "hour").agg(
        F.sum("n").alias("dropoffs"), F.coalesce(F.sum("met"), F.lit(0)).alias("waits"),
        (F.min(F.when(2 * F.col("upto") >= F.col("all"), F.col("wait"))) / 1_000_000).alias("median_wait_s"))


def ride_sharing_potential(valid: DataFrame, minutes: int = 10, party: int = 2) -> DataFrame:
    """Per pair of zones, how many pairs of trips could have shared a cab at best.

    Two trips can if their pickups are at most ``minutes`` apart and each has at most ``party``
    passengers. Trips of a route form runs in which no pause is longer than that, and a run
    gives half its trips in pairs. Runs are found within each day; only those that a run of
    the next or previous day may continue, at most two a day, are put in order by route.
    Exact repeats count once; trips without a pickup time or a zone don't count.
    """
    route, pause = ["PULocationID", "DOLocationID"], minutes * 60_000_000
    at = F.col("at")
    moments = (valid.where(F.col("tpep_pickup_datetime").isNotNull() & (F.col("passenger_count") <= party)).dropna(subset=route).distinct()
               .groupBy(*route, epoch_micros(F.col("tpep_pickup_datetime")).alias("at")).agg(F.count("*").alias("n"))
               .withColumn("day", _units(at, _DAY)))

    def runs(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy(start)
        new = F.coalesce((F.col(start) - F.lag(end).over(in_order) > pause).cast("int"), F.lit(1))
        return (rows.withColumn("new", new).withColumn("run", F.sum("new").over(in_order)).groupBy(*keys, "run")
                .agg(F.min(start).alias("first"), F.max(end).alias("last"), F.sum("n").alias("n")))

    in_days = runs(moments, [*route, "day"], "at", "at")
    may_go_on = (F.col("first") - F.col("day") * _DAY <= pause) | ((F.col("day") + 1) * _DAY - F.col("last") <= pause)
    whole = in_days.where(~may_go_on).select(*route, "n").union(runs(in_days.where(may_go_on).drop("run"), route, "first", "last").select(*route, "n"))
    return whole.groupBy(*route).agg(F.sum("n").alias("trips"), F.sum(F.call_function("div", F.col("n"), F.lit(2))).alias("shared_pairs"))


RIDE_SHARING_POTENTIAL_SQL = """WITH v AS (SELECT DISTINCT * FROM trip_records WHERE passenger_count <= 2 AND trip_distance > 0
  AND total_amount > 0 AND tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
o AS (SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS at, row_number() OVER w AS k, CASE WHEN tpep_pickup_datetime
    - lag(tpep_pickup_datetime) OVER w <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS new
  FROM v WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)),
r AS (SELECT *, sum(new) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY k) AS run FROM o),
c AS (SELECT PULocationID, DOLocationID, run, count(*) AS n FROM r GROUP BY ALL)
SELECT PULocationID, DOLocationID, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_pairs FROM c GROUP BY ALL"""


TRIPS_UNDER_WAY_BY_HOUR_SQL = """WITH t AS (SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM trip_records
  WHERE passenger_count IS NOT NULL AND trip_distance > 0 AND total_amount > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime),
h AS (SELECT unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start, a, b FROM t),
p AS (SELECT hour_start, greatest(a, hour_start) AS a, least(b, hour_start + INTERVAL 1 HOUR) AS b FROM h),
e AS (SELECT hour_start, a AS moment, 1 AS step FROM p UNION ALL SELECT hour_start, b, -1 FROM p),
s AS (SELECT hour_start, moment, sum(step) AS step FROM e GROUP BY hour_start, moment),
l AS (SELECT hour_start, sum(step) OVER (PARTITION BY hour_start ORDER BY moment) AS level FROM s)
SELECT hour_start, CAST(max(level) AS BIGINT) AS peak_trips,
  (SELECT sum(epoch_us(p.b) - epoch_us(p.a)) / 3600000000.0 FROM p WHERE p.hour_start = l.hour_start) AS avg_trips
FROM l GROUP BY hour_start"""

NEXT_PICKUP_WAIT_BY_ZONE_SQL = """WITH v AS (SELECT * FROM trip_records
  WHERE passenger_count IS NOT NULL AND trip_distance > 0 AND total_amount > 0),
p AS (SELECT DISTINCT PULocationID AS zone, tpep_pickup_datetime AS at FROM v WHERE tpep_pickup_datetime IS NOT NULL),
d AS (SELECT DOLocationID AS zone, tpep_dropoff_datetime AS at FROM v
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND DOLocationID IS NOT NULL),
w AS (SELECT d.zone, hour(d.at) AS hour, (epoch_us(p.at) - epoch_us(d.at)) / 1000000.0 AS wait
  FROM d ASOF LEFT JOIN p ON d.zone = p.zone AND d.at <= p.at)
SELECT zone AS location_id, CAST(hour AS INT) AS hour, count(*) AS dropoffs, count(wait) AS waits,
  CAST(quantile_disc(wait, 0.5) AS DOUBLE) AS median_wait_s
FROM w GROUP BY ALL"""
