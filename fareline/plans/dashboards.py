"""Dashboard tables over valid raw trips and over processed trips.

Every report is a grouped aggregate: Spark computes partial aggregates inside each scan
task (map-side combine) and shuffles only one small row per group and task, so a zone
or month holding a third of all trips costs no more than any other. Windows and joins
run only on the already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.times import hour_start, micros_between
from fareline.operators.lookups import attach_boroughs
from fareline.operators.stats import lower_quantiles, mean_skip_nan, safe_ratio, sum_skip_nan
from fareline.plans.sql_views import ALL_TRIPS_VIEW, VALID_TRIPS_VIEW, processed_view
from fareline.functions.keys import integer_or_null
from fareline.schema import DROPOFF, PICKUP, SOURCE_COLUMNS

MONTH = SOURCE_COLUMNS


def _trips_col() -> F.Column:
    return F.count(F.lit(1)).alias("trips")


# ---------------------------------------------------------------- valid raw trips

def vendor_share_by_month(valid: DataFrame) -> DataFrame:
    """Each meter vendor's trips and share of the valid trips of its source month."""
    per_vendor = valid.groupBy(*MONTH, "VendorID").agg(_trips_col())
    month_total = F.sum("trips").over(Window.partitionBy(*MONTH))
    return per_vendor.select(*MONTH, "VendorID", "trips",
                             (F.col("trips") / month_total).alias("share"))


VENDOR_SHARE_BY_MONTH_SQL = f"""WITH {VALID_TRIPS_VIEW},
g AS (SELECT source_year, source_month, VendorID, count(*) AS trips FROM valid GROUP BY ALL)
SELECT source_year, source_month, VendorID, trips,
       trips / CAST(sum(trips) OVER (PARTITION BY source_year, source_month) AS DOUBLE) AS share
FROM g"""


def store_and_forward_rate(raw: DataFrame) -> DataFrame:
    """How often each vendor's records were held on the vehicle, per source month."""
    flag = F.col("store_and_fwd_flag")
    agg = raw.groupBy(*MONTH, "VendorID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(flag == "Y").alias("flagged_rows"),
        F.count_if(flag.isNull()).alias("unknown_rows"))
    return agg.withColumn("flagged_share", safe_ratio(
        F.col("flagged_rows"), F.col("n_rows") - F.col("unknown_rows")))


STORE_AND_FORWARD_RATE_SQL = """SELECT source_year, source_month, VendorID, count(*) AS n_rows,
  count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS flagged_rows,
  count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS unknown_rows,
  CASE WHEN count(store_and_fwd_flag) = 0 THEN NULL ELSE
    count(*) FILTER (WHERE store_and_fwd_flag = 'Y') / CAST(count(store_and_fwd_flag) AS DOUBLE) END
    AS flagged_share
FROM trip_records GROUP BY source_year, source_month, VendorID"""


def passenger_count_distribution(valid: DataFrame) -> DataFrame:
    """Valid trips per recorded passenger count, with the share of all valid trips."""
    per_count = valid.groupBy("passenger_count").agg(_trips_col())
    total = F.sum("trips").over(Window.partitionBy())
    return per_count.select("passenger_count", "trips", (F.col("trips") / total).alias("share"))


PASSENGER_COUNT_DISTRIBUTION_SQL = f"""WITH {VALID_TRIPS_VIEW},
g AS (SELECT passenger_count, count(*) AS trips FROM valid GROUP BY ALL)
SELECT passenger_count, trips, trips / CAST(sum(trips) OVER () AS DOUBLE) AS share FROM g"""

FARE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
              "improvement_surcharge", "congestion_surcharge", "airport_fee"]


def surcharge_totals_by_month(valid: DataFrame) -> DataFrame:
    """Trips and the total of every fare component per source month."""
    return valid.groupBy(*MONTH).agg(
        _trips_col(), *[F.sum(c).alias(f"sum_{c}") for c in FARE_PARTS + ["total_amount"]])


SURCHARGE_TOTALS_BY_MONTH_SQL = f"""WITH {VALID_TRIPS_VIEW}
SELECT source_year, source_month, count(*) AS trips,
  sum(fare_amount) AS sum_fare_amount, sum(extra) AS sum_extra, sum(mta_tax) AS sum_mta_tax,
  sum(tip_amount) AS sum_tip_amount, sum(tolls_amount) AS sum_tolls_amount,
  sum(improvement_surcharge) AS sum_improvement_surcharge,
  sum(congestion_surcharge) AS sum_congestion_surcharge, sum(airport_fee) AS sum_airport_fee,
  sum(total_amount) AS sum_total_amount
FROM valid GROUP BY source_year, source_month"""


def rate_code_mix(valid: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance (NaN skipped) per tariff code."""
    return valid.groupBy("RatecodeID").agg(
        _trips_col(), F.avg("fare_amount").alias("avg_fare"),
        mean_skip_nan(F.col("trip_distance")).alias("avg_distance"))


RATE_CODE_MIX_SQL = f"""WITH {VALID_TRIPS_VIEW}
SELECT RatecodeID, count(*) AS trips, avg(fare_amount) AS avg_fare,
  avg(trip_distance) FILTER (WHERE lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%') AS avg_distance
FROM valid GROUP BY RatecodeID"""


def route_travel_time_matrix(valid: DataFrame) -> DataFrame:
    """Trips, mean and exact median duration, and mean distance per zone-id pair.

    Only trips with both times, a drop-off after the pickup and both zone ids count.
    One scan: rows are counted per (pair, duration) with the distance sums alongside,
    a partial aggregate that shrinks a busy pair to its distinct durations; a running
    count over each pair's sorted durations then gives the median, and the same rows
    give the means.
    """
    pair = ["PULocationID", "DOLocationID"]
    dist = F.when(~F.isnan("trip_distance"), F.col("trip_distance"))
    timed = (valid.where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()
                         & (F.col(DROPOFF) > F.col(PICKUP))
                         & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
             .select(*pair, (micros_between(F.col(PICKUP), F.col(DROPOFF)) / 1e6).alias("d"),
                     dist.alias("_dist")))
    counted = timed.groupBy(*pair, "d").agg(
        F.count(F.lit(1)).alias("_c"), F.sum("_dist").alias("_ds"), F.count("_dist").alias("_dn"))
    ordered = Window.partitionBy(*pair).orderBy("d").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = counted.select(*pair, "d", "_c", "_ds", "_dn",
                            F.sum("_c").over(ordered).alias("_cum"),
                            F.sum("_c").over(Window.partitionBy(*pair)).alias("_n"))
    return ranked.groupBy(*pair).agg(
        F.sum("_c").alias("trips"),
        (F.sum(F.col("d") * F.col("_c")) / F.sum("_c")).alias("avg_duration_s"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_n"), F.col("d"))).alias("median_duration_s"),
        (F.sum("_ds") / F.sum("_dn")).alias("avg_distance"))


ROUTE_TRAVEL_TIME_MATRIX_SQL = f"""WITH {VALID_TRIPS_VIEW},
t AS (SELECT PULocationID, DOLocationID, trip_distance,
        epoch_us(tpep_dropoff_datetime) / 1e6 - epoch_us(tpep_pickup_datetime) / 1e6 AS d
      FROM valid WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND tpep_dropoff_datetime > tpep_pickup_datetime
        AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)
SELECT PULocationID, DOLocationID, count(*) AS trips, avg(d) AS avg_duration_s,
  quantile_disc(d, 0.5) AS median_duration_s,
  avg(trip_distance) FILTER (WHERE lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%') AS avg_distance
FROM t GROUP BY PULocationID, DOLocationID"""


def top_routes_per_pickup_borough(valid: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest zone-id routes starting in each pickup borough (null included)."""
    named = attach_boroughs(valid.select("PULocationID", "DOLocationID"), zones)
    counted = named.groupBy("pickup_borough", "PULocationID", "DOLocationID").agg(_trips_col())
    order = Window.partitionBy("pickup_borough").orderBy(
        F.col("trips").desc(), F.col("PULocationID").asc_nulls_last(),
        F.col("DOLocationID").asc_nulls_last())
    return (counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("pickup_borough", "rank", "PULocationID", "DOLocationID", "trips"))


TOP_ROUTES_PER_PICKUP_BOROUGH_SQL = f"""WITH {VALID_TRIPS_VIEW},
z AS (SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS id, Borough FROM taxi_zones),
g AS (SELECT z.Borough AS pickup_borough, v.PULocationID, v.DOLocationID, count(*) AS trips
      FROM valid v LEFT JOIN z ON v.PULocationID = z.id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY pickup_borough ORDER BY trips DESC,
        PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST) AS rank FROM g)
SELECT pickup_borough, CAST(rank AS INT) AS rank, PULocationID, DOLocationID, trips
FROM r WHERE rank <= 5"""


def borough_flow_matrix(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue between each pair of pickup and drop-off boroughs."""
    named = attach_boroughs(valid.select("PULocationID", "DOLocationID", "total_amount"), zones)
    return named.groupBy("pickup_borough", "dropoff_borough").agg(
        _trips_col(), F.sum("total_amount").alias("revenue"))


BOROUGH_FLOW_MATRIX_SQL = f"""WITH {VALID_TRIPS_VIEW},
z AS (SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS id, Borough FROM taxi_zones)
SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough, count(*) AS trips,
  sum(v.total_amount) AS revenue
FROM valid v LEFT JOIN z p ON v.PULocationID = p.id LEFT JOIN z d ON v.DOLocationID = d.id
GROUP BY ALL"""

AIRPORT_SERVICE_ZONE = "Airports"


def airport_trip_share(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Share and mean total of trips that start or end at an airport zone, per month."""
    airports = (zones.where(F.col("service_zone") == AIRPORT_SERVICE_ZONE)
                .select(integer_or_null(F.col("LocationID")).alias("_id")).distinct())
    flagged = valid.select(*MONTH, "total_amount", "PULocationID", "DOLocationID")
    for end in ("PULocationID", "DOLocationID"):
        flagged = flagged.join(airports.withColumnRenamed("_id", f"_at_{end}"), F.col(end) == F.col(f"_at_{end}"), "left")
    flagged = flagged.withColumn("_airport", F.coalesce("_at_PULocationID", "_at_DOLocationID").isNotNull())
    out = flagged.groupBy(*MONTH).agg(
        _trips_col(), F.count_if("_airport").alias("airport_trips"),
        F.avg(F.when(F.col("_airport"), F.col("total_amount"))).alias("avg_total_airport"),
        F.avg(F.when(~F.col("_airport"), F.col("total_amount"))).alias("avg_total_other"))
    return out.select(*MONTH, "trips", "airport_trips",
                      (F.col("airport_trips") / F.col("trips")).alias("airport_share"),
                      "avg_total_airport", "avg_total_other")


AIRPORT_TRIP_SHARE_SQL = f"""WITH {VALID_TRIPS_VIEW},
a AS (SELECT DISTINCT TRY_CAST(trim(LocationID) AS BIGINT) AS id FROM taxi_zones
      WHERE service_zone = 'Airports'),
f AS (SELECT source_year, source_month, total_amount,
        coalesce(PULocationID IN (SELECT id FROM a) OR DOLocationID IN (SELECT id FROM a), false) AS ap
      FROM valid)
SELECT source_year, source_month, count(*) AS trips, count(*) FILTER (WHERE ap) AS airport_trips,
  count(*) FILTER (WHERE ap) / CAST(count(*) AS DOUBLE) AS airport_share,
  avg(total_amount) FILTER (WHERE ap) AS avg_total_airport,
  avg(total_amount) FILTER (WHERE NOT ap) AS avg_total_other
FROM f GROUP BY ALL"""


def fare_per_mile_by_zone(valid: DataFrame) -> DataFrame:
    """Revenue per mile by pickup zone id (trips with a NaN distance left out)."""
    known = valid.where(~F.isnan("trip_distance"))
    agg = known.groupBy("PULocationID").agg(
        _trips_col(), F.sum("trip_distance").alias("miles"), F.sum("total_amount").alias("revenue"))
    return agg.withColumn("per_mile", safe_ratio(F.col("revenue"), F.col("miles")))


FARE_PER_MILE_BY_ZONE_SQL = f"""WITH {VALID_TRIPS_VIEW}
SELECT PULocationID, count(*) AS trips, sum(trip_distance) AS miles, sum(total_amount) AS revenue,
  sum(total_amount) / sum(trip_distance) AS per_mile
FROM valid WHERE lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%' GROUP BY PULocationID"""


def zone_hourly_demand(valid: DataFrame) -> DataFrame:
    """Valid pickups per zone id and wall-clock hour."""
    return (valid.where(F.col(PICKUP).isNotNull())
            .groupBy("PULocationID", hour_start(F.col(PICKUP)).alias("hour_start"))
            .agg(_trips_col()))


ZONE_HOURLY_DEMAND_SQL = f"""WITH {VALID_TRIPS_VIEW}
SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips
FROM valid WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL"""


def peak_hour_per_zone(valid: DataFrame) -> DataFrame:
    """For each pickup zone id, the busiest hour of day (ties: the earliest hour)."""
    per_hour = (valid.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
                .groupBy("PULocationID", F.hour(PICKUP).alias("hour")).agg(_trips_col()))
    zone = Window.partitionBy("PULocationID")
    order = zone.orderBy(F.col("trips").desc(), F.col("hour").asc())
    return (per_hour.select("PULocationID", "hour", "trips",
                            F.row_number().over(order).alias("_r"),
                            F.sum("trips").over(zone).alias("total_trips"))
            .where(F.col("_r") == 1)
            .select("PULocationID", F.col("hour").alias("peak_hour"),
                    F.col("trips").alias("peak_trips"), "total_trips"))


PEAK_HOUR_PER_ZONE_SQL = f"""WITH {VALID_TRIPS_VIEW},
g AS (SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INT) AS hour, count(*) AS trips
      FROM valid WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, hour) AS rn,
        sum(trips) OVER (PARTITION BY PULocationID) AS total_trips FROM g)
SELECT PULocationID, hour AS peak_hour, trips AS peak_trips, CAST(total_trips AS BIGINT) AS total_trips
FROM r WHERE rn = 1"""


def zone_revenue_rank(valid: DataFrame) -> DataFrame:
    """Pickup zone ids ranked by revenue (rounded to cents) within each source month."""
    agg = (valid.where(F.col("PULocationID").isNotNull())
           .groupBy(*MONTH, "PULocationID")
           .agg(F.round(F.sum("total_amount"), 2).alias("revenue")))
    order = Window.partitionBy(*MONTH).orderBy(F.col("revenue").desc())
    return agg.withColumn("revenue_rank", F.dense_rank().over(order))


ZONE_REVENUE_RANK_SQL = f"""WITH {VALID_TRIPS_VIEW},
g AS (SELECT source_year, source_month, PULocationID, round(sum(total_amount), 2) AS revenue
      FROM valid WHERE PULocationID IS NOT NULL GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY source_year, source_month ORDER BY revenue DESC)
  AS INT) AS revenue_rank FROM g"""


def intra_zone_trip_share(valid: DataFrame) -> DataFrame:
    """Share of each pickup zone's trips that end in the same zone."""
    agg = (valid.where(F.col("PULocationID").isNotNull()).groupBy("PULocationID")
           .agg(_trips_col(),
                F.count_if(F.coalesce(F.col("DOLocationID") == F.col("PULocationID"),
                                      F.lit(False))).alias("same_zone_trips")))
    return agg.withColumn("share", F.col("same_zone_trips") / F.col("trips"))


INTRA_ZONE_TRIP_SHARE_SQL = f"""WITH {VALID_TRIPS_VIEW}
SELECT PULocationID, count(*) AS trips,
  count(*) FILTER (WHERE DOLocationID = PULocationID) AS same_zone_trips,
  count(*) FILTER (WHERE DOLocationID = PULocationID) / CAST(count(*) AS DOUBLE) AS share
FROM valid WHERE PULocationID IS NOT NULL GROUP BY PULocationID"""


# ---------------------------------------------------------------- processed trips

def revenue_cube_borough_payment_season(processed: DataFrame) -> DataFrame:
    """Trips and revenue for all 8 grouping sets of (pickup_borough, payment_type, season).

    ``processed`` must carry ``pickup_borough``. grouping_id is 4 when the borough is
    rolled up, plus 2 for payment_type, plus 1 for season. Trips are summed per group
    first, so that only those few rows are copied for the subtotals.
    """
    keys = ["pickup_borough", "payment_type", "season"]
    groups = processed.groupBy(*keys).agg(_trips_col(), F.sum("total_amount").alias("revenue"))
    return groups.cube(*keys).agg(F.grouping_id().cast("int").alias("grouping_id"),
                                  F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))


REVENUE_CUBE_BOROUGH_PAYMENT_SEASON_SQL = f"""WITH {processed_view()}
SELECT pickup_borough, payment_type, season,
  CAST(grouping(pickup_borough, payment_type, season) AS INT) AS grouping_id,
  count(*) AS trips, sum(total_amount) AS revenue
FROM processed GROUP BY CUBE (pickup_borough, payment_type, season)"""


def trips_by_hour_weekday(processed: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance by weekday and hour of pickup (NaN skipped)."""
    return processed.groupBy("day", "hour").agg(
        _trips_col(), sum_skip_nan(F.col("total_amount")).alias("revenue"),
        mean_skip_nan(F.col("trip_distance")).alias("avg_distance"))


TRIPS_BY_HOUR_WEEKDAY_SQL = f"""WITH {processed_view()}
SELECT day, hour, count(*) AS trips,
  sum(total_amount) FILTER (WHERE lower(CAST(total_amount AS VARCHAR)) NOT LIKE '%nan%') AS revenue,
  avg(trip_distance) FILTER (WHERE lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%') AS avg_distance
FROM processed GROUP BY day, hour"""


def revenue_by_month_payment(processed: DataFrame) -> DataFrame:
    """Trips, revenue, tips and mean total per pickup month and payment label."""
    agg = processed.groupBy("year", "month", "payment_type").agg(
        _trips_col(), F.sum("total_amount").alias("revenue"), F.sum("tip_amount").alias("tips"))
    return agg.withColumn("avg_total", F.col("revenue") / F.col("trips"))


REVENUE_BY_MONTH_PAYMENT_SQL = f"""WITH {processed_view()}
SELECT year, month, payment_type, count(*) AS trips, sum(total_amount) AS revenue,
  sum(tip_amount) AS tips, sum(total_amount) / count(*) AS avg_total
FROM processed GROUP BY year, month, payment_type"""


def tip_rate_by_month(processed: DataFrame) -> DataFrame:
    """How much card-paying riders tip, per source month."""
    card = processed.where(F.col("payment_type") == "Credit card")
    agg = card.groupBy(*MONTH).agg(
        _trips_col(), F.sum("tip_amount").alias("tip_total"),
        F.sum(F.col("total_amount") - F.col("tip_amount")).alias("fare_total"),
        F.avg(F.when(F.col("tip_amount") > 0, 1.0).otherwise(0.0)).alias("tipped_share"))
    return agg.select(*MONTH, "trips", "tip_total", "fare_total",
                      safe_ratio(F.col("tip_total"), F.col("fare_total")).alias("tip_rate"),
                      "tipped_share")


TIP_RATE_BY_MONTH_SQL = f"""WITH {processed_view()}
SELECT source_year, source_month, count(*) AS trips, sum(tip_amount) AS tip_total,
  sum(total_amount - tip_amount) AS fare_total,
  CASE WHEN sum(total_amount - tip_amount) = 0 THEN NULL
       ELSE sum(tip_amount) / sum(total_amount - tip_amount) END AS tip_rate,
  avg(CASE WHEN tip_amount > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share
FROM processed WHERE payment_type = 'Credit card' GROUP BY source_year, source_month"""


def season_summary(processed: DataFrame) -> DataFrame:
    """Trips, revenue, mean tip and distinct pickup months per season label."""
    return processed.groupBy("season").agg(
        _trips_col(), F.sum("total_amount").alias("revenue"), F.avg("tip_amount").alias("avg_tip"),
        F.count_distinct("year", "month").alias("months"))


SEASON_SUMMARY_SQL = f"""WITH {processed_view()}
SELECT season, count(*) AS trips, sum(total_amount) AS revenue, avg(tip_amount) AS avg_tip,
  count(DISTINCT (year, month)) FILTER (WHERE year IS NOT NULL) AS months
FROM processed GROUP BY season"""


def avg_speed_by_hour(processed: DataFrame) -> DataFrame:
    """Mean travel speed by hour of pickup over trips with a positive duration."""
    timed = (processed.where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()
                             & (F.col(DROPOFF) > F.col(PICKUP)) & ~F.isnan("trip_distance"))
             .withColumn("_h", micros_between(F.col(PICKUP), F.col(DROPOFF)) / 3.6e9))
    agg = timed.groupBy("hour").agg(_trips_col(), F.sum("trip_distance").alias("miles"),
                                    F.sum("_h").alias("hours"))
    return agg.withColumn("mph", safe_ratio(F.col("miles"), F.col("hours")))


AVG_SPEED_BY_HOUR_SQL = f"""WITH {processed_view()},
t AS (SELECT hour, trip_distance,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3.6e9 AS h
      FROM processed WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND tpep_dropoff_datetime > tpep_pickup_datetime AND lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%')
SELECT hour, count(*) AS trips, sum(trip_distance) AS miles, sum(h) AS hours,
  sum(trip_distance) / sum(h) AS mph FROM t GROUP BY hour"""


def trip_duration_histogram(processed: DataFrame) -> DataFrame:
    """Trips and mean total per five-minute duration bucket (24: two hours or more)."""
    d = micros_between(F.col(PICKUP), F.col(DROPOFF))
    bucket = (F.when(d.isNull(), F.lit(None)).when(d < 0, -1).when(d >= 7200 * 1_000_000, 24)
              .otherwise(F.floor(d / 300_000_000)).cast("int"))
    return processed.groupBy(bucket.alias("bucket")).agg(
        _trips_col(), F.avg("total_amount").alias("avg_total"))


TRIP_DURATION_HISTOGRAM_SQL = f"""WITH {processed_view()},
t AS (SELECT total_amount, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS d
      FROM processed)
SELECT CAST(CASE WHEN d IS NULL THEN NULL WHEN d < 0 THEN -1 WHEN d >= 7200 THEN 24
  ELSE floor(d / 300) END AS INT) AS bucket, count(*) AS trips, avg(total_amount) AS avg_total
FROM t GROUP BY ALL"""


def daily_trips_rolling_week(processed: DataFrame) -> DataFrame:
    """Trips per pickup date and the trailing seven-day mean (missing dates count 0).

    Each day's count is sent to itself and the six following dates and summed there, in
    one more aggregate over the daily counts: no join, and no single-partition window
    over the whole calendar. Dates without trips of their own are dropped at the end.
    """
    daily = (processed.where(F.col(PICKUP).isNotNull())
             .groupBy(F.to_date(PICKUP).alias("_day")).agg(_trips_col()))
    spread = daily.select("_day", "trips", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k"))
    summed = spread.groupBy(F.date_add("_day", F.col("_k")).alias("pickup_date")).agg(
        F.sum(F.when(F.col("_k") == 0, F.col("trips"))).alias("trips"),
        F.sum("trips").alias("_week"))
    return (summed.where(F.col("trips").isNotNull())
            .select("pickup_date", "trips", (F.col("_week") / 7.0).alias("rolling_7d")))


DAILY_TRIPS_ROLLING_WEEK_SQL = f"""WITH {processed_view()},
d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
      FROM processed WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT a.pickup_date, a.trips,
  (SELECT sum(b.trips) FROM d b WHERE b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date)
    / 7.0 AS rolling_7d
FROM d a"""


def monthly_growth_yoy(processed: DataFrame) -> DataFrame:
    """Trips per pickup month against the same month one year earlier.

    Each month's count is sent to itself and, as the previous-year count, to the same
    month a year later; one more aggregate lines them up without a self join.
    """
    monthly = (processed.where(F.col(PICKUP).isNotNull())
               .groupBy("year", "month").agg(_trips_col()))
    both = monthly.select(F.explode(F.array(
        F.struct(F.col("year").alias("year"), F.col("trips").alias("now"),
                 F.lit(None).cast("bigint").alias("before")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("bigint").alias("now"),
                 F.col("trips").alias("before")))).alias("e"), "month")
    lined = both.groupBy("e.year", "month").agg(F.max("e.now").alias("trips"),
                                                F.max("e.before").alias("prev_year_trips"))
    return (lined.where(F.col("trips").isNotNull())
            .select("year", "month", "trips", "prev_year_trips",
                    (F.col("trips") / F.col("prev_year_trips") - 1).alias("growth")))


MONTHLY_GROWTH_YOY_SQL = f"""WITH {processed_view()},
m AS (SELECT year, month, count(*) AS trips FROM processed
      WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT a.year, a.month, a.trips, b.trips AS prev_year_trips,
  a.trips / CAST(b.trips AS DOUBLE) - 1 AS growth
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month"""


def cumulative_revenue_by_day(processed: DataFrame) -> DataFrame:
    """Revenue per pickup day and the running month-to-date revenue."""
    daily = (processed.where(F.col(PICKUP).isNotNull())
             .groupBy("year", "month", "day_of_month")
             .agg(F.sum("total_amount").alias("revenue")))
    to_date = Window.partitionBy("year", "month").orderBy("day_of_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("month_to_date", F.sum("revenue").over(to_date))


CUMULATIVE_REVENUE_BY_DAY_SQL = f"""WITH {processed_view()},
d AS (SELECT year, month, day_of_month, sum(total_amount) AS revenue FROM processed
      WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT *, sum(revenue) OVER (PARTITION BY year, month ORDER BY day_of_month
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date FROM d"""


def median_fare_by_hour(processed: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the trip total by hour of pickup.

    Processed trips always have a total, so the quantile pass's row count is the
    hour's trip count: one scan, one pre-aggregated sort per hour.
    """
    rows = processed.where(F.col(PICKUP).isNotNull())
    q = lower_quantiles(rows, ["hour"], "total_amount", {"median_total": 0.5, "p90_total": 0.9})
    return q.select("hour", F.col("n").alias("trips"), "median_total", "p90_total")


MEDIAN_FARE_BY_HOUR_SQL = f"""WITH {processed_view()}
SELECT hour, count(*) AS trips, quantile_disc(total_amount, 0.5) AS median_total,
  quantile_disc(total_amount, 0.9) AS p90_total
FROM processed WHERE tpep_pickup_datetime IS NOT NULL GROUP BY hour"""


def top_pickup_zones_per_month(processed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zone names in each source month (ties: code point order)."""
    counted = (processed.where(F.col("pickup_location").isNotNull())
               .groupBy(*MONTH, "pickup_location").agg(_trips_col()))
    order = Window.partitionBy(*MONTH).orderBy(F.col("trips").desc(), F.col("pickup_location"))
    return (counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(*MONTH, "rank", "pickup_location", "trips"))


TOP_PICKUP_ZONES_PER_MONTH_SQL = f"""WITH {processed_view()},
g AS (SELECT source_year, source_month, pickup_location, count(*) AS trips FROM processed
      WHERE pickup_location IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source_year, source_month
        ORDER BY trips DESC, pickup_location) AS rank FROM g)
SELECT source_year, source_month, CAST(rank AS INT) AS rank, pickup_location, trips
FROM r WHERE rank <= 10"""


def route_pair_volume(processed: DataFrame) -> DataFrame:
    """Trips, mean distance (NaN skipped) and mean total per zone-name pair."""
    return processed.groupBy("pickup_location", "dropoff_location").agg(
        _trips_col(), mean_skip_nan(F.col("trip_distance")).alias("avg_distance"),
        F.avg("total_amount").alias("avg_total"))


ROUTE_PAIR_VOLUME_SQL = f"""WITH {processed_view()}
SELECT pickup_location, dropoff_location, count(*) AS trips,
  avg(trip_distance) FILTER (WHERE lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%') AS avg_distance,
  avg(total_amount) AS avg_total
FROM processed GROUP BY pickup_location, dropoff_location"""


def yearly_summary(processed: DataFrame) -> DataFrame:
    """Trips, revenue, tips and distinct source months per pickup year."""
    return processed.groupBy("year").agg(
        _trips_col(), F.sum("total_amount").alias("revenue"), F.sum("tip_amount").alias("tips"),
        F.count_distinct(*MONTH).alias("source_months"))


YEARLY_SUMMARY_ALL_LAYOUTS_SQL = f"""WITH {ALL_TRIPS_VIEW},
{processed_view('all_trips')}
SELECT year, count(*) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips,
  count(DISTINCT (source_year, source_month)) AS source_months
FROM processed GROUP BY year"""


def zone_net_flow(valid: DataFrame) -> DataFrame:
    """Per zone id: valid pickups, drop-offs and net inflow (drop-offs minus pickups).

    Dispatch planning: zones with a large inflow end up with idle cabs. One scan emits
    each trip's two (zone, role) pairs and one aggregate counts both roles.
    """
    ends = F.explode(F.array(
        F.struct(F.col("PULocationID").alias("location_id"), F.lit(1).alias("pu"),
                 F.lit(0).alias("do")),
        F.struct(F.col("DOLocationID").alias("location_id"), F.lit(0).alias("pu"),
                 F.lit(1).alias("do"))))
    counted = (valid.select(ends.alias("e")).where(F.col("e.location_id").isNotNull())
               .groupBy(F.col("e.location_id").alias("location_id"))
               .agg(F.sum("e.pu").cast("bigint").alias("pickups"),
                    F.sum("e.do").cast("bigint").alias("dropoffs")))
    return counted.withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))


ZONE_NET_FLOW_SQL = f"""WITH {VALID_TRIPS_VIEW},
e AS (SELECT PULocationID AS location_id, 1 AS pu, 0 AS dr FROM valid
      UNION ALL SELECT DOLocationID, 0, 1 FROM valid)
SELECT location_id, CAST(sum(pu) AS BIGINT) AS pickups, CAST(sum(dr) AS BIGINT) AS dropoffs,
  CAST(sum(dr) - sum(pu) AS BIGINT) AS net_inflow
FROM e WHERE location_id IS NOT NULL GROUP BY location_id"""


def trip_distance_distribution(valid: DataFrame) -> DataFrame:
    """Valid trips per whole-mile distance bucket (bucket b holds b <= miles < b + 1).

    NaN distances get bucket -1, so meter faults stay visible instead of vanishing from
    the chart.
    """
    d = F.col("trip_distance")
    bucket = F.when(F.isnan(d), F.lit(-1)).otherwise(F.floor(d)).cast("bigint")
    return valid.groupBy(bucket.alias("bucket")).agg(
        _trips_col(), F.avg("total_amount").alias("avg_total"))


TRIP_DISTANCE_DISTRIBUTION_SQL = f"""WITH {VALID_TRIPS_VIEW}
SELECT CAST(CASE WHEN lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan%' THEN -1
  ELSE floor(trip_distance) END AS BIGINT) AS bucket,
  count(*) AS trips, avg(total_amount) AS avg_total
FROM valid GROUP BY ALL"""
