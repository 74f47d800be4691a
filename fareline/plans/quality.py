"""Data-quality reports over raw trips and the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.keys import integer_or_null, strip_ws
from fareline.functions.times import micros_between, month_start, next_month_start
from fareline.operators.broadcast import bounded_broadcast
from fareline.operators.cleaning import (
    REASON_DISTANCE,
    REASON_PASSENGER,
    REASON_TOTAL,
    rejection_reason,
)
from fareline.operators.parts import gathered
from fareline.plans.dashboards import FARE_PARTS
from fareline.plans.sql_views import VALID_TRIPS_VIEW
from fareline.schema import DROPOFF, PICKUP, RAW_TRIP_COLUMNS, SOURCE_COLUMNS

MONTH = SOURCE_COLUMNS
_DAY_US = 86_400 * 1_000_000


def trip_time_anomalies(raw: DataFrame) -> DataFrame:
    """Per source month: rows with missing, reversed, zero-length, over-long or stray times."""
    pu, do = F.col(PICKUP), F.col(DROPOFF)
    both = pu.isNotNull() & do.isNotNull()
    start = month_start(F.col("source_year"), F.col("source_month"))
    end = next_month_start(F.col("source_year"), F.col("source_month"))
    return raw.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(pu.isNull()).alias("null_pickup"),
        F.count_if(do.isNull()).alias("null_dropoff"),
        F.count_if(both & (do < pu)).alias("dropoff_before_pickup"),
        F.count_if(both & (do == pu)).alias("zero_duration"),
        F.count_if(both & (micros_between(pu, do) > _DAY_US)).alias("over_one_day"),
        F.count_if(pu < start).alias("pickup_before_month"),
        F.count_if(pu >= end).alias("pickup_after_month"))


TRIP_TIME_ANOMALIES_SQL = """WITH t AS (SELECT *, make_timestamp(source_year, source_month, 1, 0, 0, 0) AS ms
  FROM trip_records)
SELECT source_year, source_month, count(*) AS n_rows,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
  count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_dropoff,
  count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
  count(*) FILTER (WHERE tpep_dropoff_datetime = tpep_pickup_datetime) AS zero_duration,
  count(*) FILTER (WHERE tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 1 DAY) AS over_one_day,
  count(*) FILTER (WHERE tpep_pickup_datetime < ms) AS pickup_before_month,
  count(*) FILTER (WHERE tpep_pickup_datetime >= ms + INTERVAL 1 MONTH) AS pickup_after_month
FROM t GROUP BY source_year, source_month"""


def row_copies(raw: DataFrame) -> DataFrame:
    """Each distinct raw row (all columns) with its number of copies.

    Grouping compares null equal to null and NaN equal to NaN. Most rows have no copy, and a
    task keeps all that differ in memory, so rows are first gathered in parts of moderate
    size. All copies of a row meet in one task, which keeps one of them and its count.
    """
    return gathered(raw, *raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_rows_by_month(raw: DataFrame) -> DataFrame:
    """Per source month: rows, distinct rows, extra copies and the largest copy count."""
    copies = row_copies(raw.select(*RAW_TRIP_COLUMNS))
    agg = copies.groupBy(*MONTH).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_copies").alias("max_copies"))
    return agg.select(*MONTH, "n_rows", "distinct_rows",
                      (F.col("n_rows") - F.col("distinct_rows")).alias("extra_copies"),
                      "max_copies")


def distinct_raw_trips(raw: DataFrame) -> DataFrame:
    """Each distinct raw row once, all 21 columns unchanged."""
    return raw.select(*RAW_TRIP_COLUMNS).distinct()


def unmatched_zone_ids(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids of valid trips, by role, that no lookup row names; null ids included.

    One scan emits each trip's two (role, id) pairs, a partial aggregate counts them
    (a few hundred rows), and only those counts meet the lookup, in an anti join against
    its distinct integer ids, broadcast after a size check.
    """
    known = bounded_broadcast(
        zones.select(integer_or_null(F.col("LocationID")).alias("location_id"))
        .where(F.col("location_id").isNotNull()).distinct())
    roles = F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id"))))
    counted = (valid.select(roles.alias("r")).select("r.role", "r.location_id")
               .groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips")))
    return counted.join(known, on="location_id", how="left_anti").select(
        "role", "location_id", "trips")


UNMATCHED_ZONE_IDS_SQL = f"""WITH {VALID_TRIPS_VIEW},
z AS (SELECT DISTINCT TRY_CAST(trim(LocationID) AS BIGINT) AS id FROM taxi_zones),
u AS (SELECT 'pickup' AS role, PULocationID AS location_id FROM valid
      UNION ALL SELECT 'dropoff', DOLocationID FROM valid)
SELECT role, location_id, count(*) AS trips FROM u
WHERE location_id IS NULL OR location_id NOT IN (SELECT id FROM z WHERE id IS NOT NULL)
GROUP BY role, location_id"""


def _name_key(zone) -> F.Column:
    return F.lower(strip_ws(zone))


def _number_text(digits) -> F.Column:
    """An integer of any length as text, so that equal numbers are equal texts."""
    plain = F.regexp_replace(digits, "^[+-]?0*(?=[0-9])", "")
    return F.when(digits.startswith("-") & (plain != "0"), F.concat(F.lit("-"), plain)).otherwise(plain)


def zone_lookup_validation(zones: DataFrame) -> DataFrame:
    """One row per (LocationID as stored, issue) for each problem of the lookup."""
    lid = F.col("LocationID")
    z = zones.select("LocationID", "Zone", "service_zone",
                     F.when(strip_ws(lid).rlike(r"^[+-]?[0-9]+$"), _number_text(strip_ws(lid))).alias("_id"),
                     _name_key(F.col("Zone")).alias("_name"))
    id_counts = (z.where(F.col("_id").isNotNull()).groupBy("_id")
                 .agg(F.count(F.lit(1)).alias("_id_rows")))
    name_counts = (z.where(F.col("_name").isNotNull()).groupBy("_name")
                   .agg(F.count(F.lit(1)).alias("_name_rows")))
    j = (z.join(id_counts, on="_id", how="left").join(name_counts, on="_name", how="left"))
    issues = F.array(
        F.when(F.col("_id").isNull(), F.lit("id_not_integer")),
        F.when(F.col("_id_rows") > 1, F.lit("duplicate_id")),
        F.when(F.col("Zone").isNull(), F.lit("zone_null")),
        F.when(F.col("service_zone").isNull(), F.lit("service_zone_null")),
        F.when(F.col("Zone").rlike(r"^\s|\s$"), F.lit("zone_white_space")),
        F.when(F.col("_name_rows") > 1, F.lit("shared_name")),
    )
    return (j.select("LocationID", F.explode(issues).alias("issue"))
            .where(F.col("issue").isNotNull()).distinct())


ZONE_LOOKUP_VALIDATION_SQL = """WITH z AS (SELECT LocationID, Zone, service_zone,
    CASE WHEN regexp_full_match(regexp_replace(LocationID, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
      THEN CAST(regexp_replace(LocationID, '^\\s+|\\s+$', '', 'g') AS HUGEINT) END AS id,
    lower(regexp_replace(Zone, '^\\s+|\\s+$', '', 'g')) AS nk FROM taxi_zones),
i AS (SELECT id, count(*) AS c FROM z WHERE id IS NOT NULL GROUP BY id),
n AS (SELECT nk, count(*) AS c FROM z WHERE nk IS NOT NULL GROUP BY nk),
issues AS (
  SELECT LocationID, 'id_not_integer' AS issue FROM z WHERE id IS NULL
  UNION ALL SELECT LocationID, 'duplicate_id' FROM z JOIN i USING (id) WHERE i.c > 1
  UNION ALL SELECT LocationID, 'zone_null' FROM z WHERE Zone IS NULL
  UNION ALL SELECT LocationID, 'service_zone_null' FROM z WHERE service_zone IS NULL
  UNION ALL SELECT LocationID, 'zone_white_space' FROM z
    WHERE regexp_matches(Zone, '^\\s|\\s$')
  UNION ALL SELECT LocationID, 'shared_name' FROM z JOIN n USING (nk) WHERE n.c > 1)
SELECT DISTINCT LocationID, issue FROM issues"""


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """Zone names (trimmed, case-folded) held by two or more lookup rows, with their ids."""
    named = zones.select(_name_key(F.col("Zone")).alias("name_key"),
                         integer_or_null(F.col("LocationID")).alias("_id")
                         ).where(F.col("name_key").isNotNull())
    return (named.groupBy("name_key")
            .agg(F.sort_array(F.collect_list("_id")).alias("location_ids"),
                 F.count(F.lit(1)).alias("n_ids"))
            .where(F.col("n_ids") >= 2))


ZONE_NAME_COLLISIONS_SQL = """WITH z AS (SELECT lower(regexp_replace(Zone, '^\\s+|\\s+$', '', 'g')) AS name_key,
    TRY_CAST(trim(LocationID) AS BIGINT) AS id FROM taxi_zones WHERE Zone IS NOT NULL)
SELECT name_key, list_sort(list(id) FILTER (WHERE id IS NOT NULL)) AS location_ids,
  count(*) AS n_ids FROM z GROUP BY name_key HAVING count(*) >= 2"""


def amount_consistency_check(raw: DataFrame) -> DataFrame:
    """Per source month: rows whose total differs from the sum of its parts by over a cent."""
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in FARE_PARTS), F.lit(0.0))
    gap = F.col("total_amount") - parts
    off = F.abs(gap) > 0.01
    return (raw.where(F.col("total_amount").isNotNull()).groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(off).alias("mismatched"),
        F.sum(F.when(off, gap)).alias("mismatch_sum")))


AMOUNT_CONSISTENCY_CHECK_SQL = """WITH t AS (SELECT source_year, source_month,
    total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
      + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
      + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0)) AS gap
  FROM trip_records WHERE total_amount IS NOT NULL)
SELECT source_year, source_month, count(*) AS n_rows,
  count(*) FILTER (WHERE abs(gap) > 0.01) AS mismatched,
  sum(gap) FILTER (WHERE abs(gap) > 0.01) AS mismatch_sum
FROM t GROUP BY source_year, source_month"""


def negative_amount_report(raw: DataFrame) -> DataFrame:
    """Refunds and disputes: rows with a negative total, by source month and payment code."""
    return (raw.where(F.col("total_amount") < 0).groupBy(*MONTH, "payment_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("total_amount").alias("total"),
        F.sum("tip_amount").alias("tips")))


NEGATIVE_AMOUNT_REPORT_SQL = """SELECT source_year, source_month, payment_type, count(*) AS n_rows,
  sum(total_amount) AS total, sum(tip_amount) AS tips
FROM trip_records WHERE total_amount < 0 GROUP BY ALL"""


def reject_counts_per_rule(raw: DataFrame) -> DataFrame:
    """Per source month: input rows, rows each cleaning rule removes in turn, and kept rows."""
    reason = rejection_reason()
    agg = raw.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(reason == REASON_PASSENGER).alias("dropped_passenger"),
        F.count_if(reason == REASON_DISTANCE).alias("dropped_distance"),
        F.count_if(reason == REASON_TOTAL).alias("dropped_total"))
    return agg.withColumn("kept", F.col("input_rows") - F.col("dropped_passenger")
                          - F.col("dropped_distance") - F.col("dropped_total"))


REJECT_COUNTS_PER_RULE_SQL = """SELECT source_year, source_month, count(*) AS input_rows,
  count(*) FILTER (WHERE passenger_count IS NULL) AS dropped_passenger,
  count(*) FILTER (WHERE passenger_count IS NOT NULL AND NOT coalesce(trip_distance > 0, false))
    AS dropped_distance,
  count(*) FILTER (WHERE passenger_count IS NOT NULL AND coalesce(trip_distance > 0, false)
    AND NOT coalesce(total_amount > 0, false)) AS dropped_total,
  count(*) FILTER (WHERE passenger_count IS NOT NULL AND trip_distance > 0 AND total_amount > 0)
    AS kept
FROM trip_records GROUP BY source_year, source_month"""

QUARANTINE_INVALID_TRIPS_SQL = """SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
  trip_distance, PULocationID, DOLocationID, payment_type, tip_amount, total_amount,
  source_year, source_month,
  CASE WHEN passenger_count IS NULL THEN 'passenger_count_null'
       WHEN NOT coalesce(trip_distance > 0, false) THEN 'trip_distance_not_positive'
       ELSE 'total_amount_not_positive' END AS reason
FROM trip_records
WHERE NOT (passenger_count IS NOT NULL AND coalesce(trip_distance > 0, false)
           AND coalesce(total_amount > 0, false))"""

DISTINCT_RAW_TRIPS_SQL = """SELECT DISTINCT * FROM trip_records"""

DUPLICATE_ROWS_BY_MONTH_SQL = """WITH c AS (SELECT source_year, source_month, count(*) AS k
  FROM trip_records GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge, airport_fee, source_year, source_month)
SELECT source_year, source_month, CAST(sum(k) AS BIGINT) AS n_rows, count(*) AS distinct_rows,
  CAST(sum(k) - count(*) AS BIGINT) AS extra_copies, max(k) AS max_copies
FROM c GROUP BY source_year, source_month"""


#: Columns whose values are compared from one monthly file to the next.
DRIFT_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]


def monthly_file_drift(raw: DataFrame) -> DataFrame:
    """How far each column's values moved since the nearest earlier month with rows.

    ``null_share`` is the share of a month's rows without a value. ``gap`` is the largest
    difference, over all values, between the shares of both months' values that are no
    greater: 0 for equal months, 1 if they have no range in common, null if one has no
    values. NaN is one value above all numbers. Equal values are counted first, so only
    distinct ones are put in order, and shares come from whole numbers.
    """
    key = [*SOURCE_COLUMNS, "column_name"]
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in DRIFT_COLUMNS]))
    counts = (raw.select(*SOURCE_COLUMNS, each.alias("e")).select(*SOURCE_COLUMNS, "e.*")
              .groupBy(*key, "value").agg(F.count("*").alias("n")))
    in_order = Window.partitionBy("column_name").orderBy(*SOURCE_COLUMNS)
    months = (counts.groupBy(*key).agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("known"))
              .select("*", F.lag("known").over(in_order).alias("known_before"),
                      *[F.lead(c).over(in_order).alias(f"next_{c}") for c in SOURCE_COLUMNS]))
    values = counts.where("value is not null")
    later = values.join(months, key).where("next_source_year is not null").select(
        *[F.col(f"next_{c}").alias(c) for c in SOURCE_COLUMNS], "column_name", "value", F.lit(0).alias("new"), F.col("n").alias("old"))
    both = (values.select(*key, "value", F.col("n").alias("new"), F.lit(0).alias("old")).unionByName(later)
            .groupBy(*key, "value").agg(F.sum("new").alias("new"), F.sum("old").alias("old")))
    upto = Window.partitionBy(*key).orderBy("value")
    gaps = (both.select(*key, F.sum("new").over(upto).alias("new"), F.sum("old").over(upto).alias("old")).join(months, key)
            .groupBy(*key).agg(F.max(F.abs(F.try_divide("new", "known") - F.try_divide("old", "known_before"))).alias("gap")))
    return (months.where("known_before is not null").join(gaps, key, "left")
            .select(*key, (1 - F.col("known") / F.col("rows")).alias("null_share"), "gap"))


MONTHLY_FILE_DRIFT_SQL = f"""WITH t AS (
  SELECT source_year, source_month, {", ".join(DRIFT_COLUMNS)} FROM trip_records UNION ALL
  SELECT source_year, source_month, {", ".join(DRIFT_COLUMNS)} FROM trip_records_early),
e AS (SELECT *, dense_rank() OVER (ORDER BY source_year, source_month) AS k FROM t),
u AS ({" UNION ALL ".join(f"SELECT k, source_year, source_month, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM e" for c in DRIFT_COLUMNS)}),
m AS (SELECT k, source_year, source_month, column_name, count(*) AS n, count(v) AS known FROM u GROUP BY ALL),
p AS (SELECT k, column_name, v, 1 AS a, 0 AS b FROM u WHERE v IS NOT NULL
  UNION ALL SELECT k + 1, column_name, v, 0, 1 FROM u WHERE v IS NOT NULL),
c AS (SELECT k, column_name, sum(a) OVER w AS a, sum(b) OVER w AS b FROM p WINDOW w AS (PARTITION BY k, column_name ORDER BY v))
SELECT m.source_year, m.source_month, m.column_name, 1 - m.known / m.n AS null_share,
  (SELECT max(abs(c.a / nullif(m.known, 0) - c.b / nullif(o.known, 0))) FROM c WHERE c.k = m.k AND c.column_name = m.column_name) AS gap
FROM m JOIN m o ON o.k = m.k - 1 AND o.column_name = m.column_name"""
