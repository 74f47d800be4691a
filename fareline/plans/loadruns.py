"""Load-run bookkeeping: requested batches, argument errors, download outcomes, resumption.

A load run records its raw ``years`` and ``months`` arguments as typed. The batches of a
run are the cross product of its valid years and valid months, deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.keys import integer_or_null, strip_ws
from fareline.functions.periods import is_number_text, valid_month_text, valid_year_text



def expand_load_requests(requests: DataFrame) -> DataFrame:
    """One row per run and distinct valid (year, month) batch, with requested_at, trigger."""
    years = (requests.select("run_id", F.explode("years").alias("_y"))
             .where(valid_year_text(F.col("_y")))
             .select("run_id", strip_ws(F.col("_y")).cast("int").alias("year")))
    months = (requests.select("run_id", F.explode("months").alias("_m"))
              .where(valid_month_text(F.col("_m")))
              .select("run_id", strip_ws(F.col("_m")).cast("int").alias("month")))
    batches = years.distinct().join(months.distinct(), on="run_id", how="inner")
    return (batches.join(requests.select("run_id", "requested_at", "trigger"), on="run_id")
            .select("run_id", "year", "month", "requested_at", "trigger"))


EXPAND_LOAD_REQUESTS_SQL = """WITH y AS (SELECT DISTINCT run_id, CAST(regexp_replace(v, '^\\s+|\\s+$', '', 'g') AS INT) AS year
    FROM (SELECT run_id, unnest(years) AS v FROM load_requests)
    WHERE regexp_full_match(regexp_replace(v, '^\\s+|\\s+$', '', 'g'), '[0-9]{4}')),
m AS (SELECT DISTINCT run_id, CAST(regexp_replace(v, '^\\s+|\\s+$', '', 'g') AS INT) AS month
    FROM (SELECT run_id, unnest(months) AS v FROM load_requests)
    WHERE regexp_full_match(regexp_replace(v, '^\\s+|\\s+$', '', 'g'), '[0-9]{1,2}')
      AND TRY_CAST(regexp_replace(v, '^\\s+|\\s+$', '', 'g') AS INT) BETWEEN 1 AND 12)
SELECT r.run_id, y.year, m.month, r.requested_at, r.trigger
FROM load_requests r JOIN y USING (run_id) JOIN m USING (run_id)"""


def request_value_errors(requests: DataFrame) -> DataFrame:
    """Every year or month value a run cannot use, and every missing list, with a reason."""
    parts = []
    for field, valid in (("years", valid_year_text), ("months", valid_month_text)):
        values = requests.select("run_id", F.explode(field).alias("value"))
        bad = (values.where(~valid(F.col("value")))
               .select("run_id", F.lit(field).alias("field"), "value",
                       F.when(is_number_text(F.col("value")), F.lit("out_of_range"))
                       .otherwise(F.lit("not_a_number")).alias("reason"))
               .distinct())
        missing = (requests.where(F.coalesce(F.size(field) <= 0, F.lit(True)))
                   .select("run_id", F.lit(field).alias("field"),
                           F.lit(None).cast("string").alias("value"), F.lit("missing").alias("reason")))
        parts += [bad, missing]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REQUEST_VALUE_ERRORS_SQL = """WITH v AS (
  SELECT run_id, 'years' AS field, unnest(years) AS value FROM load_requests
  UNION ALL SELECT run_id, 'months', unnest(months) FROM load_requests),
t AS (SELECT *, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS tv FROM v),
bad AS (SELECT DISTINCT run_id, field, value,
    CASE WHEN regexp_full_match(tv, '[0-9]+') THEN 'out_of_range' ELSE 'not_a_number' END AS reason
  FROM t WHERE NOT coalesce(CASE WHEN field = 'years' THEN regexp_full_match(tv, '[0-9]{4}')
    ELSE regexp_full_match(tv, '[0-9]{1,2}') AND TRY_CAST(tv AS INT) BETWEEN 1 AND 12 END, false))
SELECT * FROM bad
UNION ALL SELECT run_id, 'years', NULL, 'missing' FROM load_requests
  WHERE years IS NULL OR len(years) = 0
UNION ALL SELECT run_id, 'months', NULL, 'missing' FROM load_requests
  WHERE months IS NULL OR len(months) = 0"""


def fetch_batch_outcomes(attempts: DataFrame) -> DataFrame:
    """Per run and batch (values as stored): attempts, success, last status and bytes."""
    ok = F.col("status_code") == 200
    return attempts.groupBy("run_id", "batch_year", "batch_month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.max(ok), F.lit(False)).alias("loaded"),
        F.min(F.when(ok, F.col("started_at"))).alias("first_success_at"),
        F.max_by("status_code", "started_at").alias("last_status"),
        F.sum(F.when(ok, F.col("bytes"))).alias("bytes_loaded"))


FETCH_BATCH_OUTCOMES_SQL = """SELECT run_id, batch_year, batch_month, count(*) AS attempts,
  coalesce(bool_or(status_code = 200), false) AS loaded,
  min(started_at) FILTER (WHERE status_code = 200) AS first_success_at,
  arg_max_null(status_code, started_at) AS last_status,
  sum(bytes) FILTER (WHERE status_code = 200) AS bytes_loaded
FROM fetch_attempts GROUP BY ALL"""


def fetch_retry_stats(attempts: DataFrame) -> DataFrame:
    """Per source address: attempts, successes, failure kinds, runs and mean duration."""
    s = F.col("status_code")
    return attempts.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(s == 200).alias("successes"),
        F.count_if(s == 404).alias("not_found"), F.count_if(s.between(500, 599)).alias("server_errors"),
        F.count_if(s.isNull()).alias("timeouts"), F.count_distinct("run_id").alias("runs"),
        F.avg("elapsed_ms").alias("avg_elapsed_ms"))


FETCH_RETRY_STATS_SQL = """SELECT url, count(*) AS attempts,
  count(*) FILTER (WHERE status_code = 200) AS successes,
  count(*) FILTER (WHERE status_code = 404) AS not_found,
  count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
  count(*) FILTER (WHERE status_code IS NULL) AS timeouts,
  count(DISTINCT run_id) AS runs, avg(elapsed_ms) AS avg_elapsed_ms
FROM fetch_attempts GROUP BY url"""


def run_history_summary(requests: DataFrame, attempts: DataFrame, raw: DataFrame) -> DataFrame:
    """Per run: valid, fetched and failed batches, and raw rows of the fetched months.

    Raw rows are counted once per source month (a partial aggregate), and only those
    monthly counts meet the runs' batches.
    """
    batches = expand_load_requests(requests).select("run_id", "year", "month")
    fetched = (attempts.where(F.col("status_code") == 200)
               .select("run_id", integer_or_null(F.col("batch_year")).alias("year"),
                       integer_or_null(F.col("batch_month")).alias("month"))
               .distinct())
    loaded = batches.join(fetched, on=["run_id", "year", "month"], how="left_semi")
    month_rows = raw.groupBy(F.col("source_year").alias("year"),
                             F.col("source_month").alias("month")).agg(
        F.count(F.lit(1)).alias("_rows"))
    loaded_rows = (loaded.join(month_rows, on=["year", "month"], how="left")
                   .groupBy("run_id").agg(F.count(F.lit(1)).alias("loaded_batches"),
                                          F.coalesce(F.sum("_rows"), F.lit(0)).alias("raw_rows")))
    valid = batches.groupBy("run_id").agg(F.count(F.lit(1)).alias("valid_batches"))
    out = (requests.select("run_id", "requested_at")
           .join(valid, on="run_id", how="left").join(loaded_rows, on="run_id", how="left")
           .fillna(0, subset=["valid_batches", "loaded_batches", "raw_rows"]))
    return out.select("run_id", "requested_at", "valid_batches", "loaded_batches",
                      (F.col("valid_batches") - F.col("loaded_batches")).alias("failed_batches"),
                      F.col("raw_rows").cast("bigint").alias("raw_rows"))


def resume_backfill(requests: DataFrame, loaded: DataFrame) -> DataFrame:
    """Batches of each run whose source month the analysis table does not hold yet."""
    batches = expand_load_requests(requests)
    held = loaded.select(F.col("source_year").alias("year"),
                         F.col("source_month").alias("month")).distinct()
    return (batches.join(held, on=["year", "month"], how="left_anti")
            .select("run_id", "year", "month", "requested_at"))


RESUME_BACKFILL_SQL = f"""WITH b AS ({EXPAND_LOAD_REQUESTS_SQL})
SELECT run_id, year, month, requested_at FROM b
WHERE NOT EXISTS (SELECT 1 FROM loaded_trips l WHERE l.source_year = b.year
                  AND l.source_month = b.month)"""


RUN_HISTORY_SUMMARY_SQL = f"""WITH b AS ({EXPAND_LOAD_REQUESTS_SQL}),
f AS (SELECT DISTINCT run_id,
        TRY_CAST(regexp_replace(batch_year, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS y,
        TRY_CAST(regexp_replace(batch_month, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS m
      FROM fetch_attempts WHERE status_code = 200),
months AS (SELECT source_year, source_month, count(*) AS n FROM (
    SELECT source_year, source_month FROM trip_records
    UNION ALL SELECT source_year, source_month FROM trip_records_early) GROUP BY ALL),
lb AS (SELECT b.run_id, b.year, b.month FROM b
       WHERE EXISTS (SELECT 1 FROM f WHERE f.run_id = b.run_id AND f.y = b.year AND f.m = b.month)),
per_run AS (SELECT run_id, count(*) AS valid_batches FROM b GROUP BY run_id),
per_loaded AS (SELECT lb.run_id, count(*) AS loaded_batches, coalesce(sum(months.n), 0) AS raw_rows
               FROM lb LEFT JOIN months ON months.source_year = lb.year
                 AND months.source_month = lb.month GROUP BY lb.run_id)
SELECT r.run_id, r.requested_at, coalesce(valid_batches, 0) AS valid_batches,
  coalesce(loaded_batches, 0) AS loaded_batches,
  coalesce(valid_batches, 0) - coalesce(loaded_batches, 0) AS failed_batches,
  CAST(coalesce(raw_rows, 0) AS BIGINT) AS raw_rows
FROM load_requests r LEFT JOIN per_run USING (run_id) LEFT JOIN per_loaded USING (run_id)"""
