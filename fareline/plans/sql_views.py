"""SQL views shared by the DuckDB statements that state what the reports return.

Each report module keeps its statement beside its code; these views spell out the
valid-trip and processed-trip relations once. They are plain DuckDB SQL over views
named after the input tables. NaN tests compare the value's text with 'nan', because
this DuckDB version folds ``x > 0 AND NOT isnan(x)`` over Parquet input and keeps NaN rows.
"""

# Trips that pass the three cleaning rules (NaN > 0 is true in DuckDB as in Spark).
VALID_TRIPS_VIEW = """valid AS (
  SELECT * FROM trip_records
  WHERE passenger_count IS NOT NULL AND trip_distance > 0 AND total_amount > 0)"""

# Both raw layouts, conformed: the older one's zoned times read as UTC wall clock.
ALL_TRIPS_VIEW = """all_trips AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
         trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
         payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
         source_year, source_month FROM trip_records
  UNION ALL
  SELECT VendorID, timezone('UTC', tpep_pickup_datetime), timezone('UTC', tpep_dropoff_datetime),
         CAST(passenger_count AS DOUBLE), trip_distance, RatecodeID, store_and_fwd_flag,
         PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, NULL::DOUBLE, NULL::DOUBLE,
         source_year, source_month FROM trip_records_early)"""


def processed_view(source: str = "trip_records", name: str = "processed") -> str:
    """The processing job's rows, with source month, over ``source`` (a table or view)."""
    return f"""zones_by_id AS (
  SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS id, Zone, Borough FROM taxi_zones),
{name} AS (
  SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance,
    CASE t.payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' ELSE 'Others' END AS payment_type,
    t.tip_amount, t.total_amount, p.Zone AS pickup_location, d.Zone AS dropoff_location,
    CAST(year(t.tpep_pickup_datetime) AS INT) AS year,
    CAST(month(t.tpep_pickup_datetime) AS INT) AS month,
    CAST(day(t.tpep_pickup_datetime) AS INT) AS day_of_month,
    dayname(t.tpep_pickup_datetime) AS day,
    CAST(hour(t.tpep_pickup_datetime) AS INT) AS hour,
    CASE WHEN month(t.tpep_pickup_datetime) IN (12, 1, 2) THEN 'Winter'
         WHEN month(t.tpep_pickup_datetime) IN (3, 4, 5) THEN 'Spring'
         WHEN month(t.tpep_pickup_datetime) IN (6, 7, 8) THEN 'Autumn' ELSE 'Summer' END AS season,
    t.source_year, t.source_month, t.PULocationID AS pu_id, p.Borough AS pickup_borough
  FROM {source} AS t
  LEFT JOIN zones_by_id AS p ON t.PULocationID = p.id
  LEFT JOIN zones_by_id AS d ON t.DOLocationID = d.id
  WHERE t.passenger_count IS NOT NULL AND t.trip_distance > 0 AND t.total_amount > 0)"""
