"""Ready-to-run jobs over a table folder: each takes ``(spark, data_dir)``.

``data_dir`` holds one Parquet dataset per input table (``trip_records.parquet``,
``taxi_zones.parquet``, ...). Jobs that write (loads, lakes, streams) write into a fresh
folder under the session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.periods import batch_filter
from fareline.operators import cleaning, features, lookups
from fareline.operators.parts import gathered
from fareline.plans import dashboards, fleet, loadruns, month_table, process, quality, repeats, reports, warehouse
from fareline.schema import (
    ANALYSIS_SCHEMA,
    PROCESSED_COLUMNS,
    RAW_TRIP_SCHEMA,
    SOURCE_COLUMNS,
    TRIP_COLUMNS,
    ZONE_COLUMNS,
)
from fareline.session import fresh_dir
from fareline.sources import tables


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.conform_trips(tables.read_table(spark, data_dir, tables.TRIPS))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.ZONES)



def processed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed rows, with source month, for every source month of trip_records."""
    raw = _trips(spark, data_dir)
    return process.process_trips(raw, _zones(spark, data_dir), keep=tuple(SOURCE_COLUMNS))


def process_trips_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processing job's rows for all of trip_records, without writing them."""
    return process.process_trips(tables.read_table(spark, data_dir, tables.TRIPS),
                                 _zones(spark, data_dir))


def process_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processing job: append trip_records' processed rows to a new analysis table.

    As in production, the zone lookup is first stored once as header CSV in the lake and
    the job reads it back as text. Returns the table's content after the append.
    """
    from fareline.plans import lake
    target, lookup = fresh_dir(spark, "analysis"), fresh_dir(spark, "zone-lookup")
    lake.seed_zone_lookup(spark, _zones(spark, data_dir), lookup)
    rows = process.process_trips(tables.read_table(spark, data_dir, tables.TRIPS),
                                 lake.read_zone_lookup(spark, lookup))
    warehouse.append_rows(rows, target)
    return spark.read.parquet(target).select(*PROCESSED_COLUMNS)


def backfill_months(spark: SparkSession, data_dir: str, years="2020",
                    months=("01", "02")) -> DataFrame:
    """Backfill the requested months from both raw layouts into a new analysis table."""
    target = fresh_dir(spark, "analysis")
    raw = tables.read_all_trips(spark, data_dir)
    rows = process.backfill_months(raw, _zones(spark, data_dir), years, months)
    warehouse.append_analysis_rows(process.stamp_load(rows), target)
    return warehouse.read_analysis_table(spark, target, PROCESSED_COLUMNS + SOURCE_COLUMNS)


# ------------------------------------------------------------------ shared inputs

def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_trips(_trips(spark, data_dir))


def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.LOADED)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.REQUESTS)


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.ATTEMPTS)


def _processed_with_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = lookups.attach_zone(_trips(spark, data_dir), _zones(spark, data_dir), "PULocationID",
                              {"Borough": "pickup_borough"}, drop_key=False)
    return process.process_trips(raw, _zones(spark, data_dir),
                                 keep=(*SOURCE_COLUMNS, "pickup_borough"))


# ------------------------------------------------------------------ building blocks

def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine job columns of the raw trips that pass the three cleaning rules."""
    return cleaning.clean_trips(tables.read_table(spark, data_dir, tables.TRIPS))


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup's id and zone name, as text."""
    return lookups.load_zones(_zones(spark, data_dir))


def enrich_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips (nine columns, uncleaned) with zone ids replaced by zone names."""
    trips = tables.read_table(spark, data_dir, tables.TRIPS).select(*TRIP_COLUMNS)
    return lookups.enrich_locations(trips, _zones(spark, data_dir))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips (nine columns, uncleaned) with the payment label and calendar columns."""
    trips = tables.read_table(spark, data_dir, tables.TRIPS).select(*TRIP_COLUMNS)
    return features.trip_features(trips)


# ------------------------------------------------------------------ dashboards

def vendor_share_by_month(spark, data_dir):
    """Each meter vendor's trips and share of the valid trips of its source month."""
    return dashboards.vendor_share_by_month(_valid(spark, data_dir))


def store_and_forward_rate(spark, data_dir):
    """How often each vendor's records were held on the vehicle, per source month."""
    return dashboards.store_and_forward_rate(_trips(spark, data_dir))


def passenger_count_distribution(spark, data_dir):
    """Valid trips per recorded passenger count, with the share of all valid trips."""
    return dashboards.passenger_count_distribution(_valid(spark, data_dir))


def surcharge_totals_by_month(spark, data_dir):
    """Trips and the total of every fare component per source month."""
    return dashboards.surcharge_totals_by_month(_valid(spark, data_dir))


def rate_code_mix(spark, data_dir):
    """Trips, mean fare and mean distance (NaN skipped) per tariff code."""
    return dashboards.rate_code_mix(_valid(spark, data_dir))


def route_travel_time_matrix(spark, data_dir):
    """Trips, mean and exact median duration, and mean distance per zone-id pair."""
    return dashboards.route_travel_time_matrix(_valid(spark, data_dir))


def top_routes_per_pickup_borough(spark, data_dir):
    """The ``k`` busiest zone-id routes starting in each pickup borough (null included)."""
    return dashboards.top_routes_per_pickup_borough(_valid(spark, data_dir), _zones(spark, data_dir))


def borough_flow_matrix(spark, data_dir):
    """Trips and revenue between each pair of pickup and drop-off boroughs."""
    return dashboards.borough_flow_matrix(_valid(spark, data_dir), _zones(spark, data_dir))


def airport_trip_share(spark, data_dir):
    """Share and mean total of trips that start or end at an airport zone, per month."""
    return dashboards.airport_trip_share(_valid(spark, data_dir), _zones(spark, data_dir))


def fare_per_mile_by_zone(spark, data_dir):
    """Revenue per mile by pickup zone id (trips with a NaN distance left out)."""
    return dashboards.fare_per_mile_by_zone(_valid(spark, data_dir))


def zone_hourly_demand(spark, data_dir):
    """Valid pickups per zone id and wall-clock hour."""
    return dashboards.zone_hourly_demand(_valid(spark, data_dir))


def peak_hour_per_zone(spark, data_dir):
    """For each pickup zone id, the busiest hour of day (ties: the earliest hour)."""
    return dashboards.peak_hour_per_zone(_valid(spark, data_dir))


def zone_revenue_rank(spark, data_dir):
    """Pickup zone ids ranked by revenue (rounded to cents) within each source month."""
    return dashboards.zone_revenue_rank(_valid(spark, data_dir))


def intra_zone_trip_share(spark, data_dir):
    """Share of each pickup zone's trips that end in the same zone."""
    return dashboards.intra_zone_trip_share(_valid(spark, data_dir))


def revenue_cube_borough_payment_season(spark, data_dir):
    """Trips and revenue for all 8 grouping sets of (pickup_borough, payment_type, season)."""
    return dashboards.revenue_cube_borough_payment_season(_processed_with_borough(spark, data_dir))


def trips_by_hour_weekday(spark, data_dir):
    """Trips, revenue and mean distance by weekday and hour of pickup (NaN skipped)."""
    return dashboards.trips_by_hour_weekday(processed_trips(spark, data_dir))


def revenue_by_month_payment(spark, data_dir):
    """Trips, revenue, tips and mean total per pickup month and payment label."""
    return dashboards.revenue_by_month_payment(processed_trips(spark, data_dir))


def tip_rate_by_month(spark, data_dir):
    """How much card-paying riders tip, per source month."""
    return dashboards.tip_rate_by_month(processed_trips(spark, data_dir))


def season_summary(spark, data_dir):
    """Trips, revenue, mean tip and distinct pickup months per season label."""
    return dashboards.season_summary(processed_trips(spark, data_dir))


def avg_speed_by_hour(spark, data_dir):
    """Mean travel speed by hour of pickup over trips with a positive duration."""
    return dashboards.avg_speed_by_hour(processed_trips(spark, data_dir))


def trip_duration_histogram(spark, data_dir):
    """Trips and mean total per five-minute duration bucket (24: two hours or more)."""
    return dashboards.trip_duration_histogram(processed_trips(spark, data_dir))


def daily_trips_rolling_week(spark, data_dir):
    """Trips per pickup date and the trailing seven-day mean (missing dates count 0)."""
    return dashboards.daily_trips_rolling_week(processed_trips(spark, data_dir))


def monthly_growth_yoy(spark, data_dir):
    """Trips per pickup month against the same month one year earlier."""
    return dashboards.monthly_growth_yoy(processed_trips(spark, data_dir))


def cumulative_revenue_by_day(spark, data_dir):
    """Revenue per pickup day and the running month-to-date revenue."""
    return dashboards.cumulative_revenue_by_day(processed_trips(spark, data_dir))


def median_fare_by_hour(spark, data_dir):
    """Exact median and 90th percentile of the trip total by hour of pickup."""
    return dashboards.median_fare_by_hour(processed_trips(spark, data_dir))


def top_pickup_zones_per_month(spark, data_dir):
    """The ``k`` busiest pickup zone names in each source month (ties: code point order)."""
    return dashboards.top_pickup_zones_per_month(processed_trips(spark, data_dir))


def route_pair_volume(spark, data_dir):
    """Trips, mean distance (NaN skipped) and mean total per zone-name pair."""
    return dashboards.route_pair_volume(processed_trips(spark, data_dir))


def yearly_summary_all_layouts(spark, data_dir):
    """Trips, revenue, tips and distinct source months per pickup year."""
    raw = tables.read_all_trips(spark, data_dir)
    rows = process.process_trips(raw, _zones(spark, data_dir), keep=tuple(SOURCE_COLUMNS))
    return dashboards.yearly_summary(rows)


def warehouse_daily_kpis(spark, data_dir):
    """Daily trips, revenue, mean tip and mean distance over each month's latest load."""
    return warehouse.warehouse_daily_kpis(_loaded(spark, data_dir))


# ------------------------------------------------------------------ data quality

def trip_time_anomalies(spark, data_dir):
    """Per source month: rows with missing, reversed, zero-length, over-long or stray times."""
    return quality.trip_time_anomalies(_trips(spark, data_dir))


def duplicate_rows_by_month(spark, data_dir):
    """Per source month: rows, distinct rows, extra copies and the largest copy count."""
    return quality.duplicate_rows_by_month(_trips(spark, data_dir))


def distinct_raw_trips(spark, data_dir):
    """Each distinct raw row once, all 21 columns unchanged."""
    return quality.distinct_raw_trips(_trips(spark, data_dir))


def unmatched_zone_ids(spark, data_dir):
    """Zone ids of valid trips, by role, that no lookup row names; null ids included."""
    return quality.unmatched_zone_ids(_valid(spark, data_dir), _zones(spark, data_dir))


def zone_lookup_validation(spark, data_dir):
    """One row per (LocationID as stored, issue) for each problem of the lookup."""
    return quality.zone_lookup_validation(_zones(spark, data_dir))


def zone_name_collisions(spark, data_dir):
    """Zone names (trimmed, case-folded) held by two or more lookup rows, with their ids."""
    return quality.zone_name_collisions(_zones(spark, data_dir))


def amount_consistency_check(spark, data_dir):
    """Per source month: rows whose total differs from the sum of its parts by over a cent."""
    return quality.amount_consistency_check(_trips(spark, data_dir))


def negative_amount_report(spark, data_dir):
    """Refunds and disputes: rows with a negative total, by source month and payment code."""
    return quality.negative_amount_report(_trips(spark, data_dir))


def reject_counts_per_rule(spark, data_dir):
    """Per source month: input rows, rows each cleaning rule removes in turn, and kept rows."""
    return quality.reject_counts_per_rule(_trips(spark, data_dir))


def quarantine_invalid_trips(spark, data_dir):
    """Route every raw trip: kept rows to a new analysis table, rejected rows with their
    reason to a new quarantine table. Returns the quarantine table."""
    raw = _trips(spark, data_dir)
    analysis, quarantine = fresh_dir(spark, "analysis"), fresh_dir(spark, "quarantine")
    kept = process.process_trips(raw, _zones(spark, data_dir), keep=tuple(SOURCE_COLUMNS))
    warehouse.append_analysis_rows(process.stamp_load(kept), analysis)
    warehouse.append_rows(cleaning.quarantine_trips(raw), quarantine,
                          partition_by=["reason"])
    rejected = spark.read.parquet(quarantine)
    return rejected.select(*TRIP_COLUMNS, *SOURCE_COLUMNS, "reason")


# ------------------------------------------------------------------ analysis table

def keep_latest_month_load(spark, data_dir):
    """Keep only the rows of each source month's latest load; all columns unchanged."""
    return warehouse.keep_latest_month_load(_loaded(spark, data_dir))


def repeated_month_loads(spark, data_dir):
    """Per source month: number of loads, rows, rows of the latest load, first and last load."""
    return warehouse.repeated_month_loads(_loaded(spark, data_dir))


def lake_warehouse_reconciliation(spark, data_dir):
    """Per source month: valid raw rows against rows of the month's latest load."""
    return warehouse.lake_warehouse_reconciliation(tables.read_all_trips(spark, data_dir),
                                                   _loaded(spark, data_dir))


def months_missing_from_warehouse(spark, data_dir):
    """Source months with raw rows but no row at all in the analysis table."""
    return warehouse.months_missing_from_warehouse(tables.read_all_trips(spark, data_dir),
                                                   _loaded(spark, data_dir))


def replace_source_months(spark, data_dir, months=None):
    """Copy the analysis table, then replace the chosen source months (default: every
    month of trip_records) with freshly processed rows, in one atomic step.

    A chosen month whose raw rows are all invalid ends up empty; one without raw rows
    keeps its earlier rows.
    """
    started = datetime.datetime.now()
    target = fresh_dir(spark, "analysis")
    loaded = _loaded(spark, data_dir)
    month_table.replace_months(loaded, loaded, target)
    raw = _trips(spark, data_dir)
    if months is not None:
        raw = raw.where(batch_filter(months))
    fresh = process.process_trips(raw, _zones(spark, data_dir), keep=tuple(SOURCE_COLUMNS))
    month_table.replace_months(process.stamp_load(fresh, started), raw, target)
    return month_table.read(spark, target, ANALYSIS_SCHEMA)


# ------------------------------------------------------------------ load runs

def expand_load_requests(spark, data_dir):
    """One row per run and distinct valid (year, month) batch, with requested_at, trigger."""
    return loadruns.expand_load_requests(_requests(spark, data_dir))


def request_value_errors(spark, data_dir):
    """Every year or month value a run cannot use, and every missing list, with a reason."""
    return loadruns.request_value_errors(_requests(spark, data_dir))


def fetch_batch_outcomes(spark, data_dir):
    """Per run and batch (values as stored): attempts, success, last status and bytes."""
    return loadruns.fetch_batch_outcomes(_attempts(spark, data_dir))


def fetch_retry_stats(spark, data_dir):
    """Per source address: attempts, successes, failure kinds, runs and mean duration."""
    return loadruns.fetch_retry_stats(_attempts(spark, data_dir))


def run_history_summary(spark, data_dir):
    """Per run: valid, fetched and failed batches, and raw rows of the fetched months."""
    return loadruns.run_history_summary(_requests(spark, data_dir), _attempts(spark, data_dir),
                                        tables.read_all_trips(spark, data_dir))


def resume_backfill(spark, data_dir):
    """Batches of each run whose source month the analysis table does not hold yet."""
    return loadruns.resume_backfill(_requests(spark, data_dir), _loaded(spark, data_dir))


# ------------------------------------------------------------------ raw lake

def land_raw_months(spark, data_dir, years="2020", months=("01", "02")):
    """Land the requested months of both raw layouts into a new lake; return its rows."""
    from fareline.plans import lake
    path = fresh_dir(spark, "lake")
    lake.land_raw_months(tables.read_all_trips(spark, data_dir), path, years, months)
    return lake.read_lake(spark, path)


def seed_zone_lookup(spark, data_dir):
    """Seed the zone lookup into a new location; return the stored copy."""
    from fareline.plans import lake
    path = fresh_dir(spark, "zone-lookup")
    lake.seed_zone_lookup(spark, _zones(spark, data_dir), path)
    return lake.read_zone_lookup(spark, path).select(*ZONE_COLUMNS)


# ------------------------------------------------------------------ streams

def _landed_lake(spark, data_dir) -> str:
    """Land every month of trip_records into a new raw lake; the streams read it."""
    from fareline.plans import lake
    path = fresh_dir(spark, "lake")
    lake.land_all_months(gathered(_trips(spark, data_dir), *SOURCE_COLUMNS), path)
    return path


def incremental_trip_load(spark, data_dir):
    """Stream the landed raw months into a new analysis table; return its rows."""
    from fareline.streaming import trips as streams
    lake_path = _landed_lake(spark, data_dir)
    table, ckpt = fresh_dir(spark, "analysis"), fresh_dir(spark, "checkpoint")
    streams.incremental_trip_load(spark, lake_path, _zones(spark, data_dir), table, ckpt)
    return month_table.read(spark, table, T.StructType(
        [ANALYSIS_SCHEMA[c] for c in PROCESSED_COLUMNS + SOURCE_COLUMNS]))


def stream_zone_hour_counts(spark, data_dir):
    """Stream pickup counts per zone and clock hour, late rows included; return them."""
    from fareline.streaming import trips as streams
    lake_path = _landed_lake(spark, data_dir)
    table = fresh_dir(spark, "zone-hours")
    streams.zone_hour_counts(spark, lake_path, table, fresh_dir(spark, "checkpoint"))
    return streams.read_zone_hour_counts(spark, table)


def stream_watermark_hour_counts(spark, data_dir):
    """Stream hourly pickup counts closed after a lateness allowance; return them."""
    from fareline.streaming import trips as streams
    lake_path = _landed_lake(spark, data_dir)
    table, faults = fresh_dir(spark, "hours"), fresh_dir(spark, "clock-faults")
    streams.month_hour_counts(spark, lake_path, table, faults, fresh_dir(spark, "checkpoint"))
    return streams.read_closed_hours(spark, table)


def stream_dedupe_trips(spark, data_dir):
    """Stream each distinct raw row once; return the rows passed on."""
    from fareline.streaming import trips as streams
    lake_path = _landed_lake(spark, data_dir)
    table, ckpt = fresh_dir(spark, "distinct"), fresh_dir(spark, "checkpoint")
    streams.dedupe_trips(spark, lake_path, table, ckpt)
    return month_table.read(spark, table, RAW_TRIP_SCHEMA)


def stream_validate_and_quarantine(spark, data_dir):
    """Stream raw rows through validation; return the quarantined rows with reasons."""
    from fareline.streaming import trips as streams
    lake_path = _landed_lake(spark, data_dir)
    onward, quarantine = fresh_dir(spark, "onward"), fresh_dir(spark, "quarantine")
    streams.validate_and_route(spark, lake_path, onward, quarantine, fresh_dir(spark, "checkpoint"))
    return month_table.read(spark, quarantine, streams.REJECTED_SCHEMA)


# ------------------------------------------------------------------ sketches, sample, graph

def approx_distinct_routes_per_day(spark, data_dir):
    """Distinct (pickup, drop-off) zone-id routes per pickup date."""
    from fareline.plans import sketches
    return sketches.approx_distinct_routes_per_day(_valid(spark, data_dir))


def approx_fare_quantiles_by_hour(spark, data_dir):
    """Exact trip count and estimated 50th, 90th and 99th percentile total per pickup hour."""
    from fareline.plans import sketches
    return sketches.approx_fare_quantiles_by_hour(_valid(spark, data_dir))


def approx_top_routes(spark, data_dir):
    """The ``k`` busiest zone-id routes with their trip counts."""
    from fareline.plans import sketches
    return sketches.top_routes(_valid(spark, data_dir))


def stratified_trip_sample(spark, data_dir, fraction=0.01, seed=42):
    """Bernoulli sample of each source month; rows are chosen by their file and row number."""
    from fareline.plans import sketches
    raw = tables.read_table(spark, data_dir, tables.TRIPS).withColumn(
        "row", F.xxhash64("_metadata.file_name", "_metadata.row_index"))
    sample = sketches.stratified_sample(raw, fraction, seed, row=F.col("row"))
    return process.process_trips(sample, _zones(spark, data_dir), keep=tuple(SOURCE_COLUMNS))


def zone_flow_pagerank(spark, data_dir):
    """PageRank with dangling mass spread evenly, iterated until the L1 change < ``tol``."""
    from fareline.plans import graph
    from fareline.session import shared_dir
    shared_dir(spark)
    return graph.pagerank(graph.zone_flow_edges(_valid(spark, data_dir)))


# ------------------------------------------------------------------ models and profiles

def tip_amount_model(spark, data_dir):
    """Predict the tip of card-paid trips (absolute-loss boosted trees); score test months."""
    from fareline.plans import models
    return models.tip_amount_model(_valid(spark, data_dir))


def trip_duration_model(spark, data_dir):
    """Predict trip duration (seconds) from pickup time, zones and distance."""
    from fareline.plans import models
    return models.trip_duration_model(_valid(spark, data_dir))


def tipped_trip_classifier(spark, data_dir):
    """Score how likely a card-paid trip ends with a tip; score test months."""
    from fareline.plans import models
    return models.tipped_trip_classifier(_valid(spark, data_dir))


def zone_demand_forecast(spark, data_dir):
    """Forecast hourly pickups per zone id for the target month from earlier hours only."""
    from fareline.plans import models
    return models.zone_demand_forecast(_valid(spark, data_dir))


def zone_demand_clusters(spark, data_dir):
    """Group pickup zones by the shape of their weekly demand profile (k-means)."""
    from fareline.plans import profiles
    return profiles.zone_demand_clusters(_valid(spark, data_dir))


def trip_anomaly_scores(spark, data_dir):
    """Score every raw trip for how unusual its distance, duration and amounts are."""
    from fareline.plans import profiles
    return profiles.trip_anomaly_scores(_trips(spark, data_dir))


def backfill_all_months_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed rows of every source month of both raw layouts, without writing them."""
    raw = tables.read_all_trips(spark, data_dir)
    return process.process_trips(raw, _zones(spark, data_dir), keep=tuple(SOURCE_COLUMNS))


def zone_net_flow(spark, data_dir):
    """Per zone id: valid pickups, drop-offs and net inflow (drop-offs minus pickups)."""
    return dashboards.zone_net_flow(_valid(spark, data_dir))


def trip_distance_distribution(spark, data_dir):
    """Valid trips per whole-mile distance bucket (bucket b holds b <= miles < b + 1)."""
    return dashboards.trip_distance_distribution(_valid(spark, data_dir))


def trips_under_way_by_hour(spark, data_dir):
    """Trips under way at the same time in each clock hour, at most and on average."""
    return fleet.trips_under_way_by_hour(_valid(spark, data_dir))


def next_pickup_wait_by_zone(spark, data_dir):
    """How long until the next pickup in a zone after a drop-off there, by hour of the day."""
    return fleet.next_pickup_wait_by_zone(_valid(spark, data_dir))


def month_revision_changes(spark, data_dir):
    """Analysis rows that the raw tables' version of loaded months would add, remove or repeat."""
    return warehouse.month_revision_changes(_loaded(spark, data_dir), processed_trips(spark, data_dir))


def double_recorded_trips(spark, data_dir):
    """Valid trips that another row also describes, within a minute and a tenth of a mile."""
    return repeats.double_recorded_trips(_valid(spark, data_dir))


def demand_level_shifts(spark, data_dir):
    """Stretches of days in which each zone's daily pickups keep one level."""
    from fareline.plans import shifts
    return shifts.demand_level_shifts(_trips(spark, data_dir), _valid(spark, data_dir))


def refresh_reports_from_changes(spark, data_dir):
    """The daily report of the analysis table, stored, then updated for months that came anew.

    All source months of trip_records replace what the table's latest loads hold of them.
    """
    path = fresh_dir(spark, "daily-report")
    loaded = warehouse.keep_latest_month_load(_loaded(spark, data_dir))
    reports.store_daily_report(loaded, path)
    months = _trips(spark, data_dir).select(*SOURCE_COLUMNS).distinct()
    reports.refresh_daily_report(loaded.join(months, SOURCE_COLUMNS, "left_semi"), processed_trips(spark, data_dir), path)
    return reports.read_daily_report(spark, path)


def zone_positions(spark, data_dir, until="2022-10-01"):
    """A map of the zones, drawn from the trips of source months before ``until``."""
    from fareline.plans import zone_map
    trips = tables.read_table(spark, data_dir, tables.METERED)
    return zone_map.zone_positions(trips.where(F.make_date("source_year", "source_month", F.lit(1)) < F.lit(until).cast("date")))


def meter_fault_scores(spark, data_dir):
    """How likely each later trip has a meter or fare fault, learned from earlier reviews."""
    from fareline.plans import faults
    return faults.meter_fault_scores(tables.read_table(spark, data_dir, tables.METERED),
                                     tables.read_table(spark, data_dir, tables.REVIEWS))


def ride_sharing_potential(spark, data_dir):
    """Per pair of zones, how many pairs of trips could have used one cab."""
    return fleet.ride_sharing_potential(_valid(spark, data_dir))


def monthly_file_drift(spark, data_dir):
    """How far each column's values moved from one monthly file to the next, in both layouts."""
    return quality.monthly_file_drift(tables.read_all_trips(spark, data_dir))


def publishable_trip_counts(spark, data_dir):
    """Trips counted at the finest place and time that ten or more share."""
    from fareline.plans import publishing
    return publishing.publishable_trip_counts(_valid(spark, data_dir), _zones(spark, data_dir))
