"""Physical plans: no sort-merge joins of raw rows, no Python in relational reports,
filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from fareline import jobs
from fareline.operators.broadcast import bounded_broadcast
from fareline.plans import steps

REPORTS = [
    "vendor_share_by_month", "store_and_forward_rate", "surcharge_totals_by_month",
    "route_travel_time_matrix", "top_routes_per_pickup_borough", "borough_flow_matrix",
    "airport_trip_share", "zone_hourly_demand", "peak_hour_per_zone", "zone_revenue_rank",
    "revenue_cube_borough_payment_season", "trips_by_hour_weekday", "median_fare_by_hour",
    "daily_trips_rolling_week", "monthly_growth_yoy", "top_pickup_zones_per_month",
    "keep_latest_month_load", "warehouse_daily_kpis", "unmatched_zone_ids",
    "trip_time_anomalies", "reject_counts_per_rule", "approx_distinct_routes_per_day",
    "approx_fare_quantiles_by_hour", "approx_top_routes", "expand_load_requests",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_without_sort_merge_joins(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_keep_latest_never_shuffles_the_table(spark, sf0001):
    plan = _plan(jobs.keep_latest_month_load(spark, sf0001))
    assert "Exchange" not in plan.split("BroadcastExchange")[0]
    assert "LeftSemi" in plan


def test_single_steps_prune_columns_and_push_filters(spark, sf0001):
    plan = _plan(steps.filter_passenger_not_null(spark, sf0001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "IsNotNull(passenger_count)" in scan
    assert "fare_amount" not in scan and "VendorID" not in scan


def test_only_a_small_table_is_marked_for_broadcast(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id int, name string")
    for store in (True, False):
        for limit, marked in ((10_000, True), (10, False)):
            side = bounded_broadcast(rows, limit, store)
            assert ("strategy=broadcast" in side._jdf.queryExecution().analyzed().toString()) == marked
            assert sorted(map(str, side.collect())) == sorted(map(str, rows.collect()))
    assert bounded_broadcast(rows.limit(0)).count() == 0
