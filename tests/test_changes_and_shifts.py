"""Trips recorded twice, levels of demand, and a report kept up to date; all rows are made up."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.plans import repeats, reports, shifts
from rows import NAN, raw_frame

REPORT_COLUMNS = "at string, pickup_location string, total_amount double"


def _trip(pickup, dropoff, miles, start=1, end=2):
    return ("t", pickup and f"2020-01-05 {pickup}", dropoff and f"2020-01-05 {dropoff}", 1, miles, start, end, 1, 0, 10)


def test_near_equal_records_are_found_over_the_edge_of_a_slice(spark):
    rows = [_trip("10:00:59", "10:20:00", 1.0), _trip("10:01:59", "10:21:00", 1.1), _trip("10:02:59", "10:22:00", 1.1),
            _trip("10:02:59", "10:22:00", 1.1), _trip("10:04:00", "10:22:00", 1.1), _trip("12:00:00", "12:10:00", NAN),
            _trip("12:00:30", "12:10:00", NAN), _trip("12:00:30", "12:10:00", 3.0), _trip(None, "12:10:00", 1.0),
            _trip(None, "12:10:00", 1.0), _trip("10:00:59", "10:20:00", 1.0, start=None), _trip("10:00:59", "10:20:00", 1.0, end=9)]
    found = repeats.double_recorded_trips(raw_frame(spark, rows)).collect()
    seen = sorted((r.tpep_pickup_datetime.strftime("%H:%M:%S"), r.matches) for r in found)
    assert seen == [("10:00:59", 1), ("10:01:59", 3), ("10:02:59", 2), ("10:02:59", 2), ("12:00:00", 1), ("12:00:30", 1)]


def test_double_records_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    rows = [_trip(f"10:{draw.randrange(3, 12):02}:{draw.choice((0, 1, 30, 59)):02}", f"11:0{draw.randrange(3)}:00", draw.choice((1.0, 1.1, 1.3, NAN)), draw.randrange(1, 3))
            for _ in range(120)]
    rows += [rows[0]] * 30 + [_trip("23:00:00", "23:10:00", 1.0)]
    raw = raw_frame(spark, rows).withColumn("extra", F.lit(-0.0)).withColumn("airport_fee", F.lit(None).cast("double"))

    def near(a, b):
        miles = a.trip_distance == b.trip_distance or abs(a.trip_distance - b.trip_distance) < 0.105 or math.isnan(a.trip_distance + b.trip_distance) and math.isnan(a.trip_distance) == math.isnan(b.trip_distance)
        return (a.PULocationID == b.PULocationID and miles and abs(a.tpep_pickup_datetime - b.tpep_pickup_datetime).seconds <= 60
                and abs(a.tpep_dropoff_datetime - b.tpep_dropoff_datetime).seconds <= 60)

    every = raw.collect()
    expected = [(*r, n) for i, r in enumerate(every) if (n := sum(near(r, x) for j, x in enumerate(every) if i != j))]
    assert sorted(map(repr, map(tuple, repeats.double_recorded_trips(raw).collect()))) == sorted(map(repr, expected))
    assert repeats.double_recorded_trips(raw.limit(0)).isEmpty()


def test_rows_and_readings_are_shuffled_once_each(spark):
    plan = repeats.double_recorded_trips(raw_frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def _best_split(counts, min_days, penalty):
    """Every split in turn; of equal ones the first by number of stretches, then by their starts."""
    days, ranked = len(counts), []
    for n in range(days // min_days):
        for cuts in itertools.combinations(range(1, days), n):
            edges = [0, *cuts, days]
            if min(b - a for a, b in itertools.pairwise(edges)) >= min_days:
                sums = [(sum(counts[a:b]), b - a) for a, b in itertools.pairwise(edges)]
                ranked.append((round(-sum(s * math.log(s / size) - penalty if s else -penalty for s, size in sums), 8), n, edges[:-1]))
    return min(ranked)[2]


@pytest.mark.parametrize("penalty", [0.0, 1.0, 3.0])
def test_levels_equal_the_best_of_all_splits(penalty):
    draw = np.random.default_rng(5)
    series = [draw.poisson(np.repeat(draw.choice([0, 1, 4, 9], 4), 3)) for _ in range(40)] + [np.zeros(12, int), np.tile([2, 0], 6)]
    for counts in series:
        assert shifts.level_stretches(counts, 2, penalty) == _best_split(counts.tolist(), 2, penalty)


def test_stretches_cover_the_months_once(spark):
    busy = [_trip(f"{h:02}:00:00", "23:00:00", 1.0) for h in range(20)]
    late = [("t", "2019-12-31 10:00:00", "2019-12-31 11:00:00", 1, 1.0, 7, 2, 1, 0, 10)]
    raw = raw_frame(spark, busy + late)
    found = sorted(tuple(r) for r in shifts.demand_level_shifts(raw, raw).collect())
    assert [(r[0], str(r[1]), str(r[2]), r[3]) for r in found] == [(1, "2020-01-01", "2020-01-14", 20), (1, "2020-01-15", "2020-01-31", 0)]
    assert shifts.demand_level_shifts(raw.limit(0), raw.limit(0)).count() == 0


def _trips(spark, rows):
    return spark.createDataFrame(rows, REPORT_COLUMNS).selectExpr(
        "cast(at as timestamp_ntz) tpep_pickup_datetime", "pickup_location", "total_amount")


def _report(spark, path):
    return {(str(r[0]), r[1]): (r[2], repr(r[3])) for r in reports.read_daily_report(spark, path).collect()}


def test_report_follows_changes(spark, tmp_path):
    path = f"{tmp_path}/report"
    kept = [("2020-01-01 10:00", "a", 0.1), ("2020-01-01 11:00", "a", 0.2), ("2020-03-01 10:00", "b", 5.0), (None, "a", 1.0)]
    old = [("2020-01-01 12:00", "a", NAN), ("2020-01-02 10:00", None, 7.0), ("2019-12-31 23:00", "a", 1.0)]
    new = [("2019-12-31 23:00", "a", 1.0), ("2020-02-01 09:00", "a ", 2.5), ("2020-02-01 09:00", "a ", 2.5)]
    reports.store_daily_report(_trips(spark, kept + old), path)
    assert _report(spark, path)["2020-01-01", "a"] == (3, "nan")
    files = set((tmp_path / "report" / "rows").rglob("*.parquet"))
    reports.refresh_daily_report(_trips(spark, old), _trips(spark, new), path)
    after = {("2020-01-01", "a"): (2, "0.3"), ("2020-03-01", "b"): (1, "5.0"), ("2019-12-31", "a"): (1, "1.0"), ("2020-02-01", "a "): (2, "5.0")}
    assert _report(spark, path) == after
    added = set((tmp_path / "report" / "rows").rglob("*.parquet")) - files
    assert {p.parent.name for p in added} == {"source_month=1", "source_month=2"}  # the other months stay as they were
    reports.refresh_daily_report(_trips(spark, new), _trips(spark, new), path)
    assert set((tmp_path / "report" / "rows").rglob("*.parquet")) == files | added
    assert _report(spark, path) == after
