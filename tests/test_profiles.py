"""Demand clusters and anomaly scores on rows the test builds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fareline.plans.profiles import trip_anomaly_scores, zone_demand_clusters
from fareline.schema import RAW_TRIP_SCHEMA


def _trip(pu, start, minutes=12, distance=2.0, total=15.0, fare=10.0, do=2):
    end = None if minutes is None else start + dt.timedelta(minutes=minutes)
    parts_other = total - fare
    return (1, start, end, 1.0, distance, 1, "N", pu, do, 1, fare, parts_other, 0.0, 0.0, 0.0,
            0.0, total, None, None, start.year if start else 2020, start.month if start else 1)


def test_zones_with_different_weekly_shapes_fall_in_different_clusters(spark):
    # made-up demand: zones 1-3 busy at 08:00, zones 4-6 busy at 23:00, every day
    rows = []
    base = dt.datetime(2020, 1, 6)
    for day in range(14):
        for zone in range(1, 7):
            hour = 8 if zone <= 3 else 23
            for k in range(5):
                rows.append(_trip(zone, base + dt.timedelta(days=day, hours=hour, minutes=k)))
    df = spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
    out = {r.location_id: r for r in zone_demand_clusters(df, k=2).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    morning = {out[z].cluster for z in (1, 2, 3)}
    night = {out[z].cluster for z in (4, 5, 6)}
    assert len(morning) == 1 and len(night) == 1 and morning != night
    assert all(out[z].trips == 70 for z in out)
    assert out[1].peak_hour_of_week % 24 == 8 and out[4].peak_hour_of_week % 24 == 23
    assert abs(out[4].night_share - 1.0) < 1e-9 and abs(out[1].night_share) < 1e-9
    assert abs(out[1].weekend_share - 4 / 14) < 1e-9


def test_anomaly_scores_flag_faults_and_outliers(spark):
    base = dt.datetime(2020, 1, 6, 9)
    normal = [_trip(10, base + dt.timedelta(minutes=i), minutes=10 + i % 5,
                    distance=2.0 + (i % 7) * 0.1, total=14.0 + (i % 9))
              for i in range(200)]
    odd = [
        _trip(10, base, minutes=12, distance=950.0, total=15.0),       # absurd distance
        _trip(10, base, minutes=-30, distance=2.0, total=15.0),        # reversed times
        _trip(10, base, minutes=None, distance=2.0, total=15.0),       # missing drop-off
        _trip(10, base, minutes=12, distance=2.0, total=-15.0, fare=-10.0),  # refund
        _trip(10, base, minutes=12, distance=float("nan"), total=15.0),
        _trip(None, base, minutes=12, distance=2.0, total=15.0),       # no pickup zone
    ]
    df = spark.createDataFrame(normal + odd, RAW_TRIP_SCHEMA)
    scored = trip_anomaly_scores(df)
    assert scored.count() == len(normal) + len(odd)
    flagged = scored.where(F.col("is_anomaly")).count()
    assert flagged >= len(odd)
    assert scored.where(F.col("trip_distance") == 950.0).first().is_anomaly
    assert scored.where(F.col("hard_fault")).count() == 5
    # ordinary trips stay below the threshold
    assert scored.where(~F.col("is_anomaly") & (F.col("PULocationID") == 10)).count() >= 190


def test_rare_pairs_of_busy_zones_are_unusual(spark):
    # made-up trips: zones 1 and 2 keep to themselves, but for one trip from 1 to 2
    base = dt.datetime(2020, 1, 6, 9)
    rows = [_trip(zone, base, do=zone) for zone in (1, 2) for _ in range(400)] + [_trip(1, base, do=2)]
    # 20 seconds more than all others is no anomaly
    rows.append(_trip(1, base, minutes=12 + 1 / 3, do=1))
    flagged = trip_anomaly_scores(spark.createDataFrame(rows, RAW_TRIP_SCHEMA)).where("is_anomaly").collect()
    assert [(r.PULocationID, r.DOLocationID) for r in flagged] == [(1, 2)]
