"""Estimates against brute force, the sample's bounds, and PageRank against numpy."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from fareline import jobs
from fareline.operators.cleaning import valid_trips
from fareline.plans import graph, sketches
from fareline.sources import tables


def _valid(spark, d):
    return valid_trips(tables.conform_trips(tables.read_table(spark, d, tables.TRIPS)))


def test_distinct_routes_within_five_percent(spark, sf001):
    valid = _valid(spark, sf001)
    est = sketches.approx_distinct_routes_per_day(valid)
    rows = valid.where(F.col("tpep_pickup_datetime").isNotNull()
                       & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    exact = rows.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count_distinct("PULocationID", "DOLocationID").alias("exact"))
    j = est.join(exact, "pickup_date")
    assert j.count() == exact.count()
    assert j.where(F.abs(F.col("routes_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_quantiles_within_rank_bound(spark, odd):
    valid = _valid(spark, odd)
    est = {r.hour: r for r in sketches.approx_fare_quantiles_by_hour(valid).collect()}
    values = {}
    for r in valid.where(F.col("tpep_pickup_datetime").isNotNull()).select(
            F.hour("tpep_pickup_datetime").alias("h"), "total_amount").collect():
        values.setdefault(r.h, []).append(r.total_amount)
    for h, vals in values.items():
        vals = sorted(vals, key=lambda v: (math.isnan(v), v))
        n = len(vals)
        assert est[h].trips == n
        for q, got in ((0.5, est[h].p50), (0.9, est[h].p90), (0.99, est[h].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals)
                     if v == got or (math.isnan(v) and math.isnan(got))]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_top_routes_are_exact(spark, sf001):
    valid = _valid(spark, sf001)
    top = sketches.top_routes(valid).collect()
    counts = (valid.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
              .groupBy("PULocationID", "DOLocationID").count().orderBy(F.desc("count")).collect())
    assert len(top) == 20
    assert [r.est_trips for r in top] == [r["count"] for r in counts[:20]]


def test_stratified_sample_bounds_and_repeatability(spark, sf001):
    valid = _valid(spark, sf001)
    sample = sketches.stratified_sample(valid, 0.01, seed=3)
    again = sketches.stratified_sample(valid, 0.01, seed=3)
    assert sample.exceptAll(again).count() == 0
    sizes = {(r[0], r[1]): r[2] for r in valid.groupBy("source_year", "source_month").count().collect()}
    got = {(r[0], r[1]): r[2] for r in sample.groupBy("source_year", "source_month").count().collect()}
    for key, n in sizes.items():
        assert abs(got.get(key, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.exceptAll(valid).count() == 0


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    rows = []
    for size in ("128m", "200k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows.append(sorted(map(str, jobs.stratified_trip_sample(spark, sf001).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows[0] and rows[0] == rows[1]


def _numpy_pagerank(edges, d=0.85):
    ids = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[s], idx[t]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = (1 - d) / n + d * (r[out == 0].sum() / n
                                 + (r[out > 0] / out[out > 0]) @ m[out > 0])
        r = new
    return dict(zip(ids, r))


def test_pagerank_matches_numpy(spark):
    # a made-up graph with a self-loop, a dangling node (5) and uneven weights
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 2.0), (3, 3, 1.0), (3, 1, 4.0), (4, 5, 1.0),
             (1, 4, 1.0)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, w double")
    exact = _numpy_pagerank(edges)
    got = {r.location_id: r.rank for r in graph.pagerank(df).collect()}
    assert set(got) == set(exact)
    assert abs(sum(got.values()) - 1) < 1e-6
    for k, v in exact.items():
        assert abs(got[k] - v) <= 1e-3 * v


def test_zone_pagerank_matches_numpy_on_trip_graph(spark, sf001):
    edges_df = graph.zone_flow_edges(_valid(spark, sf001))
    edges = [(r.src, r.dst, r.w) for r in edges_df.collect()]
    exact = _numpy_pagerank(edges)
    got = {r.location_id: r.rank for r in graph.pagerank(edges_df).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 1e-3 * v for k, v in exact.items())
