"""Held-out quality of the learned models and the forecast, on sf0.01."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fareline import jobs
from fareline.functions.times import hour_start
from fareline.operators.cleaning import valid_trips
from fareline.plans import faults, zone_map
from fareline.sources import tables


@pytest.fixture(scope="module")
def valid(spark, sf001):
    return valid_trips(tables.conform_trips(tables.read_table(spark, sf001, tables.TRIPS))).cache()


def _metered(spark, data_dir):
    return tables.read_table(spark, data_dir, tables.METERED), tables.read_table(spark, data_dir, tables.REVIEWS)


def test_map_predicts_later_distances(spark, sf001):
    trips = _metered(spark, sf001)[0].where("trip_distance > 0 and not isnan(trip_distance)")
    at = jobs.zone_positions(spark, sf001)
    later = trips.where("source_month >= 10")
    for key, x, y in (("PULocationID", "x1", "y1"), ("DOLocationID", "x2", "y2")):
        later = later.join(at.toDF(key, x, y), key)
    mean = trips.where("source_month < 10").agg(F.avg("trip_distance")).first()[0]
    error, base = later.agg(F.avg(F.abs(F.hypot(F.expr("x1 - x2"), F.expr("y1 - y2")) - F.col("trip_distance"))),
                            F.avg(F.abs(F.col("trip_distance") - mean))).first()
    assert error <= 0.5 * base


def test_map_of_a_known_city():
    """Made-up points, of whose distances one in twenty is three times too long."""
    draw = np.random.default_rng(3)
    points = draw.uniform(0, 10, (40, 2))
    a, b = np.triu_indices(40, 1)
    true = np.linalg.norm(points[a] - points[b], axis=1)
    found = zone_map.place(a, b, true * np.where(draw.random(len(a)) < 0.05, 3, 1), np.ones(len(a)))
    assert np.abs(np.linalg.norm(found[a] - found[b], axis=1) - true).mean() < 0.1


def test_fault_scores_find_later_faults(spark, sf001):
    trips, reviews = _metered(spark, sf001)
    scores = jobs.meter_fault_scores(spark, sf001).cache()
    assert scores.count() == trips.where("source_month >= 10").count()
    assert scores.where("fault_probability between 0 and 1").count() == scores.count()
    judged = scores.join(reviews.where("verdict is not null"), "trip_id").withColumn("y", F.expr("double(verdict = 'faulty')"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="fault_probability", labelCol="y").evaluate(judged)
    assert auc >= 0.9
    assert abs(judged.agg(F.avg("fault_probability") - F.avg("y")).first()[0]) <= 0.03


def test_fault_scores_without_verdicts(spark, sf0001):
    trips, reviews = _metered(spark, sf0001)
    assert faults.meter_fault_scores(trips, reviews.limit(0)).agg(F.max("fault_probability")).first()[0] == 0


def test_usual_fares_are_learned_without_the_map(spark, sf0001, monkeypatch):
    plans, usual = [], faults._usual

    def learn(trips, label, by):
        plans.append(trips._jdf.queryExecution().optimizedPlan().toString())
        return usual(trips, label, by)

    monkeypatch.setattr(faults, "_usual", learn)
    assert not faults.meter_fault_scores(*_metered(spark, sf0001), trees=2).isEmpty()
    assert len(plans) == 3
    assert not any("Join" in p for p in plans)
