"""A map of the zones, drawn from the miles driven between them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def place(first: np.ndarray, second: np.ndarray, miles: np.ndarray, weight: np.ndarray, rounds: int = 150, seed: int = 7) -> np.ndarray:
    """Points on a plane whose distances come close to ``miles`` between ``first`` and ``second``.

    Both are numbers of points from 0 up. Each round draws all points to where the pairs want
    them, by weighted least squares. The first half has eight dimensions, in which points can
    pass each other, and the rest the plane that holds most of that. Pairs far off count less
    in the next round, so a few wrong distances don't bend the map.
    """
    n = int(max(first.max(), second.max())) + 1
    at = np.random.default_rng(seed).normal(size=(n, 8)) * max(1.0, float(np.median(miles)))

    def laplacian(values: np.ndarray) -> np.ndarray:
        links = np.zeros((n, n))
        np.add.at(links, (first, second), values)
        links += links.T
        return np.diag(links.sum(axis=1)) - links

    for step in range(rounds):
        if step == rounds // 2:
            at = at - at.mean(axis=0)
            at = at @ np.linalg.svd(at, full_matrices=False)[2][:2].T
        apart = np.maximum(np.linalg.norm(at[first] - at[second], axis=1), 1e-9)
        trust = weight / np.maximum(np.abs(apart - miles), 0.25)
        at = np.linalg.pinv(laplacian(trust), hermitian=True) @ (laplacian(trust * miles / apart) @ at)
    return at


def zone_positions(trips: DataFrame) -> DataFrame:
    """Place each zone on a plane so that distances are the miles driven: ``location_id``, ``x_miles``, ``y_miles``.

    Trips need both zones and a finite distance above 0; others are left out. Spark reduces
    them to a median for each pair of zones, whatever the direction. One task draws the map
    from these: at most one row for each pair of zones of the city, however many trips there
    are. Shifting, turning or mirroring the map changes nothing. Zones that no trip links to
    others lie at its centre. Without trips there is no map.
    """
    ends = F.col("PULocationID"), F.col("DOLocationID")
    driven = trips.where(ends[0].isNotNull() & ends[1].isNotNull() & (F.col("trip_distance") > 0)
                         & (F.col("trip_distance") < float("inf")))
    pairs = driven.groupBy(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).agg(
        F.percentile_approx("trip_distance", 0.5, 1000).alias("miles"), F.count("*").alias("n"))

    def draw(found: pd.DataFrame) -> pd.DataFrame:
        zones, places = np.unique(found[["a", "b"]].to_numpy(), return_inverse=True)
        places = places.reshape(-1, 2)
        apart = places[:, 0] != places[:, 1]
        at = np.zeros((len(zones), 2))
        if apart.any():
            used, number = np.unique(places[apart], return_inverse=True)
            number = number.reshape(-1, 2)
            at[used] = place(number[:, 0], number[:, 1], found["miles"].to_numpy()[apart], np.sqrt(found["n"].to_numpy()[apart]))
        return pd.DataFrame({"location_id": zones, "x_miles": at[:, 0], "y_miles": at[:, 1]})

    return pairs.groupBy().applyInPandas(draw, "location_id long, x_miles double, y_miles double")
