"""PageRank of zones in the network of trips between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.broadcast import MAX_BROADCAST_BYTES


def zone_flow_edges(valid: DataFrame) -> DataFrame:
    """Weighted directed edges (src, dst, w): trips from one zone id to another.

    One partial aggregate over all trips; the result is bounded by the number of
    zone pairs, not by the number of trips.
    """
    return (valid.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
            .groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-4, max_steps: int = 300,
             steps_per_round: int = 8, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """PageRank of a weighted graph, with the mass of dead ends spread evenly.

    ``edges`` has one row per (src, dst) with its weight ``w``. Every node starts from the
    mean value and repeatedly gets 1 plus its damped share of its predecessors' values.
    Dead ends lose their mass on the way, which the final division by the sum makes up for
    exactly. Each step is one join with the normalized edges and one aggregate. The edges
    stay where they are, kept by their destination; the values go to them, as a broadcast
    if a row for each node fits ``max_bytes``. After every few steps the values are
    checkpointed in the session's folder, and the work ends once the last
    step has changed none by more than ``tol`` of itself.
    """
    out = edges.groupBy("src").agg(F.sum("w").alias("total"))
    shares = edges.join(out, "src").select("src", "dst", (damping * F.col("w") / F.col("total")).alias("share"))
    nodes = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    # an edge without weight from each node to itself keeps nodes that nothing leads to
    shares = shares.union(nodes.select("id", "id", F.lit(0.0))).repartition("dst").persist()
    values = shares.groupBy(F.col("dst").alias("id")).agg(F.lit(1 / (1 - damping)).alias("value"))
    small = values.count() * 16 <= max_bytes
    for _ in range(0, max_steps, steps_per_round):
        for _ in range(steps_per_round):
            values = (shares.join(F.broadcast(values) if small else values, F.col("src") == F.col("id"))
                      .groupBy(F.col("dst").alias("id")).agg(
                          (F.sum(F.col("value") * F.col("share")) + 1).alias("value"),
                          F.max(F.when(F.col("src") == F.col("dst"), F.col("value"))).alias("before")))
        values = values.checkpoint()
        change = values.agg(F.max(F.abs(F.col("value") - F.col("before")) / F.col("value"))).first()[0]
        if change is None or change < tol:
            break
    total = values.agg(F.sum("value")).first()[0] or 1.0
    shares.unpersist()
    return values.select(F.col("id").alias("location_id"), (F.col("value") / total).alias("rank"))
