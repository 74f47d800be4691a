"""Connected components of a graph of links, as repeated joins of Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.columns import stored


def connected_components(spark: SparkSession, links: DataFrame, purpose: str = "components") -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b`` of one ordered type. Each round first ties every
    node's larger neighbours to the smallest node around it, then its smaller ones, until
    the links are stars. That takes about the logarithm of the longest chain in rounds.
    A large neighbourhood is reduced to its minimum in partial aggregates and joined back,
    never gathered. An empty table of links gives an empty table.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(spark, edges, purpose)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        wide = (both.join(least, "a").where("b > a")
                .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct())
        low = wide.groupBy("a").agg(F.min("b").alias("root"))
        near = (wide.join(low, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
                .union(low.select("a", F.col("root").alias("b"))).distinct())
        after = stored(spark, near, purpose)
        if _same(edges, after):
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = after


def _same(one: DataFrame, other: DataFrame) -> bool:
    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                               F.sum(F.xxhash64("b", "a").bitwiseAND(0xFFFFFFFF))).first())

    return mark(one) == mark(other)
