"""Exact and robust statistics over grouped rows, built from aggregates and windows."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mean_skip_nan(c: Column) -> Column:
    """Mean of the non-null, non-NaN values; null when none remain."""
    return F.avg(F.when(~F.isnan(c), c))


def sum_skip_nan(c: Column) -> Column:
    """Sum of the non-null, non-NaN values; null when none remain."""
    return F.sum(F.when(~F.isnan(c), c))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null (never an ANSI error)."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def lower_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    quantiles: dict[str, float]) -> DataFrame:
    """Exact lower quantiles per group: the smallest v with count(value <= v) >= q * n.

    Rows are first counted per (group, value) with a map-side partial aggregate, so a
    hot group shrinks to its distinct values before any shuffle. A running count over
    each group's distinct values, sorted (NaN last), then finds every quantile in one
    pass; the comparison uses integer arithmetic on q's fraction, so it is exact.
    Null values are ignored. Returns the group columns, ``n`` and one column per name.
    """
    counted = (df.where(F.col(value_col).isNotNull())
               .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c")))
    ordered = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    ranked = counted.select(*group_cols, value_col,
                            F.sum("_c").over(ordered).alias("_cum"),
                            F.sum("_c").over(whole).alias("_n"))
    aggs = [F.first("_n").alias("n")]
    for name, q in quantiles.items():
        frac = Fraction(q).limit_denominator(1_000_000)
        reached = F.col("_cum") * frac.denominator >= F.col("_n") * frac.numerator
        aggs.append(F.min(F.when(reached, F.col(value_col))).alias(name))
    return ranked.groupBy(*group_cols).agg(*aggs)
