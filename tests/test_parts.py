"""A task's share of the rows stays moderate, whatever parts a table comes in."""

from __future__ import annotations

from pyspark.sql import functions as F
from fareline.plans import month_table, quality
from fareline.sources import tables


def test_a_month_is_written_by_few_tasks(spark, sf0001, tmp_path):
    raw = tables.conform_trips(tables.read_table(spark, sf0001, tables.TRIPS)).where("source_year = 2020").repartition(8)
    table = tmp_path / "months"
    month_table.create(spark, str(table))
    month_table.replace_months(raw, raw, str(table))
    months = list(table.glob("rows/*/source_year=*/source_month=*"))
    assert len(months) == raw.select("source_month").distinct().count()
    assert all(len(list(m.glob("*.parquet"))) == 1 for m in months)


def test_rows_are_gathered_before_their_copies_are_counted(spark, sf0001):
    raw = tables.conform_trips(tables.read_table(spark, sf0001, tables.TRIPS)).limit(100)
    copies = quality.row_copies(raw.union(raw))
    assert "RebalancePartitions" in copies._jdf.queryExecution().optimizedPlan().toString()
    assert copies.agg(F.sum("_copies")).first()[0] == 200
    assert copies.where("_copies % 2 = 1").isEmpty()
