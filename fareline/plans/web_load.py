"""One call from the web addresses of monthly files to rows in the analysis table."""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fareline.functions.periods import PeriodError, batch_filter, batch_label, normalize_periods
from fareline.plans import lake, process, warehouse
from fareline.schema import SOURCE_COLUMNS
from fareline.session import fresh_dir, unsorted_partitions
from fareline.sources import remote


def _uri(path: str) -> str:
    return path if ":/" in path else f"file://{path}"


def load_batches(spark: SparkSession, batches: DataFrame, zone_addresses: list[str], lake_path: str, table_path: str) -> None:
    """Fetch monthly files, store them in the lake, process them and append their rows.

    ``batches`` has the ``year``, ``month`` and ``url`` of each file, for any months. The lake
    keeps the raw months under ``trips`` and the zone lookup under ``zones``. The lookup is
    fetched only when the lake has none, from the first of its addresses that gives one, so
    a copy of your own belongs at the end. A month that can't be fetched in three attempts, or
    has no rows, stops the run, naming it, before anything is stored. A rerun replaces the
    months in the lake and appends to the table again.
    """
    started = datetime.datetime.now()
    raw = remote.scan_remote_months(batches, _uri(fresh_dir(spark, "landing")))
    months = sorted({(int(y), int(m)) for y, m in batches.select("year", "month").distinct().collect()})
    present = {(int(y), int(m)) for y, m in raw.select(*SOURCE_COLUMNS).distinct().collect()}
    empty = [batch_label(*m) for m in months if m not in present]
    if empty or not months:
        raise PeriodError("no trip rows for requested months: " + ", ".join(empty))
    if not lake.has_zone_lookup(spark, f"{lake_path}/zones"):
        zones = remote.fetch_zone_lookup(spark, zone_addresses, _uri(fresh_dir(spark, "zone-landing")))
        lake.seed_zone_lookup(spark, zones, f"{lake_path}/zones")
    with unsorted_partitions(spark):  # a landed file has one month
        lake.land_all_months(raw, f"{lake_path}/trips")
    landed = lake.read_lake(spark, f"{lake_path}/trips").where(batch_filter(months))
    rows = process.process_trips(landed, lake.read_zone_lookup(spark, f"{lake_path}/zones"), keep=tuple(SOURCE_COLUMNS))
    with unsorted_partitions(spark):  # and so has a file of the lake
        warehouse.append_analysis_rows(process.stamp_load(rows, started), table_path)


def load_months(spark: SparkSession, url_template: str, zone_addresses: list[str], lake_path: str,
                table_path: str, years: str | Iterable[str] = process.DEFAULT_YEARS,
                months: str | Iterable[str] = process.DEFAULT_MONTHS) -> None:
    """:func:`load_batches` for all given months of all given years, at addresses of one pattern."""
    batches = spark.createDataFrame(normalize_periods(years, months), "year int, month int")
    load_batches(spark, batches.withColumn("url", remote.url_column(url_template)), zone_addresses, lake_path, table_path)
