"""The remote scan over file:// addresses written by the test."""

from __future__ import annotations

import shutil
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from fareline.plans import lake
from fareline.schema import RAW_TRIP_COLUMNS
from fareline.sources import remote
from rows import raw_frame


def _serve(spark, tmp_path):
    """Write two made-up monthly files, one per layout; return the address template."""
    current = raw_frame(spark, year=2020, month=1).drop("source_year", "source_month")
    current.coalesce(1).write.parquet(str(tmp_path / "m-2020-01"))
    early = (raw_frame(spark, year=2019, month=12).drop("source_year", "source_month",
                                                         "congestion_surcharge", "airport_fee")
             .withColumn("passenger_count", F.col("passenger_count").try_cast("bigint"))
             .withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime").cast("timestamp")))
    early.coalesce(1).write.parquet(str(tmp_path / "m-2019-12"))
    files = {}
    for name in ("m-2020-01", "m-2019-12"):
        part = next(p for p in (tmp_path / name).iterdir() if p.name.endswith(".parquet"))
        files[name] = f"file://{part}"
    return files


def test_scan_conforms_both_layouts(spark, tmp_path):
    files = _serve(spark, tmp_path)
    batches = spark.createDataFrame(
        [(2020, 1, files["m-2020-01"]), (2019, 12, files["m-2019-12"]),
         (2020, 1, files["m-2020-01"])], "year int, month int, url string")
    rows = remote.scan_remote_months(batches, f"file://{tmp_path}/landing")
    assert rows.count() == 30
    per_month = {(r[0], r[1]): r[2] for r in rows.groupBy("source_year", "source_month").count()
                 .collect()}
    assert per_month == {(2020, 1): 15, (2019, 12): 15}
    assert rows.where(F.col("source_year") == 2019).where(
        F.col("congestion_surcharge").isNotNull()).count() == 0
    assert dict(rows.dtypes)["passenger_count"] == "double"


def flaky_getter(url: str, timeout: float) -> bytes:
    """Fails on the first two calls for an address, then reads it (state in a side file)."""
    import pathlib
    marker = pathlib.Path(url.replace("file://", "") + ".calls")
    calls = int(marker.read_text()) if marker.exists() else 0
    marker.write_text(str(calls + 1))
    if calls < 2:
        raise OSError("made-up transient failure")
    return remote.http_get(url, timeout)


def test_transient_failures_are_retried_without_duplicates(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = _serve(spark, tmp_path)
    batches = spark.createDataFrame([(2020, 1, files["m-2020-01"])], "year int, month int, url string")
    rows = remote.scan_remote_months(batches, f"file://{tmp_path}/landing", getter=flaky_getter)
    assert rows.count() == 15


def test_missing_month_fails_naming_the_batch(spark, tmp_path):
    batches = spark.createDataFrame([(2031, 7)], "year int, month int")
    template = f"file://{tmp_path}/none-{{year}}-{{month}}.parquet"
    landing = f"file://{tmp_path}/landing"
    with pytest.raises(Exception, match="2031-07"):
        remote.scan_remote_months(batches, landing, template).collect()
    both = batches.selectExpr("year", "month", "format_string('file:///none-%d', month) AS url").unionByName(
        spark.createDataFrame([(2020, 1, _serve(spark, tmp_path)["m-2020-01"])], batches.schema.add("url", "string")))
    rows = remote.scan_remote_months(both, landing, on_missing="skip")
    assert rows.columns == RAW_TRIP_COLUMNS
    assert rows.count() == 15


def test_file_that_is_no_parquet_is_a_failed_download(spark, tmp_path):
    (tmp_path / "page.parquet").write_text("made-up error page of a web server")
    batches = spark.createDataFrame([(2020, 1, f"file://{tmp_path}/page.parquet")], "year int, month int, url string")
    outcome = remote.fetch_to_landing(batches, f"file://{tmp_path}/landing").first()
    assert outcome.path is None and outcome.attempts == 3 and outcome.error
