"""Fetch monthly trip files from their web addresses into the lake, in parallel.

Each requested (year, month) becomes one row with its address. The rows are spread one
per task; every task streams its file, with up to ``attempts`` tries, into a landing
folder on shared storage and reports what it landed and the columns it found. The landed files are then read by
Spark's own Parquet reader, so a large monthly file is split by row groups across many
tasks instead of being held by the task that fetched it. Only finished downloads are
given their final name, so a retried task never exposes a partial file.
"""

from __future__ import annotations

import hashlib
import sys
import time
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.schema import SOURCE_COLUMNS, ZONE_COLUMNS
from fareline.sources.tables import conform_trips, read_zone_csv

_CHUNK = 8 * 1024 * 1024

FETCH_SCHEMA = ("year int, month int, url string, path string, bytes bigint, "
                "attempts int, error string, layout string")
_FETCH_COLUMNS = ["year", "month", "url", "path", "bytes", "attempts", "error", "layout"]


class FetchError(RuntimeError):
    """A monthly file that could not be downloaded after every attempt."""


def url_column(template: str, year: str = "year", month: str = "month") -> F.Column:
    """The address of each batch from integer year and month columns."""
    fmt = template.replace("{year}", "%04d").replace("{month}", "%02d")
    return F.format_string(fmt, F.col(year), F.col(month))


def http_get(url: str, timeout: float):
    """Open one address for reading; any HTTP status other than 200 is an error."""
    import urllib.request
    resp = urllib.request.urlopen(url, timeout=timeout)
    status = getattr(resp, "status", None)
    if status is not None and status != 200:
        resp.close()
        raise FetchError(f"status {status} for {url}")
    return resp


def _copy(source, out) -> int:
    """Stream a response (or bytes) into an output stream; return the byte count."""
    if isinstance(source, (bytes, bytearray)):
        out.write(source)
        return len(source)
    total = 0
    with source:
        while True:
            chunk = source.read(_CHUNK)
            if not chunk:
                if getattr(source, "length", None):  # an HTTP response still expects bytes
                    raise FetchError(f"download cut short after {total} bytes")
                return total
            out.write(chunk)
            total += len(chunk)


def _fetch_tasks(landing: str, attempts: int, timeout: float,
                 getter: Callable[[str, float], object]):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(landing)
        arrow_schema = pa.schema([("year", pa.int32()), ("month", pa.int32()),
                                  ("url", pa.string()), ("path", pa.string()),
                                  ("bytes", pa.int64()), ("attempts", pa.int32()),
                                  ("error", pa.string()), ("layout", pa.string())])
        for batch in batches:
            out = {k: [] for k in _FETCH_COLUMNS}
            for row in batch.to_pylist():
                url, year, month = row["url"], int(row["year"]), int(row["month"])
                digest = hashlib.sha1(url.encode()).hexdigest()[:16]
                folder = f"{root}/{year:04d}-{month:02d}"
                final = f"{folder}/{digest}.parquet"
                filesystem.create_dir(folder, recursive=True)
                size, error, used, layout = None, None, 0, None
                for attempt in range(1, attempts + 1):
                    used = attempt
                    partial = f"{folder}/.{digest}.{uuid.uuid4().hex}.partial"
                    try:
                        with filesystem.open_output_stream(partial) as sink:
                            size = _copy(getter(url, timeout), sink)
                        with filesystem.open_input_file(partial) as landed_file:
                            layout = pq.read_schema(landed_file).remove_metadata().to_string()
                        filesystem.move(partial, final)
                        error = None
                        break
                    except Exception as exc:  # network, status, storage and format errors all retry
                        size, error = None, f"{type(exc).__name__}: {exc}"
                        try:
                            filesystem.delete_file(partial)
                        except Exception:
                            pass
                        if attempt < attempts:
                            time.sleep(min(2 ** attempt, 30) * 0.1)
                landed = f"{landing}/{year:04d}-{month:02d}/{digest}.parquet"
                for key, value in (("year", year), ("month", month), ("url", url),
                                   ("path", landed if error is None else None), ("bytes", size),
                                   ("attempts", used), ("error", error), ("layout", layout)):
                    out[key].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)
    return run


def fetch_to_landing(batches: DataFrame, landing: str, url_template: str | None = None,
                     attempts: int = 3, timeout: float = 120.0,
                     getter: Callable[[str, float], object] = http_get) -> DataFrame:
    """Download every batch's file into ``landing`` (a URI on shared storage).

    ``batches`` has integer ``year`` and ``month`` columns and either a ``url`` column
    or a ``url_template`` such as ``"https://host/trips_{year}-{month}.parquet"``
    (zero-padded). Repeated addresses are fetched once. Returns one row per address:
    year, month, url, landed path (null on failure), bytes, attempts used, the last error
    and the file's column layout. The result is materialized once, as a checkpoint in the session's folder.
    """
    if "url" not in batches.columns:
        if url_template is None:
            raise ValueError("give batches a url column or pass url_template")
        batches = batches.withColumn("url", url_column(url_template))
    urls = batches.select(F.col("year").cast("int").alias("year"),
                          F.col("month").cast("int").alias("month"), "url").distinct()
    # Ship this module's code with the task, so executors need not have it installed.
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    n = urls.count()
    if n == 0:
        return batches.sparkSession.createDataFrame([], FETCH_SCHEMA)
    # ranges over distinct addresses give each file a task of its own
    fetched = urls.repartitionByRange(n, "url", "year", "month").mapInArrow(
        _fetch_tasks(landing.rstrip("/"), attempts, timeout, getter), FETCH_SCHEMA)
    return fetched.checkpoint()


def read_landed(spark: SparkSession, outcomes: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Raw rows of every landed file, conformed to the raw schema, with source month.

    Files with the same columns are read together in one scan (one per file layout), so
    Spark plans splits across all of them; the source month comes from the landing folder
    name (``YYYY-MM``) of each row's file.
    """
    from fareline.schema import RAW_TRIP_SCHEMA
    by_layout: dict[str, list[str]] = {}
    for r in outcomes.where(F.col("path").isNotNull()).select("layout", "path").collect():
        by_layout.setdefault(r["layout"], []).append(r["path"])
    parts = []
    for group in by_layout.values():
        raw = spark.read.parquet(*group)
        if "source_year" in raw.columns:
            raw = raw.drop(*SOURCE_COLUMNS)
        folder = F.regexp_extract(F.input_file_name(), r"/([0-9]{4})-([0-9]{2})/[^/]+$", 0)
        raw = raw.withColumns({
            "source_year": F.substring(folder, 2, 4).cast("int"),
            "source_month": F.substring(folder, 7, 2).cast("int")})
        parts.append(conform_trips(raw, time_zone))
    if not parts:
        return spark.createDataFrame([], RAW_TRIP_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_remote_months(batches: DataFrame, landing: str, url_template: str | None = None,
                       attempts: int = 3, timeout: float = 120.0, on_missing: str = "error",
                       getter: Callable[[str, float], object] = http_get) -> DataFrame:
    """Download the batches' files into ``landing`` and return their raw rows.

    With ``on_missing="error"`` a batch whose file failed every attempt fails the job
    and the error names it. With ``"skip"`` the rows are those of the other batches;
    :func:`fetch_to_landing` and :func:`read_landed` also give the outcome of each batch.
    """
    if on_missing not in ("error", "skip"):
        raise ValueError(f"on_missing is 'error' or 'skip', not {on_missing!r}")
    spark = batches.sparkSession
    outcomes = fetch_to_landing(batches, landing, url_template, attempts, timeout, getter)
    rows = read_landed(spark, outcomes)
    if on_missing == "skip":
        return rows
    missing = outcomes.where(F.col("path").isNull()).orderBy("year", "month").collect()
    if missing:
        names = ", ".join(f"{r['year']:04d}-{r['month']:02d} ({r['error']})" for r in missing)
        raise FetchError(f"not fetched after {attempts} attempts: {names}")
    return rows


def fetch_zone_lookup(spark: SparkSession, addresses: list[str], landing: str,
                      timeout: float = 120.0) -> DataFrame:
    """The zone lookup from the first address that gives one with its columns and a row.

    List the public address first and a copy of your own after it, such as
    ``file:///data/zones.csv``. The lookup is a small file, so the calling process copies it.
    """
    from pyarrow import fs
    filesystem, root = fs.FileSystem.from_uri(landing.rstrip("/"))
    errors = []
    for i, url in enumerate(addresses):
        try:
            filesystem.create_dir(f"{root}/{i}", recursive=True)
            with filesystem.open_output_stream(f"{root}/{i}/zones.csv") as sink:
                _copy(http_get(url, timeout), sink)
            zones = read_zone_csv(spark, f"{landing.rstrip('/')}/{i}")
            if set(ZONE_COLUMNS) <= set(zones.columns) and zones.limit(1).count():
                return zones
            errors.append(f"{url}: no zone lookup")
        except Exception as exc:  # the next address may work
            errors.append(f"{url}: {type(exc).__name__}: {exc}")
    raise FetchError("no zone lookup fetched: " + "; ".join(errors))
