"""Tables whose source months are replaced as a whole, in one atomic step.

Every load writes its rows to a folder of its own and then adds one small file to the
table's log, naming the months that the load replaces. Readers take each month from its
latest load in the log. So a reader sees a month's old rows or its new ones, never a mix;
a load that dies before its log entry changes nothing; and a repeated load replaces its
own rows. Rows of replaced loads stay on storage for readers that still use them, see
:func:`replaced_folders`.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.operators.parts import gathered
from fareline.schema import SOURCE_COLUMNS

LOG_SCHEMA = ("source_year int, source_month int, load string, folder string, n_rows bigint, "
              "published_ns bigint")

_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null partition value


def create(spark: SparkSession, table_path: str) -> None:
    """Make an empty table unless one is there."""
    spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.mode("ignore").parquet(f"{table_path}/log")


def replace_months(rows: DataFrame, months: DataFrame, table_path: str) -> None:
    """Replace the source months listed in ``months`` by their rows in ``rows``.

    A listed month without rows becomes empty, and a month that isn't listed stays as it
    is. ``rows`` may read the table itself.
    """
    spark = rows.sparkSession
    load = f"load-{uuid.uuid4().hex}"
    folder = f"{table_path}/rows/load={load}"
    # a task sorts its rows by month before it writes them
    gathered(rows, *SOURCE_COLUMNS).write.partitionBy(*SOURCE_COLUMNS).parquet(folder)
    written = (spark.read.schema(rows.schema).parquet(folder)
               .groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows")).alias("w"))
    listed = months.select(*SOURCE_COLUMNS).distinct().alias("m")
    same_month = [F.col(f"m.{c}").eqNullSafe(F.col(f"w.{c}")) for c in SOURCE_COLUMNS]
    parts = [F.concat(F.lit(f"/{c}="), F.coalesce(F.col(f"m.{c}").cast("string"), F.lit(_NULL_FOLDER)))
             for c in SOURCE_COLUMNS]
    entries = listed.join(written, same_month, "left").select(
        *[F.col(f"m.{c}").cast("int").alias(c) for c in SOURCE_COLUMNS], F.lit(load).alias("load"),
        F.concat(F.lit(f"load={load}"), *parts).alias("folder"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(time.time_ns()).alias("published_ns"))
    # one file, so that all months of the load appear together
    entries.coalesce(1).write.mode("append").parquet(f"{table_path}/log")


def _log(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(f"{table_path}/log")


def _current(log: DataFrame) -> DataFrame:
    """The folder that holds each month now, with its row count."""
    latest = F.max_by(F.struct("folder", "n_rows"), F.struct("published_ns", "load"))
    return log.groupBy(*SOURCE_COLUMNS).agg(latest.alias("now")).select("now.*")


def read(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The current rows of every month, with the columns of ``schema`` in its order.

    Only the folders in use are listed and scanned; their names, one a month, pass
    through the driver.
    """
    root = f"{table_path}/rows"
    in_use = _current(_log(spark, table_path)).where(F.col("n_rows") > 0).collect()
    if not in_use:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", root)
            .parquet(*[f"{root}/{r['folder']}" for r in in_use]).select(*schema.names))


def replaced_folders(spark: SparkSession, table_path: str) -> DataFrame:
    """Folders, relative to ``rows``, that no new reader uses and that may be removed."""
    log = _log(spark, table_path)
    return log.where(F.col("n_rows") > 0).select("folder").join(_current(log), "folder", "left_anti")
