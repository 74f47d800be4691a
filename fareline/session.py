"""Session helpers: where a job may put the intermediate tables it writes, and how Spark writes them."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Files that one task reads at most: by default Spark gives it 128 MB and counts each file as 4 MB or more.
FILES_A_TASK = 32


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for a job's own tables: the session's ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, S3, ...). When it
    is unset and Spark runs in local mode, a fresh local folder is made and registered as
    the checkpoint folder; on a cluster an unset folder is an error, because a node-local
    folder would be lost with its executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if conf_dir:
        if not current.isDefined():
            # make checkpoint() use the same folder
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="fareline-")
    spark.sparkContext.setCheckpointDir(local)
    return str(jsc.sc().getCheckpointDir().get()).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Within this block, partitioned tables are written without sorting each task's rows first.

    Spark sorts them to have one file open at a time, and what doesn't fit into memory is
    spilled. Where each file that a task reads belongs to one partition, its rows can go
    straight to a file for each partition. A task with more than ``FILES_A_TASK`` partitions
    sorts the rest of its rows.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, FILES_A_TASK)
    try:
        yield
    finally:
        spark.conf.set(name, before)
