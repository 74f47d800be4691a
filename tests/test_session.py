"""Where jobs write their own tables, and how Spark writes partitioned ones."""

from __future__ import annotations

from fareline.session import FILES_A_TASK, fresh_dir, shared_dir, unsorted_partitions


def test_fresh_dirs_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    a, b = fresh_dir(spark, "analysis"), fresh_dir(spark, "analysis")
    assert a.startswith(base) and b.startswith(base) and a != b


def test_more_partitions_than_open_files_are_all_written(spark, tmp_path):
    rows = spark.range(4 * FILES_A_TASK, numPartitions=1).selectExpr("id", f"cast(nullif(id % {2 * FILES_A_TASK}, 0) as int) AS month")
    with unsorted_partitions(spark):
        rows.write.partitionBy("month").parquet(f"{tmp_path}/table")
    assert spark.read.parquet(f"{tmp_path}/table").orderBy("id").collect() == rows.collect()
    assert len(list(tmp_path.glob("table/month=*/*.parquet"))) == 2 * FILES_A_TASK
