"""Map a text column through numpy or Arrow code, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.session import fresh_dir

SLICE_BYTES = 1 << 20
_TEXT = "__text"


def quoted(name: str) -> str:
    """A column name that may hold dots or spaces, for ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def byte_slices(batch: pa.RecordBatch, texts: pa.Array,
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of whole rows of at most ``max_bytes`` of text each.

    One text above the limit makes a slice of its own.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(at, stop - at), texts.slice(at, stop - at)
        at = stop


def rows_of(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one at a time, for rows that are large."""
    for i in range(len(batch)):
        yield batch.slice(i, 1).to_pylist()[0]


def with_text_columns(docs: DataFrame, text: str, fields: Sequence[T.StructField],
                      prepare: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
                      keep: Sequence[str] | None = None,
                      slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The rows of ``docs`` with columns that are computed from each whole text.

    ``prepare`` runs once in each task and returns the function that turns an array of
    texts (null becomes empty) into one array for each of ``fields``. ``keep`` names the
    input columns that stay, by default all; one that has the name of a new column gives
    way to it.
    """
    new = {f.name for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    own = [F.col(quoted(c)) for c in kept]
    place = kept.index(text) if text in kept and docs.schema[text].dataType == T.StringType() else len(kept)
    if place == len(kept):  # else the text goes to Python once, as one of the columns that stay
        own.append(F.col(quoted(text)).cast("string").alias(_TEXT))
    source = docs.select(*own)
    schema = T.StructType([source.schema[c] for c in kept] + list(fields))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for rows, texts in byte_slices(batch, pc.fill_null(batch.column(place), ""), slice_bytes):
                columns = [rows.column(i) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, *compute(texts)], names=names)

    return source.mapInArrow(run, schema)


#: Parquet's writer holds at least 100 rows in memory unless told to look at their size sooner.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def stored(spark: SparkSession, table: DataFrame, purpose: str, large_rows: bool = False) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    Later steps then start from files that outlive any executor, instead of repeating
    what made them. Say so if rows take megabytes: they are then written and read a few at
    a time.
    """
    path = fresh_dir(spark, purpose)
    table.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return spark.read.schema(table.schema).parquet(path)
