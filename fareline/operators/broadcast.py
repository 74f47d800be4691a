"""Broadcast a small side of a join only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import fresh_dir

#: Text size of a table that may be sent to every executor; a larger one is joined by shuffle.
MAX_BROADCAST_BYTES = 64 << 20


def bounded_broadcast(small: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, store: bool = True) -> DataFrame:
    """Return ``small`` marked for broadcast when its rows take at most ``max_bytes`` as text.

    Spark adds up the size, and no row comes to the driver for it. With ``store`` (for
    aggregates, which are costly to repeat) the table is first written to the session's
    shared folder and read from there; without it (for a lookup file) it is read again.
    A larger table comes back without the mark, and Spark plans a shuffle join for it.
    """
    if store:
        path = fresh_dir(small.sparkSession, "join-side")
        small.write.parquet(path)
        small = small.sparkSession.read.schema(small.schema).parquet(path)
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(small) if size <= max_bytes else small
