"""Exact counts of words in Arrow batches, before Spark adds them up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fareline.llm.words import Words

#: Bytes of counts that a task holds to add up equal ones.
HELD = 32 << 20


def encoded(words: Words, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words as strings, and for each word the number of its string.

    ``inside`` is the table of word bytes that ``words`` was made with.
    """
    ends = np.cumsum(words.ends - words.starts)
    offsets = np.concatenate((np.zeros(1, dtype=np.int64), ends)).astype(np.int32)
    strings = pa.StringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(words.data[inside[words.data]]))
    found = strings.dictionary_encode()
    return found.dictionary, found.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def sums_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys, and the sum of each of ``values`` over equal keys."""
    if not len(keys):
        return (keys, *values)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return (keys[first], *(np.add.reduceat(v[order], first) for v in values))


def added_up(batches: Iterator[pa.RecordBatch], held: int = HELD) -> Iterator[pa.RecordBatch]:
    """Counts from many batches of one task, with equal rows as one.

    ``n`` is added up over rows that agree in all other columns. When more than ``held`` bytes
    don't shrink to half, they are passed on, so a row may still come more than once.
    """
    def merged() -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(kept)
        by = [c for c in table.column_names if c != "n"]
        sums = table.group_by(by, use_threads=False).aggregate([("n", "sum")])
        return sums.select([*by, "n_sum"]).rename_columns([*by, "n"]).to_batches()

    kept, size = [], 0
    for batch in batches:
        kept.append(batch)
        size += batch.nbytes
        if size > held:
            kept = merged()
            size = sum(b.nbytes for b in kept)
            if size > held // 2:
                yield from kept
                kept, size = [], 0
    if kept:
        yield from merged()
