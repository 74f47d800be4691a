"""Token ids of documents in binary shards with constant-time access by document key.

A store is a folder with, for each shard, the ids of its documents one after the other
(``<shard>.ids``, little-endian, two bytes an id if the vocabulary allows it, else four) and an index (``<shard>.index``), beside
a table of the documents in order (``documents``) with the shard of each. The index is a
minimal perfect hash of the shard's keys: it holds no keys, only a fingerprint of each, the
number of its first document, and where each document's ids start.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.columns import byte_slices, quoted
from fareline.llm.tokenizer import encoder_for, read_tokenizer
from fareline.llm.words import mixed


class PerfectHash:
    """Maps n distinct 64-bit keys to the numbers below n without storing the keys.

    On each level, keys that hash to a place of their own stay there, and the others move
    on to the next, smaller level. A key's number is the count of taken places before its.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._ranks = np.cumsum(np.concatenate([np.zeros(1, bool), *levels]), dtype=np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys) + 1
            at = cls._places(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; any number, or -1, for a key that is not among the n."""
        found, start = np.full(len(keys), -1, dtype=np.int64), 0
        left = np.arange(len(keys))
        for level, taken in enumerate(self.levels):
            at = self._places(keys[left], level, len(taken))
            here = taken[at]
            found[left[here]] = self._ranks[start + at[here]]
            left, start = left[~here], start + len(taken)
        return found


class ShardIndex:
    """Documents of one shard by key: the first one's number and how many share the key."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self._arrays = arrays
        n = int(arrays["n_levels"][0])
        self._hash = PerfectHash([np.unpackbits(arrays[f"level{i}"])[:size].astype(bool)
                                  for i, size in enumerate(arrays["sizes"][:n])])
        self.starts = arrays["starts"]
        self.kind = np.dtype(f"<u{arrays['width'][0]}")

    @staticmethod
    def build(keys: np.ndarray, starts: np.ndarray, width: int = 4) -> dict[str, np.ndarray]:
        """``keys`` of the documents in order, equal ones side by side; ``starts`` of their ids.

        ``width`` is the number of bytes of an id.
        """
        distinct, first, n = np.unique(keys, return_index=True, return_counts=True)
        found = PerfectHash.of(distinct)
        slots = found(distinct)
        out = {f"level{i}": np.packbits(x) for i, x in enumerate(found.levels)}
        out |= {"n_levels": np.array([len(found.levels)]), "sizes": np.array([*map(len, found.levels)], dtype=np.int64)}
        for name, values, kind in (("prints", mixed(~distinct), np.uint32), ("first", first, np.int64), ("n", n, np.int64)):
            out[name] = np.zeros(len(distinct), dtype=kind)
            out[name][slots] = values.astype(kind)
        return out | {"starts": starts.astype(np.int64), "width": np.array([width])}

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key, its first document's number and the number of documents, 0 if absent."""
        slots = self._hash(keys)
        known = slots >= 0
        known[known] = self._arrays["prints"][slots[known]] == mixed(~keys[known]).astype(np.uint32)
        first, n = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        first[known], n[known] = self._arrays["first"][slots[known]], self._arrays["n"][slots[known]]
        return first, n


class Shard:
    """An open shard: ids of any document by key, without reading the others."""

    def __init__(self, path: str, name: str):
        store, root = fs.FileSystem.from_uri(path)
        with store.open_input_file(f"{root}/{name}.index") as file, np.load(io.BytesIO(file.read())) as arrays:
            self._index = ShardIndex(dict(arrays))
        self._ids = store.open_input_file(f"{root}/{name}.ids")

    def get(self, keys: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Key position, start in the shard and ids of each document that has one of the keys."""
        starts, kind = self._index.starts, self._index.kind
        for i, (first, n) in enumerate(zip(*self._index.find(keys), strict=True)):
            for row in range(first, first + n):
                start, end = int(starts[row]), int(starts[row + 1])
                self._ids.seek(kind.itemsize * start)
                ids = np.frombuffer(self._ids.read(kind.itemsize * (end - start)), kind)
                yield i, start, ids.astype("<u4").tobytes()

    def close(self) -> None:
        self._ids.close()


def _uri(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                text: str = "text", key: str = "doc_id") -> None:
    """Encode all documents and write them to a new store in ascending order of their keys.

    Each range of keys becomes a shard that one task writes as it goes; a task that is
    repeated writes the same files again, under new names until they are whole. ``path``
    must be a new folder that all executors reach, at an address that Arrow's file systems
    know. A null or empty text is the end id alone. Null keys come first; rows of one key
    stay together, ordered by a hash of their text, and may fill several shards.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    place = _uri(path)
    ordered = (docs.select(F.col(quoted(key)).alias("key"), F.xxhash64(F.col(quoted(key))).alias("hash"),
                           F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
               .withColumn("tie", F.xxhash64("text")))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(n, "key", "tie").sortWithinPartitions("key", "tie", "text")
    schema = T.StructType([ordered.schema["key"], ordered.schema["hash"], T.StructField("shard", T.IntegerType()),
                           T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = encoder_for(definition.value), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(place)
        store.create_dir(root)
        mark, keys, sizes = uuid.uuid4().hex, [], []
        width = 2 if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else 4
        with store.open_output_stream(f"{root}/_{shard}-{mark}.ids") as file:
            for batch in batches:
                for rows, texts in byte_slices(batch, batch.column(2), 4 << 20):
                    ids, first = encoder.ids(texts)
                    ids = np.insert(ids, first[1:], end_id).astype(f"<u{width}")
                    file.write(ids.tobytes())
                    keys.append(rows.column(1).to_numpy(zero_copy_only=False).view(np.uint64))
                    sizes.append(np.diff(first) + 1)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0), rows.column(1), pa.array(np.full(len(rows), shard, np.int32)),
                         pa.array(sizes[-1])], names=schema.names)
        starts = np.cumsum(np.concatenate([np.zeros(1, np.int64), *sizes]))
        arrays = ShardIndex.build(np.concatenate([np.zeros(0, np.uint64), *keys]), starts, width)
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        with store.open_output_stream(f"{root}/_{shard}-{mark}.index") as file:
            file.write(buffer.getvalue())
        for end in ("ids", "index"):
            store.move(f"{root}/_{shard}-{mark}.{end}", f"{root}/{shard}.{end}")

    ordered.mapInArrow(run, schema).write.parquet(f"{path}/documents")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store, looked up by key: ``key``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before it in the whole store; ``ids`` are the
    bytes of the document's ids with the end id. Documents that share a key all come back.
    """
    written = spark.read.parquet(f"{path}/documents")
    # one row for each shard: the ids in the shards before it
    sizes = written.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()
    before, total = {}, 0
    for row in sizes:
        before[row["shard"]], total = total, total + row["n"]
    place = _uri(path)
    # all keys of a shard in one task, which opens it once; equal keys side by side
    keys = written.select("key", "hash", "shard").repartition("shard").sortWithinPartitions("shard", "hash")
    schema = T.StructType([written.schema["key"], T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, last, shard = -1, None, None
        for batch in batches:
            shards = batch.column(2).to_numpy(zero_copy_only=False)
            hashes = batch.column(1).to_numpy(zero_copy_only=False)
            for own in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(shards)) + 1):
                if shards[own[0]] != number:
                    if shard:
                        shard.close()
                    number, last = int(shards[own[0]]), None
                    shard = Shard(place, str(number))
                new = hashes[own] != np.concatenate((hashes[own[:1]] if last is None else [last], hashes[own[:-1]]))
                new[0] |= last is None
                last = hashes[own[-1]]
                own = own[new]
                for some in (batch.take(pa.array(own[i:i + 2000])) for i in range(0, len(own), 2000)):
                    found = list(shard.get(some.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
                    rows, starts, ids = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [some.column(0).take(pa.array(rows)), pa.array([s + before[number] for s in starts], pa.int64()),
                         pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                        names=schema.names)
        if shard:
            shard.close()

    return keys.mapInArrow(run, schema)
