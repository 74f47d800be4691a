"""Remove passages of many words that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.columns import byte_slices, quoted, rows_of, stored
from fareline.llm.words import Words, covered, utf8

#: Positions modulo the period such that any two positions, moved on by the same number of
#: words below the period, both fall on one of these.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)

SEGMENT_BYTES = 2 << 20
#: Segments whose hashes one range may hold: some 60 MB at a quarter of all words.
SEGMENTS_A_RANGE = 64


def _packed(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    data, offsets = utf8(texts)
    return zstandard.ZstdCompressor(level=1).compress(data.tobytes()), offsets


def _texts(packed: bytes, offsets: np.ndarray) -> pa.Array:
    data = zstandard.ZstdDecompressor().decompress(packed) if offsets[-1] else b""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def segments_of(docs: DataFrame, text: str, key: str) -> DataFrame:
    """About two megabytes of whole texts in each row: ``segment``, ``keys``, ``offsets``, ``texts``."""
    source = docs.select(F.col(quoted(key)).alias("key"), F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField("segment", T.LongType()), T.StructField("keys", T.ArrayType(source.schema["key"].dataType)),
                           T.StructField("offsets", T.ArrayType(T.IntegerType())), T.StructField("texts", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, texts in byte_slices(batch, batch.column(1), SEGMENT_BYTES):
                packed, offsets = _packed(texts)
                keys = rows.column(0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                     pa.array([offsets.tolist()], pa.list_(pa.int32())), pa.array([packed], pa.binary())], names=schema.names)
                segment += 1

    return source.mapInArrow(run, schema)


@dataclass
class Keys:
    """Hashes at some words of a segment, and which of them occur again anywhere."""

    at: np.ndarray
    distinct: np.ndarray
    inverse: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, at: np.ndarray, hashes: np.ndarray) -> Keys:
        return cls(at, *np.unique(hashes, return_inverse=True, return_counts=True))

    def blocks(self, n: int) -> list[tuple[int, np.ndarray]]:
        """The distinct hashes, dealt out by value to ``n`` equal ranges; empty ranges are left out."""
        number = self.distinct // np.uint64(((1 << 64) - 1) // n + 1)
        ranges, starts = np.unique(number, return_index=True)
        return [*zip(ranges.tolist(), np.split(self.distinct, starts[1:]), strict=True)] if len(ranges) else []

    def repeated(self, found: list | None) -> np.ndarray:
        """The words whose hashes occur twice here, or in other segments by ``found``."""
        again = self.counts > 1
        if found:
            bits = [np.unpackbits(np.frombuffer(x["flags"], np.uint8))[:x["n"]] for x in sorted(found, key=lambda x: x["range"])]
            again = again | np.concatenate(bits).astype(bool)
        return self.at[again[self.inverse]]


def shared_between_segments(blocks: DataFrame, n: int) -> DataFrame:
    """For each segment, which of its hashes any other segment has too.

    ``blocks`` has ``segment``, ``range`` and ``hashes`` (distinct in the segment). Each of
    the ``n`` ranges of hashes meets in one task. A segment sends a hash once however often
    it occurs there, so a passage in a third of all documents makes no task larger. What
    goes back is one bit for each hash.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r, s, h) for b in batches for s, r, h in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for number, own in groupby(rows, key=lambda x: x[0]):
            _, segments, hashes = zip(*own, strict=True)
            hashes = [np.frombuffer(h, np.uint64) for h in hashes]
            _, inverse, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
            flags = np.split(counts[inverse] > 1, np.cumsum([len(h) for h in hashes])[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(segments, pa.int64()), pa.array([number] * len(flags), pa.int32()),
                 pa.array([len(f) for f in flags], pa.int32()), pa.array([np.packbits(f).tobytes() for f in flags], pa.binary())],
                names=["segment", "range", "n", "flags"])

    met = blocks.repartitionById(n, F.col("range")).sortWithinPartitions("range")
    found = met.mapInArrow(run, "segment long, range int, n int, flags binary")
    return found.groupBy("segment").agg(F.collect_list(F.struct("range", "n", "flags")).alias("found"))


def _anchors(words: Words, hashes: np.ndarray, window: int) -> Keys:
    """Hashes of the words from each cover position on, as many as any window has behind one."""
    at, keys = words.windows(window - PERIOD + 1, hashes)
    chosen = np.isin((at - words.first[words.text_of_word()[at]]) % PERIOD, COVER)
    return Keys.of(at[chosen], keys[chosen])


def _windows(words: Words, hashes: np.ndarray, window: int, anchors: np.ndarray) -> Keys:
    """Whole windows around the repeated anchors."""
    near = covered(len(words) + PERIOD, anchors, PERIOD)[PERIOD - 1:]  # starts up to a period before an anchor
    at, keys = words.windows(window, hashes)
    chosen = near[at]
    return Keys.of(at[chosen], keys[chosen])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, window: int = 35,
                             text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document without the words of any ``window`` words that also start elsewhere.

    Two equal windows share the words behind a cover position that is aligned in both, so
    only hashes there, a quarter of all positions, are looked up across the corpus. Around
    those found twice, whole windows are hashed and looked up in the same way. All of them
    are judged on the input, within a document too, and every copy goes.

    Returns ``doc_id`` (the key), ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by single spaces. Words are what ASCII white space leaves. Null and empty texts
    have none; repeated rows repeat each other's passages; an empty table gives an empty
    one. Hashes have 64 bits, and a clean window is taken for a repeated one only if two
    independent hashes collide.
    """
    segments = stored(spark, segments_of(docs, text, key), "segments")
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-segments.count() // SEGMENTS_A_RANGE))

    def blocks(table: DataFrame, keys_of) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in rows_of(batch):
                    found = keys_of(row).blocks(n)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["segment"]] * len(found), pa.int64()), pa.array([i for i, _ in found], pa.int32()),
                         pa.array([k.tobytes() for _, k in found], pa.binary())], names=["segment", "range", "hashes"])

        return table.mapInArrow(run, "segment long, range int, hashes binary")

    def words_of(row: dict) -> tuple[Words, np.ndarray]:
        words = Words(_texts(row["texts"], np.array(row["offsets"])))
        return words, words.hashes()

    def anchors_of(row: dict) -> Keys:
        return _anchors(*words_of(row), window)

    def windows_of(row: dict) -> Keys:
        words, hashes = words_of(row)
        return _windows(words, hashes, window, _anchors(words, hashes, window).repeated(row["anchors"]))

    plain = segments.select("segment", "offsets", "texts")
    anchors = stored(spark, shared_between_segments(blocks(plain, anchors_of), n).withColumnRenamed("found", "anchors"), "anchors")
    around = plain.join(anchors, "segment", "left")
    windows = shared_between_segments(blocks(around, windows_of), n).withColumnRenamed("found", "windows")
    judged = segments.join(anchors, "segment", "left").join(windows, "segment", "left")
    schema = T.StructType([T.StructField("doc_id", segments.schema["keys"].dataType.elementType), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            for i, row in enumerate(rows_of(batch.drop_columns(["keys"]))):
                words, hashes = words_of(row)
                anchors = _anchors(words, hashes, window).repeated(row["anchors"])
                gone = covered(len(words), _windows(words, hashes, window, anchors).repeated(row["windows"]), window)
                texts, first = [], words.first.tolist()
                for a, b, start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), first[:-1], first[1:], strict=True):
                    texts.append(b" ".join(compress(words.data[a:b].tobytes().split(), (~gone[start:end]).tolist())))
                removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])
                yield pa.RecordBatch.from_arrays(
                    [keys[i].values, pa.array(words.counts()), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=schema.names)

    return judged.mapInArrow(run, schema)
