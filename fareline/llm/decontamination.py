"""Find passages of benchmark items in training documents with a positional index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.columns import byte_slices, quoted, rows_of, stored
from fareline.llm.words import ALPHANUMERIC, Words

SEGMENT_BYTES = 2 << 20
#: Benchmark text that tasks search for at once; more is searched in further blocks.
BLOCK_BYTES = 16 << 20


def positional_index(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """An inverted index of all words of all documents, in segments of a few megabytes of text.

    A row has the keys of a segment's documents (``keys``), the number of the first word of
    each (``first``), the sorted hashes of its distinct words (``terms``), where each one's
    list ends (``ends``), and the lists of word numbers (``positions``). No word's list is
    ever in one place as a whole, however frequent the word. Words are runs of ASCII letters
    and digits, lower-cased, and of all characters beyond ASCII.
    """
    source = docs.select(F.col(quoted(key)).alias("key"), F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField("segment", T.LongType()), T.StructField("keys", T.ArrayType(source.schema["key"].dataType)),
                           *(T.StructField(n, T.BinaryType()) for n in ("first", "terms", "ends", "positions"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, texts in byte_slices(batch, batch.column(1), SEGMENT_BYTES):
                words = Words(texts, ALPHANUMERIC, fold_case=True)
                hashes = words.hashes()
                order = np.argsort(hashes, kind="stable")
                terms, starts = np.unique(hashes[order], return_index=True)
                parts = (words.first.astype(np.uint32), terms, np.append(starts, len(words))[1:].astype(np.uint32), order.astype(np.uint32))
                keys = rows.column(0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                     *(pa.array([p.tobytes()], pa.binary()) for p in parts)], names=schema.names)
                segment += 1

    return source.mapInArrow(run, schema)


class Phrases:
    """The windows of some benchmark items: ``width`` words each, or a whole shorter item."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.items = [name for name, _ in items]
        words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, fold_case=True)
        self.terms, term_of = np.unique(words.hashes(), return_inverse=True)
        sizes = words.counts()
        starts = [np.arange(a, max(a + 1, b - width + 1)) for a, b in zip(words.first[:-1], words.first[1:], strict=True) if b > a]
        starts = np.concatenate([np.zeros(0, dtype=np.int64), *starts])
        self.item = words.text_of_word()[starts]
        self.size = np.minimum(sizes[self.item], width)
        slots = np.arange(width)
        used = slots < self.size[:, None]
        #: For each window the number of its term at each place, -1 behind a short one.
        self.term = np.where(used, term_of[np.where(used, starts[:, None] + slots, 0)] if len(term_of) else -1, -1)


class Segment:
    """One row of the index, open for search."""

    def __init__(self, row: dict):
        first, terms, ends, positions = (np.frombuffer(row[n], kind) for n, kind in (
            ("first", np.uint32), ("terms", np.uint64), ("ends", np.uint32), ("positions", np.uint32)))
        self.first, self.terms = first.astype(np.int64), terms
        self._ends = np.concatenate(([0], ends)).astype(np.int64)
        self._positions = positions.astype(np.int64)
        #: All lists in a row: the term's number above, the word's number below.
        self._postings = np.repeat(np.arange(len(terms)), np.diff(self._ends)) << 32 | self._positions

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The first place of each term from a position on, or a number beyond all."""
        at = np.searchsorted(self._postings, term << 32 | np.maximum(position, 0))
        found = self._postings[np.minimum(at, len(self._postings) - 1)]
        return np.where((at < len(self._postings)) & (found >> 32 == term), found & 0xFFFFFFFF, 1 << 40)

    def search(self, phrases: Phrases, near: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Exact matches (window, first word), and windows all of whose terms lie close together.

        Each window starts from the list of its rarest term here. The lists of the others,
        moved by their places in the window, thin it out from rare to frequent.
        """
        none = np.zeros(0, dtype=np.int64)
        if not len(self.terms) or not len(phrases.item):
            return none, none, none, none
        at = np.minimum(np.searchsorted(self.terms, phrases.terms), len(self.terms) - 1)
        known = self.terms[at] == phrases.terms
        sizes = np.where(known, np.diff(self._ends)[at], 0)
        many = np.where(phrases.term >= 0, sizes[phrases.term], 1 << 40)
        alive = np.flatnonzero(many.min(axis=1) > 0)
        slots = np.argsort(many[alive], axis=1, kind="stable")
        rarest = at[phrases.term[alive, slots[:, 0]]]
        counts = self._ends[rarest + 1] - self._ends[rarest]
        pick = np.repeat(np.arange(len(alive)), counts)
        place = self._positions[np.repeat(self._ends[rarest] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        exact, close = (pick, place - slots[pick, 0]), (pick, place)
        for rank in range(1, slots.shape[1]):
            rows, start = exact
            slot = slots[rows, rank]
            term = phrases.term[alive[rows], slot]
            fits = (term < 0) | ((start >= 0) & (self._next(at[term], start + slot) == start + slot))
            exact = rows[fits], start[fits]
            rows, middle = close
            term = phrases.term[alive[rows], slots[rows, rank]]
            text = self._text_of(middle)  # no word of another text counts
            low, high = np.maximum(middle - near, self.first[text]), np.minimum(middle + near, self.first[text + 1] - 1)
            fits = (term < 0) | (self._next(at[term], low) <= high)
            close = rows[fits], middle[fits]
        window, start = alive[exact[0]], exact[1]
        inside = self._text_of(start) == self._text_of(start + phrases.size[window] - 1)
        inside &= start >= 0
        return window[inside], start[inside], alive[close[0]], close[1]

    def _text_of(self, word: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word, side="right") - 1


def _blocks(benchmark: DataFrame, text: str, key: str) -> Iterator[list[tuple[str, str]]]:
    rows, size, given = [], 0, False
    source = benchmark.select(F.coalesce(F.col(quoted(key)).cast("string"), F.lit("")), F.coalesce(F.col(quoted(text)), F.lit("")))
    for row in source.toLocalIterator():
        rows.append(tuple(row))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield rows
            rows, size, given = [], 0, True
    if rows or not given:
        yield rows


def find_benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, width: int = 10, near: int = 15,
                            text: str = "text", key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """For each document, its words that lie in passages of the benchmark.

    A passage is ``width`` consecutive words of an item, or a whole item that has fewer.
    The index of the documents is stored in the session's shared folder and searched there;
    the benchmark goes to the tasks in blocks of bounded size, so neither has to be small.

    Returns ``doc_id`` (the key), ``n_words``, ``n_hit``, ``items`` (ids, as sorted strings, of
    the items with a passage in it), ``contaminated`` (any hit) and ``near_items``: those with
    a window all of whose words occur, in any order, within ``near`` words of its rarest one.
    Null and empty texts and items have no words; items of one id count as one, and a null
    id as an empty one; repeated documents each have their row.
    """
    index = stored(spark, positional_index(docs, text, key), "postings", large_rows=True)
    schema = T.StructType([T.StructField("segment", T.LongType()), T.StructField("at", T.IntegerType()),
                           T.StructField("doc_id", index.schema["keys"].dataType.elementType), T.StructField("n_words", T.LongType()),
                           T.StructField("hits", T.ArrayType(T.IntegerType())), T.StructField("items", T.ArrayType(T.StringType())),
                           T.StructField("near_items", T.ArrayType(T.StringType()))])

    def search(block: list[tuple[str, str]]) -> DataFrame:
        sent = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases = Phrases(sent.value, width)
            for batch in batches:
                keys = batch.column("keys")
                for i, row in enumerate(rows_of(batch.drop_columns(["keys"]))):
                    segment = Segment(row)
                    first, n = segment.first, len(segment.first) - 1
                    window, start, close, middle = segment.search(phrases, near)
                    steps = np.zeros(first[-1] + 1, dtype=np.int64)
                    np.add.at(steps, start, 1)
                    np.add.at(steps, start + phrases.size[window], -1)
                    hits = np.flatnonzero(np.cumsum(steps)[:first[-1]])
                    owner = segment._text_of(hits)
                    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()),
                                                     pa.array(hits - first[owner], pa.int32()))

                    def named(places: np.ndarray, windows: np.ndarray) -> pa.Array:
                        found: list[set[str]] = [set() for _ in range(n)]
                        for doc, w in zip(segment._text_of(places).tolist(), phrases.item[windows].tolist(), strict=True):
                            found[doc].add(phrases.items[w])
                        return pa.array([sorted(x) for x in found], pa.list_(pa.string()))

                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["segment"]] * n, pa.int64()), pa.array(np.arange(n), pa.int32()), keys[i].values,
                         pa.array(np.diff(first)), lists, named(start, window), named(middle, close)], names=schema.names)

        return index.mapInArrow(run, schema)

    found = None
    for block in _blocks(benchmark, text, item):
        part = search(block)
        found = part if found is None else found.unionAll(part)

    def joined(name: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    return (found.groupBy("segment", "at").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                               joined("hits"), joined("items"), joined("near_items"))
            .select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), "items",
                    (F.size("hits") > 0).alias("contaminated"), "near_items"))
