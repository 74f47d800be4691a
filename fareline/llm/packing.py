"""Pack tokenized documents into training sequences of one length with little padding."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.columns import byte_slices, quoted
from fareline.llm.tokenizer import encoder_for, read_tokenizer


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many items of each length to take so that their sum is as close to ``room`` as can be.

    ``counts`` says how many items of each length there are. The bits of an integer are
    the sums that can be reached; each step adds one length once, twice, four times and so
    on, and the steps are then walked back from the best sum to find what it is made of.
    """
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left, some = min(counts[length], room // length), 1
        while left > 0:
            some = min(some, left)
            steps.append((length, some, sums))
            sums |= (sums << (length * some)) & mask
            left, some = left - some, some * 2
        if sums >> room:
            break
    best, taken = sums.bit_length() - 1, {}
    for length, some, before in reversed(steps):
        if not before >> best & 1:
            taken[length] = taken.get(length, 0) + some
            best -= length * some
    return taken


@dataclass
class Piece:
    """Consecutive ids of one document: ``row`` has its key columns, ``total`` its length."""

    row: tuple
    start: int
    total: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.row, self.start, self.total, self.ids[:at]),
                Piece(self.row, self.start + at, self.total, self.ids[at:]))


class Packer:
    """Fills windows from the pieces at hand and keeps a bounded number of them waiting."""

    #: Pieces that wait for a window at least, so that there is a choice of lengths.
    WAITING = 512

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._waiting: dict[int, list[Piece]] = defaultdict(list)
        self._n = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a document's ids; give the sequences that are full now."""
        while len(piece.ids) >= self.capacity:
            full, piece = piece.cut(self.capacity)
            yield [full]
        if len(piece.ids):
            self._put(piece)
        while self._n > 2 * self.WAITING:
            yield self._window()

    def finish(self) -> Iterator[list[Piece]]:
        """Give the rest. The last window is cut at powers of two, which need no padding."""
        while self._n:
            window = self._window()
            size = sum(len(p.ids) for p in window)
            while size:
                part, room = [], 1 << (size.bit_length() - 1)
                size -= room
                while room:
                    piece = window.pop(0)
                    if len(piece.ids) > room:
                        piece, rest = piece.cut(room)
                        window.insert(0, rest)
                    part.append(piece)
                    room -= len(piece.ids)
                yield part

    def _put(self, piece: Piece) -> None:
        self._waiting[len(piece.ids)].append(piece)
        self._n += 1

    def _take(self, length: int) -> Piece:
        pieces = self._waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self._waiting[length]
        self._n -= 1
        return piece

    def _window(self) -> list[Piece]:
        """The longest waiting piece and those that fill the rest of its window best."""
        window = [self._take(max(self._waiting))]
        room = self.capacity - len(window[0].ids)
        for length, some in closest_fill({k: len(v) for k, v in self._waiting.items()}, room).items():
            window += [self._take(length) for _ in range(some)]
            room -= length * some
        if room and self._n:  # no piece fits any more: cut one
            head, rest = self._take(max(self._waiting)).cut(room)
            window.append(head)
            self._put(rest)
        return window


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """Cut and pack all documents' tokens into sequences of at most ``capacity`` ids.

    Each document is encoded whole and ends with ``end_id``. Full stretches become
    sequences of their own; what is left of each document waits, in its task, for the
    window where it leaves the least slack (minimum bin slack, found by subset sums over
    the waiting lengths). A piece is cut only where no waiting one fits. So every sequence
    holds ``capacity`` ids, but for a few of each task, whose lengths are powers of two.

    Returns one row for each piece: the key, ``start`` (ids of its document before it),
    ``length``, ``doc_tokens``, ``ids`` (little-endian, four bytes each), ``sequence_id``
    and ``offset`` in the sequence. A null or empty text is the end id alone; repeated
    rows are packed each by itself; an empty table gives an empty table. Nothing is
    shuffled, and a task holds about a thousand waiting pieces.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    source = docs.select(F.col(quoted(key)).alias("doc_id"),
                         F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
    fields = [("start", T.LongType()), ("length", T.LongType()), ("doc_tokens", T.LongType()),
              ("ids", T.BinaryType()), ("sequence_id", T.LongType()), ("offset", T.LongType())]
    schema = T.StructType([source.schema["doc_id"]] + [T.StructField(n, t) for n, t in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_for(definition.value), Packer(capacity)
        number = TaskContext.get().partitionId() << 40
        key_type = None

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal number
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    yield (*p.row, p.start, len(p.ids), p.total, p.ids.tobytes(), number, offset)
                    offset += len(p.ids)
                number += 1

        def table(found: list[tuple]) -> pa.RecordBatch:
            types = [key_type, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            columns = list(zip(*found, strict=True)) or [[]] * len(types)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=schema.names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for some, texts in byte_slices(batch, batch.column(1), 2 << 20):
                ids, first = encoder.ids(texts)
                found = []
                for i, doc in enumerate(some.column(0).to_pylist()):
                    own = np.append(ids[first[i]:first[i + 1]], np.uint32(end_id)).astype("<u4")
                    found += rows(packer.add(Piece((doc,), 0, len(own), own)))
                yield table(found)
        if key_type is not None:
            yield table(list(rows(packer.finish())))

    return source.mapInArrow(run, schema)
