"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.columns import quoted, stored, with_text_columns
from fareline.llm.components import connected_components

N_BYTES = 8
SEED = 42
#: Bytes of a long text that are split into words at once.
STRETCH = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def _shingles(data: bytes, width: int) -> Iterator[tuple[bytes, list[int], list[int]]]:
    """Words joined by single spaces, and where their shingles lie, a stretch of the text after the other."""
    at, words, some = 0, [], False
    while at < len(data):
        space = _SPACE.search(data, at + STRETCH)
        end = space.start() if space else len(data)
        words, at = words + data[at:end].split(), end
        size = width if some or at < len(data) else min(width, len(words))
        if words and len(words) >= size:
            ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            yield b" ".join(words), starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
            words, some = words[len(words) - width + 1:], True


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles: each bit is the majority of the hashes' bits.

    A-Z are lower-cased, words are what white space leaves, repeated shingles count each
    time. A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    n, counts, hashed = 0, np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for joined, starts, ends in _shingles(text.encode().lower(), shingle):
        hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)], dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        for at in range(0, len(bits), 255):  # sums of 255 bits fit a byte
            counts += bits[at:at + 255].sum(axis=0, dtype=np.uint8)
        n += len(hashes)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text",
                      keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``fingerprint``, the 64 bits of each whole text's SimHash as a long."""
    def prepare():
        return lambda texts: [pa.array(np.array(
            [fingerprint(t, shingle) for t in texts.to_pylist()], dtype=np.uint64).view(np.int64))]

    return with_text_columns(docs, text, [T.StructField("fingerprint", T.LongType())], prepare, keep=keep)


def links_within(members: np.ndarray, free_bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that tie together all members at ``max_bits`` or fewer differing bits.

    ``members`` are distinct and differ in ``free_bits`` only. Each bit pattern of up to
    ``max_bits`` bits is flipped in all members at once and looked up among them, so the
    cost grows with their number and not with its square. A member is tied to the first
    one found with each pattern below it, which leaves out no link.
    """
    members = np.sort(members)
    ones, others = [], []
    for n in range(1, max_bits + 1):
        for bits in combinations(free_bits.tolist(), n):
            flipped = members ^ np.uint64(sum(1 << b for b in bits))
            at = np.minimum(np.searchsorted(members, flipped), len(members) - 1)
            hit = (members[at] == flipped) & (flipped < members)
            ones.append(members[hit])
            others.append(flipped[hit])
    return np.concatenate(ones), np.concatenate(others)


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between the distinct fingerprints at most ``max_bits`` bits apart.

    Fingerprints that differ in ``max_bits`` bits share at least eight less ``max_bits`` of
    their bytes at the same positions. An inverted index has a list for every choice of so
    many positions and their bytes: whoever meets in a list has reached that count of shared
    positional bytes, and no pair that stays below it is ever formed. Members of a list
    differ in the other bytes only, so a list holds at most 256^``max_bits`` fingerprints
    whatever the input. Within a list, the bit distance is verified by flipping bits.
    """
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2")
    lists = []
    for other in combinations(range(N_BYTES), max_bits):
        mask = (1 << 64) - 1 - sum(0xFF << (8 * i) for i in other)
        lists.append(F.struct(F.lit(len(lists)).alias("positions"), F.col("fingerprint").bitwiseAND(
            F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")).alias("bytes")))
    postings = (prints.select("fingerprint", F.explode(F.array(*lists)).alias("list"))
                .groupBy("list.positions", "list.bytes").agg(F.collect_list("fingerprint").alias("members"))
                .where(F.size("members") > 1).select("positions", "members"))
    free = [np.array([8 * i + b for i in other for b in range(8)]) for other in combinations(range(N_BYTES), max_bits)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, members = batch.column(0).to_numpy(), batch.column(1)
            found = []
            for p in np.unique(positions):  # flipped bits stay in their own list
                own = members.filter(pa.array(positions == p)).flatten().to_numpy()
                found.append(links_within(own.view(np.uint64), free[p], max_bits))
            pair = [np.concatenate(x).view(np.int64) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 2
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in pair], names=["a", "b"])

    return postings.mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                          text: str = "text", key: str = "doc_id",
                          keep: Sequence[str] = ()) -> DataFrame:
    """Each document's fingerprint and group: all that chains of near fingerprints reach.

    Returns ``row`` (a struct of the columns named by ``keep``, if any), ``doc_id``
    (the key), ``fingerprint`` (a
    long), ``component_id`` (the smallest key in the group) and ``first`` (true for one
    row of each group, one with the smallest key). Equal fingerprints are one node of the
    graph, so thousands of copies cost no more than two. Rows without a text or without
    words have fingerprint 0 and are linked like others; null keys count as the largest;
    repeated rows stay, and one of them can be ``first``. An empty table gives an empty one.
    """
    named = docs.select(F.struct(*(F.col(quoted(c)) for c in keep)).alias("row") if keep else F.lit(0).alias("row"),
                        F.col(quoted(key)).alias("doc_id"), F.col(quoted(text)).alias("text"))
    marked = with_fingerprints(named, shingle, keep=["row", "doc_id"]).withColumn("at", F.monotonically_increasing_id())
    marked = stored(spark, marked, "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "at")
    prints = stored(spark, marked.groupBy("fingerprint").agg(F.min(order).alias("least")), "fingerprints")
    roots = connected_components(spark, near_links(prints, max_bits), "fingerprints")
    placed = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = placed.groupBy("root").agg(F.min("least").alias("best"))
    groups = stored(spark, placed.join(groups, "root").select("fingerprint", "best"), "fingerprints")
    return marked.join(groups, "fingerprint").select(
        *(["row"] if keep else []), "doc_id", "fingerprint", F.col("best.doc_id").alias("component_id"),
        (F.col("at") == F.col("best.at")).alias("first"))
