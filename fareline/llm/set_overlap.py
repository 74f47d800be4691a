"""Group documents whose sets of word n-grams overlap almost entirely."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.columns import quoted, stored, with_text_columns
from fareline.llm.components import connected_components
from fareline.llm.words import Words, mixed, sums_of_runs

#: N-grams of a tile of documents, counting some for each document; products are made tile by tile.
TILE = 1 << 18
PER_DOCUMENT = 512
#: Cells of the dense stretch of columns that is multiplied at once.
CELLS = 1 << 23


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of each text in a row, and where each text's start.

    A text of fewer words has one n-gram, all of its words.
    """
    words = Words(texts, fold_case=True)
    hashes, counts = words.hashes(), words.counts()
    at, keys = words.windows(width, hashes)
    short = np.flatnonzero((counts > 0) & (counts < width))
    owner = np.concatenate((words.text_of_word()[at], short))
    keys = np.concatenate((keys, sums_of_runs(hashes, words.first[short], words.first[short] + counts[short])))
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


class SizeBounds:
    """How many n-grams two linked sets can differ in, for stretches of set sizes.

    A set meets its partners in the stretch of the smaller one of both.
    """

    def __init__(self, percent: int):
        self.percent = percent
        starts = [1]
        while self._differences(starts[-1]) == 0:
            starts[-1] += 1
        self.starts = np.array([1, *(int(starts[-1] * 1.5 ** i) for i in range(60))], dtype=np.int64)
        self.differ = np.array([self._differences(int(n) - 1) for n in self.starts[1:]], dtype=np.int64)
        #: Column blocks: one more than can differ, and some for those that stay empty.
        self.blocks = self.differ + 1
        for _ in range(20):
            self.blocks = self.differ + 1 + (1.5 * self.blocks * np.exp(-self.starts[:-1] / self.blocks)).astype(np.int64)

    def _differences(self, n: int) -> int:
        """The most n-grams that are in only one of two linked sets, the smaller one with ``n``."""
        return (n + 100 * n // self.percent) * (100 - self.percent) // (100 + self.percent)

    def stretches(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Set number and stretch, for each stretch in which a set of these sizes has partners."""
        home = np.searchsorted(self.starts, sizes, side="right") - 1
        filled = np.flatnonzero(sizes > 0)
        least = -(-self.percent * sizes // 100)
        below = np.flatnonzero((home > 0) & (least < self.starts[home]))
        return np.concatenate((filled, below)), np.concatenate((home[filled], home[below] - 1))


def block_keys(keys: np.ndarray, first: np.ndarray, bounds: SizeBounds) -> tuple[np.ndarray, np.ndarray]:
    """Set number and a key for each column block of each set, so that linked sets share one.

    The columns of the incidence matrix, which are n-grams, are dealt into more blocks than two
    linked sets can differ in, so both are equal in at least one. That one could be empty;
    a set with too many empty blocks is dealt anew until it has enough others. Its partners
    either do the same, or have enough others themselves.
    """
    owner, stretch = bounds.stretches(np.diff(first))
    found, owners, deal = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], 0
    while len(owner):
        sizes = first[owner + 1] - first[owner]
        ends = np.cumsum(sizes)
        entry = np.arange(ends[-1]) + np.repeat(first[owner] - ends + sizes, sizes)
        row = np.repeat(np.arange(len(owner)), sizes)
        spread = mixed(keys[entry] + np.uint64(deal + 1))
        blocks = bounds.blocks[stretch]
        starts = np.cumsum(blocks) - blocks
        place = starts[row] + (spread % blocks[row].astype(np.uint64)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        place = place[order]
        head = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        row = row[order][head]
        label = (place[head] - starts[row]) << 16 | stretch[row] << 8 | min(deal, 255)
        found.append(mixed(np.add.reduceat(mixed(spread[order]), head) + mixed(label.astype(np.uint64))))
        owners.append(owner[row])
        again = np.bincount(row, minlength=len(owner)) <= bounds.differ[stretch]
        owner, stretch, deal = owner[again], stretch[again], deal + 1
    return np.concatenate(owners), np.concatenate(found)


def linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie together all sets of ``left`` and ``right`` that overlap enough.

    Multiplies the incidence rows of one side by those of the other, a stretch of columns
    after the other, and drops pairs whose overlap stays below the bound that their
    sizes set. What is left is reduced to one link for each set.
    """
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), times > 1
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(left), len(right)), dtype=np.float64)
    n_columns = int(shared.sum())
    step = max(1, min(n_columns, CELLS // len(sets)))
    for start in range(0, n_columns, step):
        a, b = np.searchsorted(column, (start, start + step))
        dense = np.zeros((len(sets), step), dtype=np.float32)
        dense[row[a:b], column[a:b] - start] = 1
        overlap += dense[left] @ dense[right].T
    near = (100 + percent) * overlap >= percent * (sizes[left][:, None] + sizes[right])
    one, other = np.nonzero(near)
    one, other = left[one], right[other]
    root = np.arange(len(sets))
    while True:
        before, low = root.copy(), np.minimum(root[one], root[other])
        np.minimum.at(root, one, low)
        np.minimum.at(root, other, low)
        root = root[root]
        if (root == before).all():
            tied = np.flatnonzero(root != np.arange(len(sets)))
            return tied, root[tied]


def overlap_groups(spark: SparkSession, docs: DataFrame, percent: int = 90, width: int = 3,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document's number of distinct n-grams, and its group of overlapping documents.

    Two documents are linked if their sets of ``width``-word n-grams, A-Z in lower case, have
    at least ``percent`` percent of their union in common. Returns ``doc_id`` (the key),
    ``n_shingles`` and ``component_id``, the smallest key that links reach.

    Equal sets are one row of the incidence matrix, however many documents share them. Rows
    that agree in no block of columns stay below the bound for linked ones and never
    meet. The others form groups of candidates, and each group's rows are multiplied with
    each other, tile by tile. A tile has a bounded number of n-grams, and a product gives at
    most one link for each of its rows. Work in a group thus grows with the square of its
    different sets, but no task and no table does.

    Null and empty texts have no n-grams and are alone; null keys count as the largest;
    repeated rows each come back; an empty table gives an empty one.
    """
    bounds = SizeBounds(percent)

    def prepare():
        def describe(texts: pa.Array) -> list[pa.Array]:
            keys, first = shingle_sets(texts, width)
            sums = [np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(keys ^ np.uint64(s)))))[first]) for s in (1, 2)]
            owner, found = block_keys(keys, first, bounds)
            order = np.argsort(owner, kind="stable")
            lists = np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32)
            return [pa.array(np.diff(first)), *(pa.array(s.view(np.int64)) for s in sums),
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(found[order].view(np.int64)))]

        return describe

    fields = [T.StructField(n, T.LongType()) for n in ("n_shingles", "one", "two")] + [T.StructField("blocks", T.ArrayType(T.LongType()))]
    named = docs.select(F.col(quoted(key)).alias("doc_id"), F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
    marked = with_text_columns(named, "text", fields, prepare).withColumn("at", F.monotonically_increasing_id())
    marked = stored(spark, marked, "shingle-sets", large_rows=True)
    same = ["n_shingles", "one", "two"]
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "at")
    rows = stored(spark, marked.where("n_shingles > 0").groupBy(*same).agg(F.min(order).alias("least")), "shingle-sets")

    alone = marked.join(rows.select(F.col("least.at").alias("at")), "at")
    met = Window.partitionBy("block").orderBy("at")
    pairs = (alone.select("at", F.explode("blocks").alias("block")).select(F.col("at").alias("a"), F.lag("at").over(met).alias("b"))
             .where("b is not null").distinct())
    groups = connected_components(spark, pairs, "candidates")
    groups = groups.union(groups.select("root", "root").distinct())
    sizes = (groups.join(marked.select(F.col("at").alias("node"), "n_shingles"), "node").groupBy("root")
             .agg(F.ceil(F.sum(F.col("n_shingles") + PER_DOCUMENT) / TILE).alias("tiles")))
    members = stored(spark, groups.join(sizes, "root"), "candidates")

    def sets():
        def of(texts: pa.Array) -> list[pa.Array]:
            keys, first = shingle_sets(texts, width)
            return [pa.array([keys[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())]

        return of

    texts = marked.select("at", "text").join(members, F.col("at") == F.col("node")).select("at", "root", "tiles", "text")
    incidence = with_text_columns(texts, "text", [T.StructField("row", T.BinaryType())], sets, keep=["at", "root", "tiles"])
    own = F.pmod(F.xxhash64("at"), F.col("tiles"))
    tiles = (incidence.withColumn("tile", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("root", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile", "at", "row"))

    def multiply(block: pa.Table) -> pa.Table:
        at, tile = block["at"].to_numpy(), block["tile"].to_numpy()
        found = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in block["row"]]
        a, b = linked(found, np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max()), percent)
        return pa.table({"a": at[a], "b": at[b]})

    links = tiles.groupBy("root", "i", "j").applyInArrow(multiply, "a long, b long")
    roots = connected_components(spark, links, "overlaps")
    placed = rows.join(roots, F.col("least.at") == F.col("node"), "left").select(*same, "least", F.coalesce("root", "least.at").alias("root"))
    best = placed.groupBy("root").agg(F.min("least").alias("best"))
    placed = stored(spark, placed.join(best, "root").select(*same, F.col("best.doc_id").alias("component_id"), F.lit(True).alias("known")), "overlaps")
    return marked.join(placed, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("known"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
