"""Find the phrases of each language whose words belong together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.columns import byte_slices, quoted, stored
from fareline.llm.terms import added_up, encoded
from fareline.llm.words import Words, mixed, sums_of_runs

#: A phrase never reaches over one of these.
STOPS = np.zeros(256, dtype=bool)
STOPS[list(b".,;:!?\n\v\f\r")] = True

#: All other bytes but spaces and tabs belong to words.
INSIDE = ~STOPS
INSIDE[list(b" \t")] = False


#: Bytes of text that a task works through at once.
SLICE = 2 << 20


class KeySet:
    """A fixed number of bits that know all of some keys, and few others.

    However many keys there are, it takes ``2 ** BITS / 8`` bytes. Those it lets through by
    mistake are counted and then fall short, so it saves work and never changes a result.
    """

    BITS = 26

    def __init__(self, words: np.ndarray, values: np.ndarray):
        self._bits = np.zeros(1 << self.BITS - 6, dtype=np.int64)
        self._bits[words] = values

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        """The keys are the column ``key``, a long."""
        place = F.col("key").bitwiseAND((1 << cls.BITS) - 1)
        found = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("key").bitwiseAND(63).cast("int"))).alias("bits")).toPandas()
        return cls(found["word"].to_numpy(dtype=np.int64), found["bits"].to_numpy(dtype=np.int64))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys.view(np.int64) & (1 << self.BITS) - 1
        return self._bits[place >> 6] >> (place & 63) & 1 == 1


class Pieces:
    """The words of a slice of texts, with a key for each word and for each pair of neighbours."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        self.words = Words(texts, INSIDE, fold_case=True)
        langs = langs.dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy().astype(np.int64)[self.words.text_of_word()]
        seeds = np.array([xxhash.xxh64_intdigest(x.encode()) for x in self.langs.to_pylist()], dtype=np.uint64)
        self.keys = mixed(self.words.hashes() ^ seeds[self.lang])

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Which words have a next one in the same piece, and the keys of those pairs."""
        w = self.words
        stops = np.concatenate((np.zeros(1, dtype=np.int32), np.cumsum(STOPS[w.data], dtype=np.int32)))
        joined = stops[w.starts[1:]] == stops[w.ends[:-1]]
        text = w.text_of_word()
        first = np.flatnonzero(joined & (text[1:] == text[:-1]))
        return first, mixed(self.keys[first] * np.uint64(3) + self.keys[first + 1])

    def triples(self, pairs: KeySet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words open one of ``pairs``, which open two in a row, and the keys of the latter."""
        first, keys = self.pairs()
        known = pairs.holds(keys)
        opens, key = np.zeros(len(self.words) + 1, dtype=bool), np.zeros(len(self.words) + 1, dtype=np.uint64)
        opens[first], key[first] = known, keys
        two = np.flatnonzero(opens[:-1] & opens[1:])
        return opens[:-1], two, mixed(key[two] * np.uint64(5) + key[two + 1])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in byte_slices(batch, batch.column(1), SLICE):
            own = Pieces(rows.column(0), texts)
            names, number = encoded(own.words, INSIDE)
            n = max(1, len(names))
            combined, first, times = np.unique(own.lang * n + number, return_index=True, return_counts=True)
            lang, name = np.divmod(combined, n)
            yield pa.RecordBatch.from_arrays([own.langs.take(pa.array(lang)), names.take(pa.array(name)),
                                              pa.array(own.keys[first].view(np.int64)), pa.array(times)], names=["lang", "phrase", "key", "n"])


def collocations(spark: SparkSession, docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000,
                 share: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose words meet more often than by chance.

    Phrases are 2 to ``longest`` neighbouring words without a stop mark or line break between
    them, A-Z in lower case, that occur at least ``least`` times. A cut into two parts with
    ``l`` and ``r`` occurrences scores 1000 ``a`` ``n`` / (``l`` ``r``), rounded down, for ``a``
    occurrences of the phrase and ``n`` words in the language; the worst cut counts, the
    first one of equals. A phrase inside a longer one that has ``share`` percent of its
    occurrences or more is left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    and ``score``, best first, then by ``a`` and in byte order.

    Texts are paths through a de Bruijn graph, whose edges are phrases of the full length.
    From each word, the longest phrase that starts there is counted as one edge; it is
    shorter only where a piece of text ends, or where two or three words in a row are too rare
    to be in any result. What flows into a shorter phrase is then the sum of the edges that begin
    with it. Where a phrase has a single way on, both have equal counts and only the longer
    one stays. Passes before this one count words, pairs of neighbours and three words in a
    row, so that edges are kept only where all of these are frequent.

    Null texts are empty, a null language is ``und``, repeated rows count each time, and an
    empty table gives an empty one.
    """
    rows = docs.select(F.coalesce(F.col(quoted(lang)).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
    words = rows.mapInArrow(_words, "lang string, phrase string, key long, n long").groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))
    words = stored(spark, words, "words")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    single = words.where(F.col("n") >= least)
    known = spark.sparkContext.broadcast(KeySet.of(single))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, texts in byte_slices(batch, batch.column(1), SLICE):
                own = Pieces(some.column(0), texts)
                frequent = known.value.holds(own.keys)
                first, keys = own.pairs()
                keys, times = np.unique(keys[frequent[first] & frequent[first + 1]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], names=["key", "n"])

    neighbours = rows.mapInArrow(pairs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    met = spark.sparkContext.broadcast(KeySet.of(neighbours))

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, texts in byte_slices(batch, batch.column(1), SLICE):
                keys, times = np.unique(Pieces(some.column(0), texts).triples(met.value)[2], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], names=["key", "n"])

    in_a_row = rows.mapInArrow(triples, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    met_in_a_row = spark.sparkContext.broadcast(KeySet.of(in_a_row))

    def edges_of_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, texts in byte_slices(batch, batch.column(1), SLICE):
                own = Pieces(some.column(0), texts)
                on, two, keys = own.triples(met.value)
                goes_on = np.zeros(len(own.words) + longest, dtype=bool)
                goes_on[two] = met_in_a_row.value.holds(keys)
                size = 1 + on.astype(np.int64)
                for step in range(longest - 2):
                    on = on & goes_on[step:step + len(on)]
                    size += on
                at = np.flatnonzero(size > 1)
                _, start, times = np.unique(sums_of_runs(own.keys, at, at + size[at]), return_index=True, return_counts=True)
                start = at[start]
                data, starts, ends = own.words.data.tobytes(), own.words.starts, own.words.ends
                found = [b" ".join([data[a:b] for a, b in zip(starts[i:i + n].tolist(), ends[i:i + n].tolist(), strict=True)])
                         for i, n in zip(start.tolist(), size[start].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([own.langs.take(pa.array(own.lang[start])), pa.array(found, pa.binary()).cast(pa.string()),
                                                  pa.array(times)], names=["lang", "edge", "n"])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added_up(edges_of_slices(batches))

    graph = rows.mapInArrow(edges, "lang string, edge string, n long").groupBy("lang", "edge").agg(F.sum("n").alias("n"))
    split = graph.select("lang", F.split("edge", " ").alias("words"), "n")
    flow = split.select("lang", "n", F.explode(F.transform(F.sequence(F.lit(2), F.size("words")),
                                                           lambda k: F.slice("words", 1, k))).alias("words"))
    found = (flow.groupBy("lang", F.array_join("words", " ").alias("phrase"), F.size("words").alias("size"))
             .agg(F.sum("n").alias("a")).where(F.col("a") >= least))
    found = stored(spark, found, "phrases")

    parts = F.split("phrase", " ")
    inner = F.array(F.array_join(F.slice(parts, F.lit(1), F.col("size") - 1), " "), F.array_join(F.slice(parts, F.lit(2), F.col("size") - 1), " "))
    inside = (found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = found.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))

    counts = single.select("lang", "phrase", "n").union(found.select("lang", "phrase", "a"))
    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(parts, F.lit(1), k), " ").alias("head"), F.array_join(F.slice(parts, k + 1, F.col("size")), " ").alias("tail")))
    exact = "cast(1000 * cast(a as decimal(18,0)) * cast(n as decimal(18,0)) as decimal(38,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"
    scored = (left.select("lang", "phrase", "a", F.inline(cuts)).join(sizes, "lang")
              .join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
              .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("worst")))
    best = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "worst.l", "worst.r", "n", "worst.score"))
