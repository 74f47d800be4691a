"""Audit how far the sources of each language differ in the words they use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.columns import byte_slices, quoted, stored
from fareline.llm.terms import encoded, sums_by_key
from fareline.llm.words import Words

#: Bytes of a term: ASCII letters, and all of characters beyond ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[ord("a"):ord("z") + 1] = True
LETTERS[0x80:] = True

#: Terms of a language that are compared at once between all of its sources.
BLOCK_TERMS = 2048

#: Shares of all words are whole numbers of billionths.
SCALE = 1_000_000_000


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of texts: occurrences of each term by language and source, and texts with it."""
    for batch in batches:
        for rows, texts in byte_slices(batch, batch.column(2), 4 << 20):
            langs, sources = (rows.column(i).dictionary_encode() for i in (0, 1))
            words = Words(texts, LETTERS, fold_case=True)
            terms, number = encoded(words, LETTERS)
            n = max(1, len(terms))
            in_text, times = np.unique(words.text_of_word() * n + number, return_counts=True)
            text, term = np.divmod(in_text, n)
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            keys, times, texts_with = sums_by_key(group[text] * n + term, times, np.ones(len(text), dtype=np.int64))
            group, term = np.divmod(keys, n)
            lang, source = np.divmod(group, max(1, len(sources.dictionary)))
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), terms.take(pa.array(term)),
                 pa.array(times), pa.array(texts_with)], names=["lang", "source", "term", "n", "docs"])


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(count: Column, words: Column, terms: Column) -> Column:
    """One and the billionths that ``count + 1`` is of ``words + terms``, exactly, rounded down."""
    whole = (count + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return _div(whole, (words + terms).cast("decimal(20,0)")) + 1


def _shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same for arrays: three decimal digits at a time, so that nothing passes 64 bits."""
    rest, share = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest %= total
    return share + 1


def _between_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of terms, the divergence of each source from each other one."""
    for batch in batches:
        for lang, names, words, n_terms, terms in zip(*batch.columns, strict=True):
            names, by_term = names.values, terms.values
            size = 0 if by_term is None else len(by_term)
            counts = np.zeros((size, len(names)), dtype=np.int64)
            if size:
                entries = by_term.flatten()
                row = np.repeat(np.arange(size), pc.list_value_length(by_term).to_numpy())
                counts[row, pc.index_in(entries.field("source"), names).to_numpy()] = entries.field("n").to_numpy()
            total = words.values.to_numpy() + n_terms.as_py()
            share = _shares(counts, np.maximum(total, 1))
            found = np.zeros((len(names), len(names)), dtype=np.int64)
            for i in range(len(names)):
                gap = share[:, i:i + 1] - share
                found[i] = (gap * gap // share).sum(axis=0)
            one, other = np.nonzero(~np.eye(len(names), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * len(one), pa.string()), names.take(pa.array(one)), names.take(pa.array(other)),
                 pa.array(found[one, other])], names=["lang", "source", "item", "value"])


def source_divergence(spark: SparkSession, docs: DataFrame, min_docs: int = 3, top: int = 200,
                      text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Rank, for each source of a language, the other sources and its own terms by divergence.

    A term is a run of letters, A-Z in lower case; a language keeps those in at least
    ``min_docs`` of its documents. With p and q the shares of a term in two collections, in
    billionths and smoothed by one occurrence, its divergence is the whole part of
    (p - q)^2 / q. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1, highest value first, equal ones in byte order of the item), for two parts:

    - ``pair``: every other source of the language, with the sum over all kept terms;
    - ``term``: the first ``top`` terms that the source uses more than the language does.

    Terms with the same counts in source and language have the same divergence, so it is
    worked out and ranked for such cells of counts, and only cells that reach the first
    ``top`` are opened. Sources are compared in blocks of terms, whose sums Spark adds up.

    Null texts are empty; null languages and sources are ''. A source without terms is
    compared like others; a language without kept terms has pairs of value 0. Repeated rows
    count each time; an empty table gives an empty one. A block holds ``BLOCK_TERMS`` counts
    for each source of a language in memory.
    """
    rows = docs.select(*(F.coalesce(F.col(quoted(c)).cast("string"), F.lit("")).alias(n)
                         for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counted = (rows.mapInArrow(_counts, "lang string, source string, term string, n long, docs long")
               .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    terms = counted.groupBy("lang", "term").agg(
        F.sum("n").alias("whole"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("by_source"))
    terms = stored(spark, terms.where(F.col("docs") >= min_docs).drop("docs"), "terms")
    spread = terms.select("lang", "term", "whole", F.inline("by_source"))

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("whole").alias("lang_words"))
    groups = (rows.select("lang", "source").distinct()
              .join(spread.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0))
    groups = stored(spark, groups, "term-sources")

    cells = spread.groupBy("lang", "source", "n", "whole").agg(F.count("*").alias("members")).join(groups, ["lang", "source"])
    p, q = _share(F.col("n"), F.col("words"), F.col("terms")), _share(F.col("whole"), F.col("lang_words"), F.col("terms"))
    cells = (cells.select("lang", "source", "n", "whole", "members", p.alias("p"), q.alias("q")).where("p > q")
             .select("lang", "source", "n", "whole", "members", _div((F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")).alias("value")))
    of_group = Window.partitionBy("lang", "source")
    falling = of_group.orderBy(F.desc("value"))
    levels = (cells.groupBy("lang", "source", "value").agg(F.sum("members").alias("members"))
              .withColumn("level", F.row_number().over(falling)).where(F.col("level") <= top)
              .withColumn("before", F.sum("members").over(falling.rowsBetween(Window.unboundedPreceding, -1)))
              .where(F.coalesce("before", F.lit(0)) < top).select("lang", "source", "value"))
    chosen = stored(spark, cells.join(levels, ["lang", "source", "value"]).drop("members"), "term-cells")
    by_term = (spread.join(chosen, ["lang", "source", "n", "whole"])
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
               .withColumn("rank", F.row_number().over(of_group.orderBy(F.desc("value"), "item"))).where(F.col("rank") <= top))

    sizes = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "words"))).alias("own"), F.first("terms").alias("terms"))
    sizes = stored(spark, sizes.select("lang", F.col("own.source").alias("names"), F.col("own.words").alias("words"), "terms"), "term-sources")
    n_blocks = F.ceil(F.col("terms") / BLOCK_TERMS)
    blocks = (terms.join(sizes.select("lang", "terms"), "lang")
              .groupBy("lang", F.pmod(F.xxhash64("term"), n_blocks).alias("block")).agg(F.collect_list("by_source").alias("by_term")))
    by_pair = (sizes.join(blocks, "lang", "left").select("lang", "names", "words", "terms", "by_term")
               .mapInArrow(_between_sources, "lang string, source string, item string, value long")
               .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
               .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
               .withColumn("rank", F.row_number().over(of_group.orderBy(F.desc("value"), "item"))))
    return by_pair.unionByName(by_term)
