"""Word use of sources, phrases and overlapping documents against their plain versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fareline.llm import phrases, set_overlap, source_divergence, terms
from fareline.llm.jobs import common_phrases, overlapping_documents, source_word_use

from . import plain

ODD_TEXTS = [None, "", " \n\t ", "one", "Ünïcödé ÜNÏ wörds\U0001F600 x1y", "a b a b; A. b", "--- 123 ---"]


def same(found, expected) -> None:
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def prose(rng, words: list[str], n: int) -> str:
    return " ".join(words[i] for i in np.minimum(rng.zipf(1.3, n), len(words)) - 1)


def test_divergence_of_sources(spark):
    rng = np.random.default_rng(11)
    words = [f"{a}{b}" for a in "abcdeéß" for b in "xyzuvw漢"]
    rows = [("en" if i % 3 else "de", f"s{i % 5}", prose(rng, words[i % 5:], 40), 1) for i in range(150)]
    rows += [(lang, source, t, 2) for t in ODD_TEXTS for lang, source in (("en", None), (None, "s1"), ("en", "s1"))]
    rows += [("fr", "s1", "seul", None), ("fr", "s2", None, None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, term int").repartition(4)
    given = [(a or "", b or "", c or "") for a, b, c, _ in rows]
    for top in (200, 7):  # the second cuts through ties
        same(source_divergence.source_divergence(spark, docs, top=top).collect(), plain.divergence(given, top=top))
    assert source_divergence.source_divergence(spark, docs.limit(0)).count() == 0


def test_shares_of_counts_beyond_64_bits():
    counts, total = np.array([0, 7 * 10 ** 14, 8 * 10 ** 15]), 8 * 10 ** 15 + 1
    assert source_divergence._shares(counts, np.array([total] * 3)).tolist() == [1 + 10 ** 9 * (int(c) + 1) // total for c in counts]


def test_divergence_of_stored_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("lang", "source", "text").collect()
    same(source_word_use(spark, sf0001).collect(), plain.divergence([tuple(x or "" for x in r) for r in rows]))


def test_phrases(spark):
    rng = np.random.default_rng(12)
    words = [f"{a}{b}" for a in "abcdé" for b in "xyz漢"]
    fixed = ["to be or not to be", "bed and  breakfast", "New\tYork city hall steps", "a a a a a a"]
    rows = [("en" if i % 4 else None, f"{prose(rng, words, 60)}. {fixed[i % 4]}, {prose(rng, words, 5)} {fixed[i % 3]}\n{fixed[1]}", i) for i in range(240)]
    rows += [("en", t, 0) for t in ODD_TEXTS] + [("", "alone", 1), (None, None, None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, text string, n int").repartition(4)
    given = [(a, b or "") for a, b, _ in rows]
    same(phrases.collocations(spark, docs, least=20).collect(), plain.phrases(given, 20))
    same(phrases.collocations(spark, docs, least=7, top=15, longest=3).collect(), plain.phrases(given, 7, 15, 3))
    assert phrases.collocations(spark, docs.limit(0)).count() == 0


def test_a_set_of_keys_misses_none(spark):
    keys = np.random.default_rng(1).integers(-1 << 63, 1 << 63, 5000)
    found = phrases.KeySet.of(spark.createDataFrame([(int(k),) for k in keys], "key long"))
    assert found.holds(keys).all()
    assert found.holds(keys + 1).mean() < 0.01


def test_counts_of_a_task_are_added_up():
    batch = pa.record_batch({"lang": ["en", "de", "en"], "edge": ["a b", "a b", "b a"], "n": [2, 1, 5]})
    once = pa.Table.from_batches(terms.added_up(iter([batch] * 50))).to_pylist()
    same([r.values() for r in once], [("en", "a b", 100), ("de", "a b", 50), ("en", "b a", 250)])
    passed_on = pa.Table.from_batches(terms.added_up(iter([batch] * 50), held=batch.nbytes)).to_pylist()
    assert 3 < len(passed_on) < 150
    assert sum(r["n"] for r in passed_on) == 400
    assert not list(terms.added_up(iter([])))


def test_phrases_of_stored_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("lang", "text").collect()
    same(common_phrases(spark, sf0001).collect(), plain.phrases([(a, b or "") for a, b in rows]))


def edited(rng, words: list[str], share: float) -> list[str]:
    """The words with some of them replaced."""
    return [f"new{rng.integers(1 << 40)}" if rng.random() < share else w for w in words]


def test_overlapping_documents(spark):
    rng = np.random.default_rng(13)
    texts = [*ODD_TEXTS, "one", "two words", "Two  Words", "w " * 50]
    for n in (4, 11, 12, 20, 22, 60, 200, 700):
        base = [f"w{i}" for i in rng.integers(0, 1000, n)]
        texts += [" ".join(base), " ".join(base).upper(), " ".join(base[1:]), " ".join(base[:-2])]
        texts += [" ".join(edited(rng, base, s)) for s in (0.01, 0.02, 0.03, 0.05) for _ in range(4)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root int, blocks string").repartition(5)
    expected = plain.jaccard_groups([t or "" for t in texts])
    assert len({r for _, r in expected}) < len(texts) - 40
    same(set_overlap.overlap_groups(spark, docs).collect(), [(i, n, r) for i, (n, r) in enumerate(expected)])
    assert set_overlap.overlap_groups(spark, docs.limit(0)).count() == 0
    keyless = set_overlap.overlap_groups(spark, spark.createDataFrame([(None, "a b c d"), (None, ""), (3, "a b c d"), (3, "a b c d")], "doc_id long, text string"))
    same(keyless.collect(), [(None, 2, 3), (None, 0, None), (3, 2, 3), (3, 2, 3)])


def test_overlapping_documents_in_many_tiles(spark, monkeypatch):
    rng = np.random.default_rng(14)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(edited(rng, base, 0.02)) for _ in range(60)]
    monkeypatch.setattr(set_overlap, "TILE", 5000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    same(set_overlap.overlap_groups(spark, docs).collect(), [(i, n, r) for i, (n, r) in enumerate(plain.jaccard_groups(texts))])


def test_linked_sets_share_a_column_block():
    rng = np.random.default_rng(15)
    for percent in (80, 90):
        bounds = set_overlap.SizeBounds(percent)
        for n in [*range(1, 60), 150, 1000, 4000]:
            own = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
            for _ in range(20 if n < 60 else 3):
                fewer = int(rng.integers(0, n - -(-percent * n // 100) + 1))
                more = 100 * (n - fewer) // percent - n
                other = np.unique(np.concatenate((rng.permutation(own)[fewer:], rng.integers(0, 1 << 63, more, dtype=np.uint64))))
                keys = np.concatenate((own, other))
                owner, found = set_overlap.block_keys(keys, np.array([0, n, len(keys)]), bounds)
                assert set(found[owner == 0].tolist()) & set(found[owner == 1].tolist()), (percent, n, fewer, more)


def test_overlap_of_stored_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    expected = plain.jaccard_groups([r["text"] or "" for r in rows])
    same(overlapping_documents(spark, sf0001).collect(), [(r["doc_id"], n, rows[root]["doc_id"]) for r, (n, root) in zip(rows, expected, strict=True)])
