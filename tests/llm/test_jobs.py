"""The jobs' digests and checksums over stored tables, against the plain versions."""

from __future__ import annotations

import numpy as np
import pytest

from fareline.llm import jobs

from . import plain


@pytest.fixture(scope="module")
def given(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    return [(r["doc_id"], r["text"] or "") for r in rows]


@pytest.fixture(scope="module")
def ids(given):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(jobs.tokenizer_path()).encode_batch([t for _, t in given], add_special_tokens=False)
    return {k: x.ids for (k, _), x in zip(given, found, strict=True)}


def same(found, expected) -> None:
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_personal_data(spark, sf0001, given):
    found = jobs.personal_data(spark, sf0001).select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    same(found.collect(), [(k, *plain.personal(t)) for k, t in given])


def test_repeated_passages(spark, sf0001, given):
    expected = plain.without_repeats([t for _, t in given], 35)
    same(jobs.repeated_passages(spark, sf0001).collect(), [(k, n, gone, plain.sha(left)) for (k, _), (n, gone, left) in zip(given, expected, strict=True)])


def test_near_duplicates(spark, sf0001, given):
    prints = {k: plain.fingerprint(t) for k, t in given}
    groups = plain.groups(prints)
    same(jobs.near_duplicates(spark, sf0001).collect(), [(k, f"{p:016x}", groups[k]) for k, p in prints.items()])


def test_packed_sequences(spark, sf0001, ids):
    pieces: dict[int, list] = {}
    for p in jobs.packed_sequences(spark, sf0001).collect():
        pieces.setdefault(p["doc_id"], []).append(p)
    assert set(pieces) == set(ids)
    for key, own in pieces.items():
        whole, at = [*ids[key], 0], 0
        for p in sorted(own, key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"], p["ids_crc32"]) == (at, len(whole), plain.crc(whole[at:at + p["length"]]))
            at += p["length"]
        assert at == len(whole)


def test_token_files(spark, sf0001, ids):
    whole = [(k, [*own, 2]) for k, own in sorted(ids.items())]
    starts = np.cumsum([0, *(len(x) for _, x in whole)])
    same(jobs.token_files(spark, sf0001).collect(), [(k, int(a), len(x), plain.crc(x)) for (k, x), a in zip(whole, starts, strict=False)])


def test_benchmark_overlap(spark, sf0001, given):
    items = {str(r["item_id"]): r["text"] or "" for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()}
    found = jobs.benchmark_overlap(spark, sf0001).drop("n_near_items")
    same(found.collect(), [(k, *plain.overlap(t, items)) for k, t in given])
