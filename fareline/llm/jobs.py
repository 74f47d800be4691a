"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and gives a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import packing, pii, quality, secret_scan, simhash, substring_dedup, token_counts, token_store
from fareline.llm.decontamination import find_benchmark_passages
from fareline.llm.phrases import collocations
from fareline.llm.set_overlap import overlap_groups
from fareline.llm.source_divergence import source_divergence
from fareline.session import fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document."""
    return secret_scan.find_secrets(_table(spark, data_dir, "documents"), keep=["doc_id"])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of the base kinds, their digest, and all spans."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [k.name for k in pii.BASE_KINDS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left of each document once passages that occur elsewhere are gone."""
    kept = substring_dedup.remove_repeated_passages(spark, _table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(spark, _table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules."""
    docs = _table(spark, data_dir, "documents")
    forest = quality.fit_quality(docs, _table(spark, data_dir, "labels"))
    return quality.judge_quality(docs, forest, keep=["doc_id"])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents' ids written to a binary store and read back by key."""
    path = fresh_dir(spark, "token-store")
    token_store.write_store(_table(spark, data_dir, "documents"), path, tokenizer_path())
    return token_store.read_store(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = find_benchmark_passages(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_path(), keep=["doc_id"])


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which ones."""
    return source_divergence(spark, _table(spark, data_dir, "documents"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(spark, _table(spark, data_dir, "documents"))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of word n-grams and its group of nearly equal ones."""
    return overlap_groups(spark, _table(spark, data_dir, "documents"))
