"""From raw documents to packed training sequences, in stages that build on each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import packing, pii, quality, simhash
from fareline.llm.columns import stored
from fareline.llm.decontamination import find_benchmark_passages
from fareline.llm.jobs import tokenizer_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, which learn from the labelled ones."""
    forest = quality.fit_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    plain = docs.toDF(*(f"column_{i}" for i in range(len(docs.columns))))  # no name that the rules add
    judged = quality.judge_quality(plain, forest, text=plain.columns[docs.columns.index("text")]).where("kept")
    return judged.select(*plain.columns).toDF(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.near_duplicate_groups(spark, docs, keep=docs.columns).where("first").select("row.*")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark.

    They are told apart by their texts' digests, since equal texts have equal passages; ids may
    repeat or be null.
    """
    digest = F.unhex(F.sha2("text", 256))
    found = find_benchmark_passages(spark, docs.select(digest.alias("digest"), "text"), _table(spark, sf_dir, "benchmark"), key="digest")
    leaked = found.where("contaminated").select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, digest == F.col("leaked"), "left_anti")


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with tags in place of personal data."""
    return pii.mask_personal_data(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024 with little padding."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one gives for the next."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"), large_rows=True)
    return docs
