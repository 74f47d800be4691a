"""The corpus pipeline, stage by stage. All texts here are made up for the tests."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from fareline.llm.jobs import tokenizer_path


def test_each_stage_takes_effect(spark, tmp_path):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(5000)]

    def prose(n: int = 80) -> str:
        return " ".join(rng.choice(words, n)) + "."

    item = prose(30)
    texts = [prose() for _ in range(30)]
    texts += [texts[0], "too short", None, "again and again " * 30, f"{prose()} {item} {prose()}", prose() + " write to someone@example.org"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    table, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == docs.columns
        left.append({r["doc_id"]: r["text"] for r in table.collect()})
    clean = set(range(30))
    assert set(left[0]) == clean | {30, 34, 35}
    assert set(left[1]) == clean | {34, 35}
    assert set(left[2]) == set(left[3]) == clean | {35}
    assert left[3][35].endswith("write to [EMAIL]")
    assert all(left[3][i] == texts[i] for i in clean)

    from tokenizers import Tokenizer

    ids = sum(len(x.ids) + 1 for x in Tokenizer.from_file(tokenizer_path()).encode_batch([*left[3].values()]))
    assert corpus_pipeline.run(spark, str(tmp_path)).agg({"length": "sum"}).first()[0] == ids


def test_contaminated_documents_leave_their_namesakes(spark, tmp_path):
    item = " ".join(f"item{i}" for i in range(12))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"see {item}"), (None, "clean"), (1, f"{item} again"), (1, "clean too"), (2, None)]
    left = corpus_pipeline.benchmark_decontamination(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert {tuple(r) for r in left.collect()} == {rows[1], rows[3], rows[4]}
