"""All stages in a row, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, score string, lines string, removed_lines int"


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    text = lambda n: " ".join("".join(rng.choices(["ka", "lo", "mi", "ra", "tu"], k=4)) for _ in range(n))
    passage = text(30)
    texts = [text(40) for _ in range(60)]
    texts += [texts[3], f"{text(20)} {passage} {text(9)}", None, "", "12 34", texts[5] + "\n" + text(50)]
    rows = [(i, t, "xx", f"s{i % 2}", len(t or ""), 1, "mine", "mine", 7) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        kept.append({r.doc_id for r in docs.collect()})
    clean = set(range(60))
    assert kept[0] == clean | {60, 61, 65} and kept[1] == clean | {61, 65}
    assert kept[2] == clean | {61, 65} and kept[3] == clean | {65} and kept[4] <= kept[3]
    assert {r.score for r in docs.collect()} == {"mine"}


def test_stages_of_an_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], DOCS)
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
