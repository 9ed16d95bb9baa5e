"""The corpus pipeline: every stage keeps clean documents and all columns, and odd rows pass."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.rows import documents, vocabulary
from tests.llm.test_classifiers import junk, prose


@pytest.fixture
def folder(spark, scratch):
    rng, words = random.Random(10), vocabulary(10)
    rows = [(i, prose(rng, words)) for i in range(200)] + [(i, junk(rng, words, i % 3)) for i in range(200, 260)]
    item = " ".join(f"item{i}" for i in range(30))
    rows += [(300, rows[0][1]), (301, rows[1][1] + " more"), (302, rows[2][1] + " " + item), (303, None), (304, ""), (305, rows[3][1]), (305, rows[3][1]),
             (None, prose(rng, words))]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    marks = [(i, int(i < 200)) for i in range(260)]
    spark.createDataFrame(marks, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_drop_what_they_should_and_nothing_else(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    good = set(range(200)) | {300, 301, 302, 305, None}
    assert len(good - set(kept["quality"])) <= 2 and len(set(kept["quality"]) & set(range(200, 260))) <= 3
    for name in ("exact_dedup", "near_dedup", "decontaminate"):
        assert len(kept[name]) == len(set(kept[name]))
    assert not {0, 3} & set(kept["exact_dedup"]) and {300, 305} <= set(kept["exact_dedup"])
    assert {302} == set(kept["near_dedup"]) - set(kept["decontaminate"])
    packed = corpus_pipeline.packing(spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == set(kept["decontaminate"])


def test_empty_tables_pass_through_all_stages(spark, folder, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
