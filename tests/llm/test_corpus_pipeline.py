"""The corpus pipeline as a whole and stage by stage, on documents made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from starloom.llm import bpe, simhash

WORDS = "amber birch cedar delta ember flint grove hazel inlet jetty knoll larch marsh north ocean petal quartz ridge slate thorn".split()


def prose(seed: int, n: int = 400) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no folder of public vocabularies")
    path = str(tmp_path_factory.mktemp("corpus"))
    leak = "which mineral do the quiet masons of Veldmar polish every autumn? the answer is blue feldspar from the lower quarry."
    texts = [prose(1), prose(1), prose(2), prose(2).replace("amber", "Amber"), prose(3) + " " + leak, prose(4) + " Write to ann.lee@mail.example.org now.",
             None, "", "too short", prose(5)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[9], (None, prose(6), None, None, None), (None, prose(6), None, None, None), (9, prose(7), "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_the_pipeline_keeps_each_clean_text_once(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted((r.doc_id for r in rows), key=str) == [0, 2, 5, 9, 9, None]


def test_stages_keep_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.where("false")):
            out = stage(spark, given, folder)
            assert out.columns == docs.columns and out.count() <= given.count()


def test_one_row_of_each_near_duplicate_group_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = simhash.drop_near_duplicates(spark, docs, folder).collect()
    texts = [r.text or "" for r in kept]
    # Null, empty and equal texts are one group each; a doc_id with two texts keeps both.
    assert len(texts) == len(set(texts)) and sorted((r.doc_id for r in kept), key=str) == [0, 2, 4, 5, 6, 8, 9, 9, None]


def test_an_empty_corpus_gives_no_tokens(spark, folder, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
