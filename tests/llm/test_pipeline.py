"""The corpus pipeline over a folder of made-up documents."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import numpy as np
import pytest

import corpus_pipeline
from cartwheel.session import checkpoint_root

DRAW = np.random.default_rng(6)
WORDS = ["".join(DRAW.choice(list("abcdefgh"), 6)) for _ in range(3000)]
sentence = lambda n: " ".join(DRAW.choice(WORDS, n))
QUESTION = "which of these rivers is the longest one in the whole of northern europe"
COPY = sentence(90)
# Made up: good texts, copies, a leaked question, a credential that never existed, junk and odd rows.
GOOD = {i: sentence(80) for i in range(1, 13)}
TEXTS = [*GOOD.items(), (20, COPY), (21, COPY + " end"), (21, COPY + " end"), (30, f"{sentence(40)} {QUESTION}? {sentence(40)}"),
         (40, f"{sentence(60)} token=abcdefghijklmnop1234"), (50, None), (51, ""), (52, "spam spam " * 60), (None, sentence(70))]


def write_feeds(spark, folder, texts):
    rows = [(k, t, "en", "web", len(t or "")) for k, t in texts]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k < 50), 0) for k, _ in texts if k]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def work_folders(spark):
    root = urlparse(checkpoint_root(spark)).path
    return {name for name in os.listdir(root) if "-" in name and not os.path.isdir(f"{root}/{name}/rdd-0") and name.count("-") != 4}


def test_decisions_take_effect_and_scratch_is_removed(spark, tmp_path):
    write_feeds(spark, tmp_path, TEXTS)
    before = work_folders(spark)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*GOOD, 20, 40, None}
    left = work_folders(spark) - before
    assert len(left) == 1 and left.pop().startswith("packing-")


def test_secrets_are_gone_before_packing(spark, tmp_path):
    write_feeds(spark, tmp_path, TEXTS)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    cleaned = corpus_pipeline.remove_secrets(spark, docs, str(tmp_path))
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    text = {r.doc_id: r.text for r in cleaned.collect()}
    assert text[40].endswith(" [secret]") and text[1] == GOOD[1] and text[50] is None


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, tmp_path, name, stage):
    write_feeds(spark, tmp_path, TEXTS[:1])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").where("false")
    assert stage(spark, docs, str(tmp_path)).isEmpty()
