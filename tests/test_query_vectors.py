"""Vectors learned from the search log, judged by an encoder's vectors that they never see."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from cartwheel.operators.query_vectors import learn_vectors
from cartwheel.plans.search import run_learn_query_vectors
from cartwheel.plans.segmentation import run_segment_users, search_documents
from cartwheel.sources.tables import read_query_vectors


def cosines(rows):
    rows = np.array(rows)
    rows = rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
    return (rows @ rows.T)[np.triu_indices(len(rows), 1)]


def rank_correlation(a, b):
    return np.corrcoef(pd.Series(a).rank(), pd.Series(b).rank())[0, 1]


@pytest.mark.parametrize(("size", "within"), [("sf0.01", None), ("sf0.1", 0.2)])
def test_similar_texts_lie_near_each_other(spark, out_dir, size, within):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    learned = {r.search_query: r.embedding for r in run_learn_query_vectors(spark, folder, output_dir=out_dir).collect()}
    known = {r.search_query: r.embedding for r in read_query_vectors(spark, folder).collect() if r.search_query in learned}
    ours, theirs = cosines([learned[t] for t in known]), cosines(list(known.values()))
    assert rank_correlation(ours, theirs) >= 0.35
    if within:
        counts = defaultdict(Counter)
        for r in search_documents(spark, folder).groupBy("search_query", "category").count().collect():
            counts[r["search_query"]][r["category"]] = r["count"]
        main = np.array([str(counts[t].most_common(1)[0][0]) for t in known])
        a, b = np.triu_indices(len(main), 1)
        same = main[a] == main[b]
        assert rank_correlation(ours[same], theirs[same]) >= within


def test_variants_share_a_vector_and_runs_agree(spark):
    # Made-up searches, one text in several spellings.
    rows = [("Café Cup", ["a", "b"], "Home"), (" café  cup", None, None), ("CAFÉ\tCUP", [], "Home"), ("", ["a"], "Toys"), (" ", None, None), ("???", None, None), (None, ["a"], "Home")]
    log = spark.createDataFrame(rows * 3, "search_query string, clicked_product_ids array<string>, category string")
    found = {r.search_query: r.embedding for r in learn_vectors(log).collect()}
    assert set(found) == {r[0] for r in rows} - {None}
    assert found["Café Cup"] == found[" café  cup"] == found["CAFÉ\tCUP"] != found[""] == found[" "]
    assert {len(v) for v in found.values()} == {128} and np.isfinite(list(found.values())).all()
    assert found == {r.search_query: r.embedding for r in learn_vectors(log.repartition(7, "category")).collect()}
    assert learn_vectors(log.where("false")).isEmpty()


def test_segmentation_takes_learned_vectors(spark, small_dir, out_dir):
    learned = run_learn_query_vectors(spark, small_dir, output_dir=out_dir)
    named = run_segment_users(spark, small_dir, output_dir=f"{out_dir}/segments", vectors=learned)
    assert not named.isEmpty()
