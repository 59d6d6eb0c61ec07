"""Vectors for texts that the lookup lacks."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from cartwheel.operators.vector_lookup import extend_vectors
from cartwheel.plans.search import run_extend_query_vectors
from cartwheel.plans.segmentation import search_documents
from cartwheel.sources.tables import read_query_vectors


def test_withheld_texts_get_similar_vectors(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors, log = read_query_vectors(spark, folder), search_documents(spark, folder)
    withheld = F.pmod(F.xxhash64("search_query"), F.lit(10)) == 0
    known = {r.search_query: np.array(r.embedding) for r in vectors.where(withheld).collect()}
    found = [r for r in extend_vectors(log, vectors.where(~withheld)).collect() if r.search_query in known]
    assert found and {r.source for r in found} == {"learned"}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    assert np.mean([cosine(np.array(r.embedding), known[r.search_query]) for r in found]) >= 0.8


def test_every_text_gets_a_vector(spark, small_dir, out_dir):
    rows = run_extend_query_vectors(spark, small_dir, out_dir)
    assert rows.where("embedding IS NULL OR exists(embedding, x -> isnan(x))").isEmpty()
    assert rows.count() == search_documents(spark, small_dir).where("search_query IS NOT NULL").select("search_query").distinct().count()


def test_variants_share_a_vector(spark):
    # Made up texts: two of the lookup that differ in case only, and spellings of a new one.
    vectors = spark.createDataFrame([("Red Hat", [1.0, 0.0]), ("red hat", [0.0, 1.0]), ("red hat", [0.0, 1.0])], "search_query string, embedding array<double>")
    texts = ["red hat", " RED  hat", "red shoe", "Red\tShoe ", "", None]
    log = spark.createDataFrame([(t,) for t in texts], "search_query string")
    rows = extend_vectors(log, vectors).collect()
    got = {r.search_query: (r.source, r.embedding) for r in rows}
    assert got["red hat"] == ("lookup", [0.0, 1.0]) and got[" RED  hat"] == ("variant", [1.0, 0.0])
    assert got["red shoe"] == got["Red\tShoe "] and got["red shoe"][0] == got[""][0] == "learned"
    assert len(got) == len(rows) == 5
    assert extend_vectors(log, vectors.where("false")).where("embedding IS NOT NULL").isEmpty()
