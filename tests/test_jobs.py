"""End-to-end jobs: segmentation, encoders and report tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import embeddings
from cartwheel.plans import reports, segmentation
from cartwheel.sources.store import read_current
from cartwheel.sources.tables import read_products, read_shop_events


def test_segment_users_names_each_cluster_once(spark, data_dir, out_dir):
    out = segmentation.run_segment_users(spark, data_dir, output_dir=out_dir)
    assert out.count() > 0
    names = out.groupBy("cluster").agg(F.countDistinct("segment_name").alias("n")).collect()
    assert all(r.n == 1 for r in names)
    assert max(r.cluster for r in names) < 5
    written = spark.read.parquet(f"{out_dir}/segment_profiles")
    assert written.count() == len(names)


def test_segment_outcomes_follow_every_user(spark, small_dir, out_dir):
    rows = segmentation.run_segment_outcomes(spark, small_dir, output_dir=out_dir).collect()
    assert len({r.user_id for r in rows}) == len(rows) > 0
    members = {r.user_id: r.cluster for r in spark.read.parquet(f"{out_dir}/segmented_users").collect()}
    assert {r.user_id: r.cluster for r in rows} == members
    window = "timestamp > TIMESTAMP_NTZ '2025-02-01 00:00:00' AND timestamp <= TIMESTAMP_NTZ '2025-03-01 00:00:00'"
    events = read_shop_events(spark, small_dir).where(window).dropDuplicates(["id"]).toPandas()
    prices = read_products(spark, small_dir).toPandas().set_index("product_id").price
    for r in rows:
        own = events[events.user_id == r.user_id]
        bought = own[own.event_type == "purchased"]
        assert (r.events, r.purchases) == (len(own), len(bought))
        assert r.revenue == pytest.approx(prices.reindex(bought.product_id).sum())
    summary = read_current(spark, f"{out_dir}/segment_outcomes").collect()
    assert sum(s.users for s in summary) == len(rows)
    assert sum(s.revenue for s in summary) == pytest.approx(sum(r.revenue for r in rows))
    assert segmentation.run_segment_outcomes(spark, small_dir, as_of="2000-01-01 00:00:00").isEmpty()


def test_segment_users_stops_on_empty_window(spark, data_dir, out_dir):
    out = segmentation.run_segment_users(spark, data_dir, as_of="2000-01-01 00:00:00", output_dir=out_dir)
    assert out.count() == 0
    assert out.columns[-2:] == ["cluster", "segment_name"]


def test_hashed_encoder_is_deterministic_and_batch_free(spark):
    queries = spark.createDataFrame([("Red Shoes",), ("red  shoes",), ("",), ("shoes red",)], "search_query string")
    got = {r.search_query: r.embedding for r in embeddings.hashed_token_vectors(queries, 8).collect()}
    assert all(len(v) == 8 for v in got.values())
    assert got["Red Shoes"] == got["red  shoes"] == got["shoes red"]
    assert got[""] == [0.0] * 8
    alone = embeddings.hashed_token_vectors(queries.limit(1), 8).first()
    assert alone.embedding == got[alone.search_query]


def test_model_encoder_runs_a_stub_model(spark):
    def make_predict_fn():
        # Stand-in for a sentence encoder: text length and vowel count.
        def predict(texts: np.ndarray) -> np.ndarray:
            return np.array([[float(len(t)), float(sum(c in "aeiou" for c in t))] for t in texts])

        return predict

    queries = spark.createDataFrame([("jeans",), ("yoga mat",)], "search_query string")
    got = {r.search_query: r.embedding for r in embeddings.model_vectors(queries, make_predict_fn, 2).collect()}
    assert got == {"jeans": [5.0, 2.0], "yoga mat": [8.0, 3.0]}


def test_query_encoding_takes_a_model(spark, small_dir):
    def make_predict_fn():
        # Stand-in for a sentence encoder: text length only.
        return lambda texts: np.array([[float(len(t or ""))] for t in texts])

    vectors = reports.run_embed_queries(spark, small_dir, dimensions=1, make_predict_fn=make_predict_fn).collect()
    assert vectors and all(r.embedding == [float(len(r.search_query or ""))] for r in vectors)


def test_report_tables_are_registered(spark, data_dir, out_dir):
    listing = {r.table_name: r.rows for r in reports.run_report_tables(spark, data_dir, output_dir=out_dir).collect()}
    assert {
        "retention_grid", "segment_profiles", "pair_cluster_stats", "explained_variance", "segment_centres"
    } <= set(listing)
    assert spark.sql("SELECT COUNT(*) FROM retention_grid").first()[0] == listing["retention_grid"]


def test_segmentation_with_no_vector_matches(spark, tmp_path):
    from cartwheel import schemas

    # Made-up search log whose queries have no vectors.
    folder = str(tmp_path / "feeds")
    spark.createDataFrame(
        [("u1", "zzz", ["p1"], "2025-02-20T10:00:00", "Books"), ("u2", "yyy", [], "2025-02-21T10:00:00", "Toys")],
        schemas.USER_SEARCHES,
    ).write.parquet(f"{folder}/user_searches.parquet")
    spark.createDataFrame([("laptop", [1.0, 0.0])], schemas.QUERY_VECTORS).write.parquet(
        f"{folder}/query_vectors.parquet"
    )
    out = segmentation.run_segment_users(spark, folder, output_dir=str(tmp_path / "out"))
    assert out.count() == 0
    assert segmentation.run_pairwise_clusters(spark, folder).count() == 0


def test_pairwise_analysis_inertia_matches_assignments(spark, data_dir):
    from cartwheel.operators import ml

    users = segmentation.segmentable(segmentation.user_feature_table(spark, data_dir))
    assigned, stats = segmentation.pairwise_analysis_tables(users)
    pdf = users.toPandas().set_index("user_id")
    labels = assigned.toPandas()
    total_users = len(pdf)
    for name, a, b in ml.FEATURE_PAIRS:
        rows = [r for r in stats.collect() if r.pair == name]
        assert sum(r.users for r in rows) == total_users
        z = pdf[[a, b]].astype(float)
        z = (z - z.mean()) / z.std(ddof=0)
        lab = labels[labels.pair == name].set_index("user_id").cluster
        expected = 0.0
        for c in lab.unique():
            part = z.loc[lab[lab == c].index]
            expected += float(((part - part.mean()) ** 2).to_numpy().sum())
        assert rows[0].inertia == pytest.approx(expected, rel=1e-9)
