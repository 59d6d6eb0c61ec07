"""Invariants of scaling, principal components and k-means."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import ml, searches
from cartwheel.operators.segment_model import SegmentModel
from cartwheel.plans import segmentation
from cartwheel.sources.tables import read_query_vectors


@pytest.fixture(scope="module")
def users(spark, data_dir):
    return segmentation.segmentable(segmentation.user_feature_table(spark, data_dir))


def test_standardize_population_form(spark):
    df = spark.createDataFrame([("a", 3.0, 5.0), ("b", 2.0, 5.0), ("c", 1.0, 5.0)], "user_id string, x double, c double")
    got = {r.user_id: (r.z_x, r.z_c) for r in ml.standardize(df, ["x", "c"], keep=["user_id"]).collect()}
    assert got["a"][0] == pytest.approx(1.224745, abs=1e-6)
    assert got["b"] == (0.0, 0.0)
    assert got["c"][1] == 0.0


def test_components_match_numpy(users):
    comps = ml.fit_components(users)
    x = np.array([r.embedding for r in users.select("embedding").collect()])
    centred = x - x.mean(axis=0)
    _, s, vt = np.linalg.svd(centred, full_matrices=False)
    assert comps.k == min(5, x.shape[0], x.shape[1])
    for i in range(comps.k):
        assert abs(float(np.dot(comps.vectors[:, i], vt[i]))) == pytest.approx(1.0, abs=1e-6)
        j = int(np.argmax(np.abs(comps.vectors[:, i])))
        assert comps.vectors[j, i] > 0
    ratios = (s**2 / np.sum(s**2))[: comps.k]
    assert comps.variance_ratio == pytest.approx(list(ratios), abs=1e-9)
    scored = users.select(*comps.scores()).toPandas()
    assert scored["pc_1"].mean() == pytest.approx(0.0, abs=1e-9)
    variances = [scored[f"pc_{i + 1}"].var() for i in range(comps.k)]
    assert variances == sorted(variances, reverse=True)


def test_kmeans_assigns_each_user_to_nearest_member_mean(users):
    seg = segmentation.cluster_users(segmentation.with_components(users))
    cols = ml.BEHAVIOUR_FEATURES + [f"pc_{i + 1}" for i in range(seg.components.k)]
    scaling = ml.fit_scaling(seg.labelled, cols)
    pdf = seg.labelled.select("cluster", *[scaling.z(c).alias(c) for c in cols]).toPandas()
    labels = pdf["cluster"].to_numpy()
    x = pdf[cols].to_numpy()
    k = labels.max() + 1
    assert sorted(set(labels)) == list(range(k))
    centres = np.array([x[labels == c].mean(axis=0) for c in range(k)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-9).all()


def test_single_user_gets_cluster_zero(spark, users):
    one = users.limit(1).checkpoint()
    seg = segmentation.cluster_users(segmentation.with_components(one))
    assert [r.cluster for r in seg.labelled.collect()] == [0]


def test_planted_groups_are_recovered(spark):
    rows = [(f"u{i}", float(10 * g + i % 3), float(g)) for g in range(3) for i in range(20)]
    df = spark.createDataFrame(rows, "user_id string, a double, b double")
    clustered, centres = ml.cluster(df, ["a", "b"], 3, seed=42)
    got = clustered.groupBy("b").agg(F.countDistinct("cluster").alias("n")).collect()
    assert all(r.n == 1 for r in got) and len(centres) == 3


def test_cluster_centres_inertia_sums_to_total(spark):
    df = spark.createDataFrame([(f"u{i}", s, c, c / s, s % 2) for i, (s, c) in enumerate(
        [(1, 1), (2, 0), (3, 5), (4, 4), (5, 1), (6, 2)])], "user_id string, searches long, clicks long, click_ratio double, cluster int")
    out = ml.cluster_centers(df).collect()
    pdf = df.toPandas()
    z = (pdf[["searches", "clicks", "click_ratio"]] - pdf[["searches", "clicks", "click_ratio"]].mean()) / pdf[
        ["searches", "clicks", "click_ratio"]].std(ddof=0)
    total = 0.0
    for c in (0, 1):
        part = z[pdf.cluster == c]
        total += float(((part - part.mean()) ** 2).to_numpy().sum())
    assert sum(r.inertia for r in out) == pytest.approx(total)


def test_refinement_from_poor_centres_reaches_a_stable_partition(spark):
    rows = [(float(x), float(y)) for x in range(6) for y in (0, 10)]
    df = spark.createDataFrame(rows, "a double, b double")
    points = [F.col("a"), F.col("b")]
    centres = ml.refine_centres(df, points, [[0.0, 0.0], [0.5, 0.0], [5.0, 5.0]])
    pdf = df.select("a", "b", ml.nearest(points, centres).alias("c")).toPandas()
    x = pdf[["a", "b"]].to_numpy()
    for c, centre in enumerate(centres):
        assert np.allclose(x[pdf.c == c].mean(axis=0), centre)
    d = ((x[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(x)), pdf.c.to_numpy()] <= d.min(axis=1) + 1e-12).all()


def test_nearest_breaks_ties_to_the_lower_centre(spark):
    df = spark.createDataFrame([(1.0,)], "a double")
    assert df.select(ml.nearest([F.col("a")], [[0.0], [2.0]]).alias("c")).first().c == 0


def test_long_vectors_keep_the_plan_small(spark):
    rng = np.random.default_rng(1)
    vectors = [(f"q{i}", rng.normal(size=384).tolist()) for i in range(40)]
    lookup = spark.createDataFrame(vectors, "search_query string, embedding array<double>")
    log = lookup.selectExpr(
        "search_query AS user_id", "search_query", "array('p') AS clicked_product_ids", "TIMESTAMP_NTZ '2025-01-01' AS timestamp", "'Toys' AS category"
    )
    users = searches.user_features(log, lookup)
    components = ml.fit_components(users)
    scores = users.select("user_id", *components.scores())
    matrix = np.array([v for _, v in vectors])
    expected = (matrix - matrix.mean(axis=0)) @ components.vectors
    got = {r.user_id: list(r)[1:] for r in scores.collect()}
    assert np.allclose([got[q] for q, _ in vectors], expected)


def test_later_users_are_placed_in_the_earlier_segments(spark, data_dir, tmp_path):
    day = "2025-01-30 00:00:00"
    same = segmentation.run_segment_migration(spark, data_dir, output_dir=str(tmp_path / "m")).toPandas()
    assert same["user_id"].is_unique and same[["cluster_before", "cluster_now"]].notna().any(axis=1).all()
    model = SegmentModel.load(spark, str(tmp_path / "m" / "model"))
    docs = segmentation.recent_documents(spark, data_dir, day, 30)
    users = searches.segmentable_users(searches.user_features(docs, read_query_vectors(spark, data_dir)))
    placed = {r.user_id: r.cluster for r in model.place(users).collect()}
    before = same.dropna(subset=["cluster_before"])
    assert placed == dict(zip(before["user_id"], before["cluster_before"].astype(int)))
    assert segmentation.run_segment_migration(spark, data_dir, as_of="2020-01-01 00:00:00").isEmpty()
