"""Segmentation jobs: search log -> user features -> components -> k-means.

The user feature table is the one large intermediate.  It is written to
the shared checkpoint folder (``DataFrame.checkpoint``) before any fitting,
because PCA, scaling, MLlib k-means and the refinement rounds all read it
again, and a written table survives lost executors while keeping lineage
short.  Fitting itself only moves bounded results to the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import ml, searches, segments
from cartwheel.operators.segment_model import SegmentModel
from cartwheel.session import ensure_checkpoint_dir, new_work_dir
from cartwheel.sources import store
from cartwheel.sources.tables import read_products, read_query_vectors, read_shop_events, read_user_searches

FEATURE_COLUMNS = ["user_id", "searches", "clicks", "click_ratio", "main_category"]


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches.valid_searches(read_user_searches(spark, data_dir))


def recent_documents(spark: SparkSession, data_dir: str, as_of: str, days: int) -> DataFrame:
    raw = searches.on_days_of_window(read_user_searches(spark, data_dir), as_of, days)
    return searches.recent_searches(searches.valid_searches(raw), as_of, days)


def user_feature_table(
    spark: SparkSession, data_dir: str, as_of: str | None = None, days: int | None = None
) -> DataFrame:
    docs = search_documents(spark, data_dir)
    if as_of is not None:
        docs = searches.recent_searches(docs, as_of, days or searches.DEFAULT_LOOKBACK_DAYS)
    return searches.user_features(docs, read_query_vectors(spark, data_dir))


def segmentable(features: DataFrame) -> DataFrame:
    """Users with searches and a vector, written to the checkpoint folder."""
    ensure_checkpoint_dir(features.sparkSession)
    return searches.segmentable_users(features).checkpoint(eager=True)


@dataclass
class Segmentation:
    users: DataFrame  # segmentable users with pc_1..pc_5
    components: ml.Components
    labelled: DataFrame | None = None  # users with cluster
    centres: list[list[float]] | None = None
    scaling: ml.Scaling | None = None


def with_components(users: DataFrame) -> Segmentation:
    comps = ml.fit_components(users)
    scored = users.select("*", *comps.scores())
    return Segmentation(scored, comps)


def cluster_users(seg: Segmentation, k_max: int = ml.MAX_SEGMENTS, seed: int = ml.PAIR_SEED) -> Segmentation:
    """k-means on z-scored behaviour features and the kept components."""
    users = seg.users
    cols = ml.BEHAVIOUR_FEATURES + [f"pc_{i + 1}" for i in range(seg.components.k)]
    n = users.count()
    if n == 0:
        seg.labelled = users.withColumn("cluster", F.lit(None).cast("int"))
        seg.centres = []
        return seg
    scaling = ml.fit_scaling(users, cols)
    # Materialise the scaled features once: every k-means iteration and
    # refinement round then reads plain columns instead of recomputing the
    # component projections and z-scores.
    scaled = users.select("*", *[scaling.z(c).alias(f"z_{c}") for c in cols]).checkpoint(eager=True)
    zcols = [f"z_{c}" for c in cols]
    clustered, centres = ml.cluster(scaled, zcols, min(k_max, n), seed)
    seg.labelled = clustered.drop(*zcols)
    seg.centres = centres
    seg.scaling = scaling
    return seg


def pairwise_assignments(
    users: DataFrame, k_max: int = ml.PAIR_CLUSTERS, seed: int = ml.PAIR_SEED
) -> tuple[DataFrame, dict[str, list[list[float]]]]:
    """(pair, user_id, cluster) for each feature pair, clustered separately."""
    n = users.count()
    if n == 0:
        empty = users.sparkSession.createDataFrame(
            [], "pair string, user_id string, cluster int, za double, zb double"
        )
        return empty, {}
    parts, centres = [], {}
    for name, a, b in ml.FEATURE_PAIRS:
        scaling = ml.fit_scaling(users, [a, b])
        scaled = users.select(
            "user_id", scaling.z(a).alias("za"), scaling.z(b).alias("zb")
        ).checkpoint(eager=True)
        clustered, c = ml.cluster(scaled, ["za", "zb"], min(k_max, n), seed)
        centres[name] = c
        parts.append(clustered.select(F.lit(name).alias("pair"), "user_id", "cluster", "za", "zb"))
    return reduce(DataFrame.unionByName, parts), centres


def pair_inertia(scaled_assignments: DataFrame) -> DataFrame:
    """Total within-cluster squared distance (scaled units) of each pair."""
    per_cluster = ml.inertia(scaled_assignments, ["za", "zb"], ["pair", "cluster"])
    return per_cluster.groupBy("pair").agg(F.sum("inertia").alias("inertia"))


def pairwise_analysis_tables(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pair assignments and per-cluster statistics with the pair's inertia."""
    assigned, _ = pairwise_assignments(users)
    assigned = assigned.checkpoint(eager=True)
    long_form = segments.pair_long_form(
        assigned.select("pair", "user_id", "cluster"), users, ml.FEATURE_PAIRS
    )
    stats = segments.pairwise_cluster_stats(long_form).join(
        F.broadcast(pair_inertia(assigned)), "pair", "inner"
    )
    return assigned.select("pair", "user_id", "cluster"), stats


# ------------------------------------------------------------- job entry points


def run_standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of searches, clicks and click ratio per user."""
    users = segmentable(user_feature_table(spark, data_dir))
    return ml.standardize(users, ml.BEHAVIOUR_FEATURES, keep=["user_id"])


def run_reduce_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five centred principal-component scores per user."""
    seg = with_components(segmentable(user_feature_table(spark, data_dir)))
    return seg.users.select("user_id", *segments.PC_COLUMNS)


def run_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share of each kept principal component, with running total."""
    comps = ml.fit_components(segmentable(user_feature_table(spark, data_dir)))
    return ml.explained_variance(spark, comps)


def run_cluster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means segment (k <= 5) of each searching user."""
    seg = cluster_users(with_components(segmentable(user_feature_table(spark, data_dir))))
    return seg.labelled.select("user_id", "cluster")


def run_pairwise_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way k-means cluster of each user for each behaviour-feature pair."""
    users = segmentable(user_feature_table(spark, data_dir))
    assigned, _ = pairwise_assignments(users)
    return assigned.select("pair", "user_id", "cluster")


def run_pairwise_analysis(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per pair and cluster: size, raw means and spreads, top categories, inertia."""
    out = output_dir or new_work_dir(spark, "pairwise_analysis")
    users = segmentable(user_feature_table(spark, data_dir))
    assigned, stats = pairwise_analysis_tables(users)
    store.write_table(assigned, f"{out}/pair_assignments")
    store.write_table(stats, f"{out}/pair_cluster_stats")
    return store.read_written(spark, f"{out}/pair_cluster_stats").select(
        "pair", "cluster", "users", "mean_first", "std_first", "mean_second", "std_second",
        "top_categories", "inertia",
    )


def run_segment_users(
    spark: SparkSession,
    data_dir: str,
    as_of: str = searches.DEFAULT_AS_OF,
    days: int = searches.DEFAULT_LOOKBACK_DAYS,
    output_dir: str | None = None,
    vectors: DataFrame | None = None,
) -> DataFrame:
    """The whole segmentation job over a lookback window, persisted as tables.

    ``vectors`` replaces the vector lookup of the data folder, which then isn't read.
    """
    columns = FEATURE_COLUMNS + ["cluster", "segment_name"]
    docs = recent_documents(spark, data_dir, as_of, days)
    if docs.isEmpty():
        return spark.createDataFrame(
            [], "user_id string, searches bigint, clicks bigint, click_ratio double, "
            "main_category string, cluster int, segment_name string"
        )
    out = output_dir or new_work_dir(spark, "segment_users")
    features = searches.user_features(docs, vectors if vectors is not None else read_query_vectors(spark, data_dir))
    store.write_table(features, f"{out}/user_features")
    users = segmentable(store.read_written(spark, f"{out}/user_features"))
    seg = cluster_users(with_components(users))
    labelled = seg.labelled.checkpoint(eager=True)
    names = segments.segment_names(labelled)
    profiles = (
        segments.segment_profiles(labelled)
        .join(names.select("cluster", "segment_name"), "cluster")
        .join(
            segments.top_categories(labelled)
            .groupBy("cluster")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "main_category"))).alias("t"))
            .select("cluster", F.col("t.main_category").alias("top_categories")),
            "cluster",
            "left",
        )
        .join(segments.segment_semantic_profiles(labelled), "cluster")
    )
    store.write_table(profiles, f"{out}/segment_profiles")
    assigned, stats = pairwise_analysis_tables(users)
    store.write_table(assigned, f"{out}/pair_assignments")
    store.write_table(stats, f"{out}/pair_cluster_stats")
    store.write_table(ml.explained_variance(spark, seg.components), f"{out}/explained_variance")
    store.write_table(ml.cluster_centers(labelled), f"{out}/segment_centres")
    result = labelled.join(F.broadcast(names.select("cluster", "segment_name")), "cluster").select(
        *columns
    )
    store.write_table(result, f"{out}/segmented_users")
    return store.read_written(spark, f"{out}/segmented_users")


def run_segment_migration(
    spark: SparkSession,
    data_dir: str,
    as_of: str = searches.DEFAULT_AS_OF,
    days: int = searches.DEFAULT_LOOKBACK_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Where the users of the window before last belong now.

    The earlier window is segmented and the model stored; the later window's users
    are placed in these segments.  An earlier window without searches stops the job
    with no rows.
    """
    earlier = (dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days)).isoformat(" ")
    docs = recent_documents(spark, data_dir, earlier, days)
    vectors = read_query_vectors(spark, data_dir)
    nothing = spark.createDataFrame([], "user_id string, cluster_before int, cluster_now int")
    if docs.isEmpty():
        return nothing
    seg = cluster_users(with_components(segmentable(searches.user_features(docs, vectors))))
    if seg.scaling is None:
        return nothing
    out = output_dir or new_work_dir(spark, "segment_migration")
    SegmentModel(seg.components, seg.scaling, seg.centres).save(spark, f"{out}/model")
    before = seg.labelled.select("user_id", F.col("cluster").alias("cluster_before"))
    store.write_table(before, f"{out}/segmented_users")
    later = searches.user_features(recent_documents(spark, data_dir, as_of, days), vectors)
    now = SegmentModel.load(spark, f"{out}/model").place(searches.segmentable_users(later))
    return store.read_written(spark, f"{out}/segmented_users").join(
        now.withColumnRenamed("cluster", "cluster_now"), "user_id", "full"
    )


def run_segment_outcomes(
    spark: SparkSession,
    data_dir: str,
    as_of: str = searches.DEFAULT_AS_OF,
    days: int = 28,
    output_dir: str | None = None,
) -> DataFrame:
    """What the users of each search segment did in the ``days`` after it was made.

    Also writes ``segment_outcomes``: per cluster its users, the share that came back,
    the buyers and the revenue.  Without searches to segment there is no output.
    """
    out = output_dir or new_work_dir(spark, "segment_outcomes")
    cutoff = (dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days)).isoformat(" ")
    members = run_segment_users(spark, data_dir, as_of=cutoff, output_dir=out).select("user_id", "cluster", "segment_name")
    result = segments.segment_outcomes(members, read_shop_events(spark, data_dir), read_products(spark, data_dir), cutoff, as_of)
    if members.isEmpty():
        return result
    result = store.replace_table(result, f"{out}/user_outcomes")
    store.replace_table(segments.outcome_summary(result), f"{out}/segment_outcomes")
    return result
