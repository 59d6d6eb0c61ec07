"""Scaling, principal components and k-means on the user feature table.

Only small, bounded results reach the driver: one row of feature means and
deviations, a d x d covariance (d is the vector length), and k <= 5
cluster centres.  Everything per user stays distributed: projections and
nearest-centre assignments are built-in column expressions with the small
matrices inlined as literals, so they run inside whole-stage codegen.

k-means is fitted with MLlib (seeded k-means|| initialisation and Lloyd
iterations), then refined with a few Lloyd rounds written as DataFrame
aggregates until every user sits at the nearest member-mean centre.  The
refinement guarantees the stated law (each user is nearest to the mean of
its own cluster, ties to the lower number) and a canonical numbering.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEHAVIOUR_FEATURES = ["searches", "clicks", "click_ratio"]
MAX_COMPONENTS = 5
MAX_SEGMENTS = 5
PAIR_CLUSTERS = 3
PAIR_SEED = 42
# The three behaviour-feature pairs clustered separately, as (name, first, second).
FEATURE_PAIRS = [
    ("searches_vs_clicks", "searches", "clicks"),
    ("searches_vs_click_ratio", "searches", "click_ratio"),
    ("clicks_vs_click_ratio", "clicks", "click_ratio"),
]
MAX_REFINE_ROUNDS = 1000


# ---------------------------------------------------------------- scaling


@dataclass(frozen=True)
class Scaling:
    """Population mean and deviation of each feature."""

    means: dict[str, float]
    stds: dict[str, float]

    def z(self, name: str, source: Column | None = None) -> Column:
        """z-score of ``name``; 0 for a constant feature (deviation 0)."""
        col = F.col(name) if source is None else source
        mean, std = self.means[name], self.stds[name]
        if std is None or std == 0 or math.isnan(std):
            return F.lit(0.0)
        return (col.cast("double") - F.lit(mean)) / F.lit(std)


def fit_scaling(df: DataFrame, columns: list[str]) -> Scaling:
    """One aggregate pass; the single result row is all that is collected."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return Scaling(
        means={c: row[f"m_{c}"] for c in columns},
        stds={c: row[f"s_{c}"] for c in columns},
    )


def standardize(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """``z_<col>`` for each column, with population deviation."""
    scaling = fit_scaling(df, columns)
    return df.select(*(keep or []), *[scaling.z(c).alias(f"z_{c}") for c in columns])


# ---------------------------------------------------------------- PCA


@dataclass(frozen=True)
class Components:
    """Kept principal components of centred vectors."""

    mean: np.ndarray  # (d,)
    vectors: np.ndarray  # (d, k), unit columns, sign-fixed
    variance_ratio: list[float | None]  # length k
    k: int

    def scores(self, embedding: str = "embedding", n_out: int = MAX_COMPONENTS) -> list[Column]:
        """pc_1..pc_n_out: dot products of the centred vector; NULL beyond k."""
        centred = F.zip_with(embedding, _constant(self.mean), lambda x, m: x - m)
        out = []
        for i in range(n_out):
            if i < self.k:
                products = F.zip_with(centred, _constant(self.vectors[:, i]), lambda x, w: x * w)
                expr = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
            else:
                expr = F.lit(None).cast("double")
            out.append(expr.alias(f"pc_{i + 1}"))
        return out


def _constant(values: np.ndarray) -> Column:
    """An array constant; as text it is one expression at any length."""
    return F.split(F.lit(",".join(repr(float(v)) for v in values)), ",").cast("array<double>")


def _sign_fixed(vectors: np.ndarray) -> np.ndarray:
    """Each column signed so its largest-magnitude coordinate (first on ties) is positive."""
    fixed = vectors.copy()
    for i in range(fixed.shape[1]):
        j = int(np.argmax(np.abs(fixed[:, i])))
        if fixed[j, i] < 0:
            fixed[:, i] = -fixed[:, i]
    return fixed


def fit_components(
    users: DataFrame, embedding: str = "embedding", max_components: int = MAX_COMPONENTS
) -> Components:
    """Principal components of users' vectors, k = min(max, users, length).

    MLlib's PCA computes the covariance with a distributed Gramian
    (``treeAggregate``); only the d x d matrix reaches the driver.  Its
    ``transform`` does not centre, so scores subtract the mean here.
    """
    vec = users.select(array_to_vector(F.col(embedding)).alias("v"))
    stats = users.agg(
        F.count("*").alias("n"),
        F.max(F.size(embedding)).alias("d"),
    ).first()
    n, d = int(stats["n"]), int(stats["d"] or 0)
    k = min(max_components, n, d)
    if k == 0:
        return Components(np.zeros(d), np.zeros((d, 0)), [], 0)
    # Means and variances in one pass over the users.
    moments = vec.select(Summarizer.metrics("mean", "variance").summary(F.col("v")).alias("m")).first()["m"]
    mean, total = moments["mean"].toArray(), float(moments["variance"].toArray().sum())
    if n < 2:
        # One user: the centred vector is zero, every score is 0 and no
        # variance exists to explain (MLlib needs two rows for a covariance).
        return Components(mean, np.eye(d)[:, :k], [None] * k, k)
    model = PCA(k=k, inputCol="v", outputCol="p").fit(vec)
    vectors = _sign_fixed(model.pc.toArray())
    if total <= 0:
        ratios: list[float | None] = [None] * k
    else:
        ratios = [max(0.0, float(r)) for r in model.explainedVariance.toArray()]
    return Components(mean, vectors, ratios, k)


def reduce_embeddings(users: DataFrame, components: Components, keep: list[str]) -> DataFrame:
    return users.select(*keep, *components.scores())


def explained_variance(spark, components: Components) -> DataFrame:
    """One row per kept component with its share and the running total."""
    rows = []
    running = 0.0
    for i, r in enumerate(components.variance_ratio):
        if r is None:
            rows.append((i + 1, None, None))
        else:
            running += r
            rows.append((i + 1, float(r), float(min(running, 1.0))))
    return spark.createDataFrame(
        rows, "component int, variance_ratio double, cumulative_ratio double"
    )


# ---------------------------------------------------------------- k-means


def nearest(points: list[Column], centres: list[list[float]]) -> Column:
    """0-based index of the nearest centre (squared Euclidean), ties to lower.

    The centres enter as one array constant and the distances are array
    functions over it, so the generated code is the same whatever the
    centre values: each refinement round reuses the compiled plan instead
    of compiling new code with the centres inlined.
    """
    if len(centres) == 1:
        return F.lit(0)
    matrix = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    point = F.array(*[p.cast("double") for p in points])
    dists = F.transform(
        matrix,
        lambda centre: F.aggregate(
            F.zip_with(point, centre, lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ),
    )
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def _member_means(
    df: DataFrame, points: list[Column], centres: list[list[float]]
) -> list[list[float]]:
    """Means of the points assigned to each centre; empty clusters dropped."""
    dims = len(points)
    assigned = df.select(
        nearest(points, centres).alias("c"), *[p.alias(f"x{i}") for i, p in enumerate(points)]
    )
    rows = assigned.groupBy("c").agg(*[F.avg(f"x{i}").alias(f"x{i}") for i in range(dims)]).collect()
    return sorted([float(r[f"x{i}"]) for i in range(dims)] for r in rows)


def refine_centres(
    df: DataFrame, points: list[Column], centres: list[list[float]]
) -> list[list[float]]:
    """Lloyd rounds until centres equal the means of their members.

    Centres are kept sorted by coordinates (feature order), which fixes the
    cluster numbering.  Each round is one distributed aggregate returning at
    most k rows.
    """
    current = sorted([list(map(float, c)) for c in centres])
    for _ in range(MAX_REFINE_ROUNDS):
        updated = _member_means(df, points, current)
        if len(updated) == len(current) and all(
            math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
            for u, c in zip(updated, current)
            for a, b in zip(u, c)
        ):
            return updated
        current = updated
    raise RuntimeError(f"centres still move after {MAX_REFINE_ROUNDS} rounds of refinement")


def _renumber(prediction: Column, order: list[int]) -> Column:
    """Map MLlib's cluster index to the position of its centre in sorted order."""
    out = F.lit(None).cast("int")
    for new_index, old_index in enumerate(order):
        out = F.when(prediction == F.lit(old_index), F.lit(new_index)).otherwise(out)
    return out


def cluster(
    df: DataFrame, feature_cols: list[str], k: int, seed: int, max_iter: int = 100
) -> tuple[DataFrame, list[list[float]]]:
    """Seeded k-means; returns ``df`` with ``cluster`` and the sorted centres.

    MLlib fits the centres (k-means|| initialisation, Lloyd iterations to a
    tight tolerance) and assigns each row to its nearest centre inside the
    JVM.  One aggregate then checks that every centre equals the mean of
    its members; if not, exact Lloyd rounds continue here (one aggregate of
    at most k rows each) until the assignment is stable.  Clusters are numbered by their centres
    in sorted order, and empty clusters are dropped.
    """
    if k <= 1:
        row = df.agg(*[F.avg(c).alias(c) for c in feature_cols]).first()
        return df.withColumn("cluster", F.lit(0)), [[float(row[c]) for c in feature_cols]]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="_features").transform(df)
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=1e-9, featuresCol="_features", predictionCol="_pred"
    ).fit(assembled)
    predicted = model.transform(assembled).drop("_features")
    rows = predicted.groupBy("_pred").agg(*[F.avg(c).alias(c) for c in feature_cols]).collect()
    means = {r["_pred"]: [float(r[c]) for c in feature_cols] for r in rows}
    fitted = [list(map(float, c)) for c in model.clusterCenters()]
    stable = len(means) == len(fitted) and all(
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        for p, m in means.items()
        for a, b in zip(m, fitted[p])
    )
    if stable:
        order = sorted(means, key=lambda p: means[p])
        labelled = predicted.withColumn("cluster", _renumber(F.col("_pred"), order)).drop("_pred")
        return labelled, [means[p] for p in order]
    points = [F.col(c) for c in feature_cols]
    centres = refine_centres(df, points, sorted(means.values()))
    return df.withColumn("cluster", nearest(points, centres)), centres


def inertia(
    df: DataFrame, feature_cols: list[str], group_cols: list[str] | str = "cluster"
) -> DataFrame:
    """Per group: size, member means and sum of squared distances to them.

    The member means hold one row per group (a cluster, or a pair and
    cluster), so joining them back is a broadcast by construction.
    """
    keys = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    means = df.groupBy(*keys).agg(
        F.count("*").alias("users"), *[F.avg(c).alias(f"mean_{c}") for c in feature_cols]
    )
    sq = [(F.col(c) - F.col(f"mean_{c}")) * (F.col(c) - F.col(f"mean_{c}")) for c in feature_cols]
    dist = sq[0]
    for t in sq[1:]:
        dist = dist + t
    per_group = (
        df.select(*keys, *feature_cols)
        .join(F.broadcast(means), keys, "inner")
        .groupBy(*keys)
        .agg(F.sum(dist).alias("inertia"))
    )
    return means.join(per_group, keys, "inner")


def cluster_centers(labelled: DataFrame, feature_cols: list[str] = BEHAVIOUR_FEATURES) -> DataFrame:
    """Per given cluster: size, scaled and raw centres, scaled inertia.

    Features are z-scored over all labelled users (population deviation);
    the centre of a cluster is the mean of its members.
    """
    scaling = fit_scaling(labelled, feature_cols)
    scaled = labelled.select(
        "cluster",
        *[scaling.z(c).alias(f"scaled_{c}") for c in feature_cols],
        *[F.col(c).cast("double").alias(f"raw_{c}") for c in feature_cols],
    )
    per_cluster = inertia(scaled, [f"scaled_{c}" for c in feature_cols])
    raw = scaled.groupBy("cluster").agg(*[F.avg(f"raw_{c}").alias(f"raw_{c}") for c in feature_cols])
    return per_cluster.join(raw, "cluster", "inner").select(
        "cluster",
        "users",
        *[F.col(f"mean_scaled_{c}").alias(f"scaled_{c}") for c in feature_cols],
        *[f"raw_{c}" for c in feature_cols],
        "inertia",
    )
