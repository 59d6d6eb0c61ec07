"""Segment profiles, names and chart data for labelled users.

Every function takes a *labelled* user frame: one row per user with
``cluster`` plus the behaviour features (``searches``, ``clicks``,
``click_ratio``, ``main_category``) and, where needed, ``pc_1``..``pc_5``.
The labels usually come from :mod:`cartwheel.operators.ml`, but any labels
work, which keeps these operators testable on their own.

Per-cluster results hold at most k rows, so windows or joins over them are
cheap; per-user work is a grouped aggregate.  Exact quartiles first reduce
each cluster to a histogram of distinct click-ratio values (ratios of small
integers, so there are few) and evaluate the percentile with frequencies,
instead of buffering every member of a cluster in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartwheel.functions.dates import ntz_literal
from cartwheel.operators.kpis import PURCHASE, money, price_as_decimal
from cartwheel.operators.ml import MAX_COMPONENTS

PC_COLUMNS = [f"pc_{i}" for i in range(1, MAX_COMPONENTS + 1)]
TOP_N = 3
DEFAULT_BINS = 20
# Naming thresholds, applied in this order with strict comparisons.
HIGH_INTENT_RATIO = 0.7
RESEARCH_SEARCHES = 20
WINDOW_SHOPPER_RATIO = 0.3
# Segment names, in rule order.
HIGH_INTENT = "High-Intent Shoppers"
RESEARCH = "Research-Oriented Users"
WINDOW_SHOPPERS = "Window Shoppers"
TECH = "Tech-Focused Users"
FASHION = "Fashion-Focused Users"
SEMANTIC_PREFIX = "Semantic Group "
BALANCED = "Balanced Users"
APPROX_QUANTILE_ACCURACY = 10_000


def segment_profiles(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("cluster").agg(
        F.count("*").alias("users"),
        F.avg("searches").alias("mean_searches"),
        F.avg("clicks").alias("mean_clicks"),
        F.avg("click_ratio").alias("mean_click_ratio"),
    )


def segment_semantic_profiles(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("cluster").agg(*[F.avg(c).alias(f"mean_{c}") for c in PC_COLUMNS])


def name_segments(profiles: DataFrame, semantic: DataFrame) -> DataFrame:
    """Apply the ordered naming rules to per-cluster means.

    Components count as kept when the cluster's mean_pc_1 is not NULL; the
    largest signed component mean decides rules 4 to 6 (first on ties).
    """
    means = F.filter(
        F.array(*[F.col(f"mean_{c}") for c in PC_COLUMNS]), lambda x: x.isNotNull()
    )
    top = F.array_position(means, F.array_max(means))
    name = (
        F.when(F.col("mean_click_ratio") > HIGH_INTENT_RATIO, F.lit(HIGH_INTENT))
        .when(F.col("mean_searches") > RESEARCH_SEARCHES, F.lit(RESEARCH))
        .when(F.col("mean_click_ratio") < WINDOW_SHOPPER_RATIO, F.lit(WINDOW_SHOPPERS))
        .when(F.size(means) == 0, F.lit(BALANCED))
        .when(top == 1, F.lit(TECH))
        .when(top == 2, F.lit(FASHION))
        .otherwise(F.concat(F.lit(SEMANTIC_PREFIX), F.col("cluster").cast("string")))
    )
    return profiles.join(semantic, "cluster", "inner").select(
        "cluster", name.alias("segment_name"), "mean_click_ratio", "mean_searches"
    )


def segment_names(labelled: DataFrame) -> DataFrame:
    return name_segments(segment_profiles(labelled), segment_semantic_profiles(labelled))


def top_categories(labelled: DataFrame, n: int = TOP_N, group: list[str] | None = None) -> DataFrame:
    """The n most common main categories per group, counting users."""
    keys = group or ["cluster"]
    counts = labelled.groupBy(*keys, "main_category").agg(F.count("*").alias("users"))
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("users"), F.asc("main_category"))
    )
    return (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= n)
        .select(*keys, "rank", "main_category", "users")
    )


def segment_members(labelled: DataFrame, cluster: int = 2) -> DataFrame:
    return labelled.where(F.col("cluster") == F.lit(cluster)).select(
        "user_id", "searches", "clicks", "click_ratio", "main_category"
    )


def segment_coordinates(labelled: DataFrame) -> DataFrame:
    return labelled.select("user_id", "cluster", "searches", "clicks", "pc_1", "pc_2")


def segment_shares(labelled: DataFrame) -> DataFrame:
    """Users per cluster as a percentage; the window runs over k rows only."""
    sizes = labelled.groupBy("cluster").agg(F.count("*").alias("users"))
    total = F.sum("users").over(Window.partitionBy())
    return sizes.select("cluster", "users", (F.col("users") * 100.0 / total).alias("share_pct"))


def click_ratio_quartiles(labelled: DataFrame) -> DataFrame:
    """Exact box-plot statistics of click_ratio per cluster."""
    histogram = (
        labelled.where(F.col("click_ratio").isNotNull())
        .groupBy("cluster", "click_ratio")
        .agg(F.count("*").alias("n"))
    )
    quartiles = histogram.groupBy("cluster").agg(
        F.percentile("click_ratio", [0.25, 0.5, 0.75], F.col("n")).alias("q")
    ).select(
        "cluster",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )
    fences = quartiles.select(
        "*",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"),
    )
    inside = F.col("click_ratio").between(F.col("lo"), F.col("hi"))
    # ``fences`` has one row per cluster: a broadcast by construction.
    stats = (
        histogram.join(F.broadcast(fences), "cluster", "inner")
        .groupBy("cluster", "q1", "median", "q3")
        .agg(
            F.min(F.when(inside, F.col("click_ratio"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("click_ratio"))).alias("upper_whisker"),
            F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).alias("outliers"),
        )
    )
    return stats.select(
        "cluster", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("long").alias("outliers"),
    )


def approx_click_ratio_quartiles(
    labelled: DataFrame, accuracy: int = APPROX_QUANTILE_ACCURACY
) -> DataFrame:
    """Quartiles from a mergeable quantile summary (rank error ~ 1/accuracy)."""
    q = F.percentile_approx("click_ratio", [0.25, 0.5, 0.75], accuracy)
    return (
        labelled.where(F.col("click_ratio").isNotNull())
        .groupBy("cluster")
        .agg(q.alias("q"))
        .select("cluster", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                F.col("q")[2].alias("q3"))
    )


def segment_category_mix(top: DataFrame, names: DataFrame) -> DataFrame:
    """Top-category user counts by segment name, averaged over same-name clusters."""
    return (
        top.join(names.select("cluster", "segment_name"), "cluster", "inner")
        .groupBy("segment_name", "main_category")
        .agg(F.count("*").alias("clusters"), F.avg("users").alias("mean_users"))
    )


def search_frequency_histogram(labelled: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Users per (cluster, search-count bin) with bins shared by all clusters.

    The global range is one aggregate row, read back as two numbers.
    """
    bounds = labelled.agg(F.min("searches").alias("lo"), F.max("searches").alias("hi")).first()
    if bounds["lo"] is None:
        return labelled.sparkSession.createDataFrame(
            [], "cluster int, bin int, bin_start double, bin_end double, users bigint"
        )
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    width = (hi - lo) / bins
    if width == 0:
        bin_expr = F.lit(0)
    else:
        raw = F.floor((F.col("searches") - F.lit(lo)) / F.lit(width)).cast("int")
        bin_expr = F.least(raw, F.lit(bins - 1))
    start = F.lit(lo) + F.col("bin").cast("double") * F.lit(width)
    return (
        labelled.groupBy("cluster", bin_expr.alias("bin"))
        .agg(F.count("*").alias("users"))
        .select(
            "cluster", "bin", start.alias("bin_start"), (start + F.lit(width)).alias("bin_end"),
            "users",
        )
    )


def pair_long_form(assignments: DataFrame, users: DataFrame, pairs) -> DataFrame:
    """(pair, user_id, cluster, first, second, main_category) for each pair.

    ``assignments`` holds (pair, user_id, cluster); the raw features come
    from ``users``.  Feature values are picked per pair with one CASE
    expression, so the user table is joined once.
    """
    first = F.lit(None).cast("double")
    second = F.lit(None).cast("double")
    for name, a, b in reversed(pairs):
        first = F.when(F.col("pair") == name, F.col(a).cast("double")).otherwise(first)
        second = F.when(F.col("pair") == name, F.col(b).cast("double")).otherwise(second)
    return assignments.join(users, "user_id", "inner").select(
        "pair", "user_id", "cluster", first.alias("first"), second.alias("second"), "main_category"
    )


def pairwise_cluster_stats(long_form: DataFrame) -> DataFrame:
    """Per pair and cluster: size, raw means and population deviations, top categories."""
    stats = long_form.groupBy("pair", "cluster").agg(
        F.count("*").alias("users"),
        F.avg("first").alias("mean_first"),
        F.stddev_pop("first").alias("std_first"),
        F.avg("second").alias("mean_second"),
        F.stddev_pop("second").alias("std_second"),
    )
    tops = (
        top_categories(long_form, group=["pair", "cluster"])
        .groupBy("pair", "cluster")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "main_category"))).alias("t"))
        .select("pair", "cluster", F.col("t.main_category").alias("top_categories"))
    )
    return stats.join(tops, ["pair", "cluster"], "inner")


def segment_outcomes(members: DataFrame, events: DataFrame, products: DataFrame, after: str, until: str) -> DataFrame:
    """Events, purchases and revenue of each segmented user between two instants.

    Events are added up per user before they meet the segments.
    """
    at = F.col("timestamp")
    window = events.where((at > ntz_literal(after)) & (at <= ntz_literal(until))).select("id", "user_id", "event_type", "product_id")
    bought = F.col("event_type") == PURCHASE
    per_user = (
        window.dropDuplicates(["id"])
        .join(products.select("product_id", "price"), "product_id", "left")
        .groupBy("user_id")
        .agg(F.count("*").alias("events"), F.count_if(bought).alias("purchases"), F.sum(F.when(bought, price_as_decimal())).alias("paid"))
    )
    return members.join(per_user, "user_id", "left").select(
        "user_id", "cluster", "segment_name",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "purchases")),
        money(F.coalesce("paid", F.lit(0))).alias("revenue"),
    )


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Per cluster: users, the share with events, buyers and revenue."""
    return outcomes.groupBy("cluster", "segment_name").agg(
        F.count("*").alias("users"),
        F.avg((F.col("events") > 0).cast("int")).alias("active_share"),
        F.count_if(F.col("purchases") > 0).alias("buyers"),
        money(F.sum(F.col("revenue").cast("decimal(18,2)"))).alias("revenue"),
    )
