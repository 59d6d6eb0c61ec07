"""Signup cohorts and week-offset retention.

The event feed is first reduced to distinct (user, activity week) pairs with
a map-side partial aggregate, and only then joined to the users.  Catalyst
does not push aggregates below joins, so this order is written by hand: it
turns a per-event join (where one heavy account would make one join task
hold a large share of all rows) into a join of at most one row per user and
week.  Everything after the per-cohort aggregate works on at most eight
rows per cohort month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import month_label, week_offset, week_start
from cartwheel.operators.joins import join_users
from cartwheel.operators.kpis import PURCHASE, money, price_as_decimal

# Retention is followed for week offsets 0 to HORIZON_WEEKS - 1.
HORIZON_WEEKS = 8
LAST_WEEK = HORIZON_WEEKS - 1
HLL_LG_CONFIG_K = 14
# A sketch keeps up to 2 to this power users, 2 MB.
THETA_LG_ENTRIES = 18


def signed_up_users(shoppers: DataFrame) -> DataFrame:
    """Distinct users with a signup time, labelled with their cohort month."""
    return (
        shoppers.where(F.col("signup_date").isNotNull())
        .select("user_id", "signup_date")
        .dropDuplicates(["user_id"])
        .withColumn("cohort_month", month_label("signup_date"))
    )


def user_cohorts(shoppers: DataFrame) -> DataFrame:
    return signed_up_users(shoppers).select("user_id", "signup_date", "cohort_month")


def cohort_sizes(shoppers: DataFrame) -> DataFrame:
    """Distinct users per signup month, active or not."""
    return (
        shoppers.where(F.col("signup_date").isNotNull())
        .groupBy(month_label("signup_date").alias("cohort_month"))
        .agg(F.count_distinct("user_id").alias("total_users"))
    )


def activity_pairs(events: DataFrame) -> DataFrame:
    """Distinct (user_id, activity_week) over timestamped events."""
    return (
        events.where(F.col("timestamp").isNotNull())
        .select("user_id", week_start("timestamp").alias("activity_week"))
        .distinct()
    )


def user_activity_weeks(shoppers: DataFrame, events: DataFrame) -> DataFrame:
    """One row per known user and week with any event, with the cohort."""
    users = signed_up_users(shoppers).select("user_id", "cohort_month")
    return activity_pairs(events).join(users, "user_id", "inner").select(
        "user_id", "activity_week", "cohort_month"
    )


def cohort_activity(shoppers: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct active users per cohort and calendar week, any horizon."""
    return (
        user_activity_weeks(shoppers, events)
        .groupBy("cohort_month", "activity_week")
        .agg(F.count("*").alias("active_users"))
    )


def week_offsets(shoppers: DataFrame, events: DataFrame) -> DataFrame:
    """Per event of a known user: cohort, activity week and offset 0 to 7.

    The horizon filter runs before the de-duplication by id, so the id
    shuffle only carries events within eight weeks of their user's signup.
    """
    users = signed_up_users(shoppers)
    per_event = (
        events.where(F.col("timestamp").isNotNull())
        .select("id", "user_id", week_start("timestamp").alias("activity_week"))
    )
    return (
        join_users(per_event, users, "id")
        .withColumn("week_number", week_offset("signup_date", "activity_week"))
        .where(F.col("week_number").between(0, LAST_WEEK))
        .select("id", "user_id", "cohort_month", "activity_week", "week_number")
        .dropDuplicates(["id"])
    )


def retained_user_weeks(shoppers: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct (user, week offset 0..7) pairs with the user's cohort.

    Distinct activity weeks of one user give distinct offsets, so the
    pairs need no second de-duplication.
    """
    users = signed_up_users(shoppers)
    return (
        activity_pairs(events)
        .join(users, "user_id", "inner")
        .withColumn("week_number", week_offset("signup_date", "activity_week"))
        .where(F.col("week_number").between(0, LAST_WEEK))
        .select("user_id", "cohort_month", "week_number")
    )


def retention_active_counts(shoppers: DataFrame, events: DataFrame) -> DataFrame:
    """(cohort_month, week_number, active_users) with at least one active user."""
    return (
        retained_user_weeks(shoppers, events)
        .groupBy("cohort_month", "week_number")
        .agg(F.count("*").alias("active_users"))
    )


def with_cohort_size(counts: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Attach total_users; the sizes hold one row per month, so they are tiny."""
    return counts.join(F.broadcast(cohort_sizes(shoppers)), "cohort_month", "left")


def cohort_retention_counts(shoppers: DataFrame, events: DataFrame) -> DataFrame:
    counts = retention_active_counts(shoppers, events)
    return with_cohort_size(counts, shoppers).select(
        "cohort_month", "week_number", "active_users", "total_users"
    )


def approx_cohort_retention_counts(
    shoppers: DataFrame, events: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K
) -> DataFrame:
    """Retention counts with HLL sketches instead of a distinct shuffle."""
    users = signed_up_users(shoppers)
    timed = events.where(F.col("timestamp").isNotNull()).select("user_id", "timestamp")
    counts = (
        join_users(timed, users, "timestamp")
        .withColumn("week_number", week_offset("signup_date", week_start("timestamp")))
        .where(F.col("week_number").between(0, LAST_WEEK))
        .groupBy("cohort_month", "week_number")
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
        .select("cohort_month", "week_number", F.hll_sketch_estimate("sketch").alias("active_users"))
    )
    return with_cohort_size(counts, shoppers).select(
        "cohort_month", "week_number", "active_users", "total_users"
    )


def signup_sketches(shoppers: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """A sketch of the users of each ``cohort_month`` and ``first_week``.

    The first week is the one that starts with or right after the signup: offset 0.
    """
    monday = week_start("signup_date")
    at_midnight = F.col("signup_date") == monday.cast("timestamp_ntz")
    first_week = F.when(at_midnight, monday).otherwise(F.date_add(monday, 7))
    return signed_up_users(shoppers).groupBy("cohort_month", first_week.alias("first_week")).agg(
        F.theta_sketch_agg("user_id", lg_entries).alias("users")
    )


def activity_sketches(events: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """A sketch of the active users of each ``week``."""
    timed = events.where("timestamp IS NOT NULL AND user_id IS NOT NULL")
    return timed.groupBy(week_start("timestamp").alias("week")).agg(F.theta_sketch_agg("user_id", lg_entries).alias("active"))


def retention_from_sketches(signups: DataFrame, activity: DataFrame) -> DataFrame:
    """Retention counts from sketches alone: no event is joined to a user.

    Users common to both sketches are estimated.  That is exact while neither sketch
    is full; beyond, the error grows as a cohort gets small beside a week's users.
    """
    weeks = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(LAST_WEEK)), lambda w: F.date_add("first_week", w * 7)))
    common = F.theta_sketch_estimate(F.theta_intersection("users", "active"))
    return (
        signups.select("cohort_month", "users", weeks.alias("week_number", "week"))
        .join(activity, "week")
        .groupBy("cohort_month", "week_number")
        .agg(F.sum(common).alias("active_users"))
        .where("active_users > 0")
    )


def cohort_rows(counts: DataFrame) -> DataFrame:
    """One row per cohort with ``weeks``: the 8 active-user counts, zero-filled.

    A single aggregate per cohort replaces a grid join: the cohort's counts
    are gathered (at most eight small structs) and laid out by offset.
    """
    gathered = counts.groupBy("cohort_month").agg(
        F.collect_list(F.struct("week_number", "active_users")).alias("cells")
    )
    weeks = F.transform(
        F.sequence(F.lit(0), F.lit(LAST_WEEK)),
        lambda w: F.coalesce(
            F.aggregate(
                F.filter("cells", lambda c: c["week_number"] == w),
                F.lit(None).cast("long"),
                lambda acc, c: F.coalesce(acc, F.lit(0).cast("long")) + c["active_users"],
            ),
            F.lit(0).cast("long"),
        ),
    )
    return gathered.select("cohort_month", weeks.alias("weeks"))


def _long_form(rows: DataFrame, with_pct: bool) -> DataFrame:
    cells = rows.select("cohort_month", F.posexplode("weeks").alias("week_number", "active_users"))
    cols = [
        "cohort_month",
        F.col("week_number").cast("int").alias("week_number"),
        F.col("active_users").cast("long").alias("active_users"),
    ]
    if with_pct:
        week0 = F.nullif(F.col("weeks")[0], F.lit(0))
        pct = F.try_divide(F.col("active_users").cast("double") * F.lit(100.0), week0)
        cells = rows.select(
            "cohort_month", "weeks", F.posexplode("weeks").alias("week_number", "active_users")
        ).withColumn("retention_pct", pct)
        cols.append("retention_pct")
    return cells.select(*cols)


def zero_filled(counts: DataFrame) -> DataFrame:
    """Eight rows (weeks 0..7) for every cohort present in ``counts``."""
    return _long_form(cohort_rows(counts), with_pct=False)


def retention_matrix(shoppers: DataFrame, events: DataFrame) -> DataFrame:
    return zero_filled(retention_active_counts(shoppers, events))


def percentages_from_counts(counts: DataFrame) -> DataFrame:
    """Zero-filled long form with retention_pct, from one per-cohort aggregate."""
    return _long_form(cohort_rows(counts), with_pct=True)


def retention_percentages(shoppers: DataFrame, events: DataFrame) -> DataFrame:
    return percentages_from_counts(retention_active_counts(shoppers, events))


def week7(percentages: DataFrame) -> DataFrame:
    return percentages.where(
        (F.col("week_number") == LAST_WEEK) & F.col("retention_pct").isNotNull()
    )


def retention_summary_from(percentages: DataFrame) -> DataFrame:
    return week7(percentages).agg(
        F.avg("retention_pct").alias("mean_week7"),
        F.median("retention_pct").cast("double").alias("median_week7"),
        F.max("retention_pct").alias("max_week7"),
    )


def retention_trend_from(percentages: DataFrame) -> DataFrame:
    spark = percentages.sparkSession
    weeks = spark.range(HORIZON_WEEKS).select(F.col("id").cast("int").alias("week_number"))
    means = percentages.groupBy("week_number").agg(
        F.avg("retention_pct").alias("mean_retention_pct")
    )
    return weeks.join(means, "week_number", "left").select("week_number", "mean_retention_pct")


def best_cohort_from(percentages: DataFrame) -> DataFrame:
    return (
        week7(percentages)
        .orderBy(F.desc("retention_pct"), F.asc("cohort_month"))
        .limit(1)
        .select("cohort_month", F.col("retention_pct").alias("week7_pct"))
    )


def retention_summary(shoppers: DataFrame, events: DataFrame) -> DataFrame:
    return retention_summary_from(retention_percentages(shoppers, events))


def retention_trend(shoppers: DataFrame, events: DataFrame) -> DataFrame:
    return retention_trend_from(retention_percentages(shoppers, events))


def best_cohort(shoppers: DataFrame, events: DataFrame) -> DataFrame:
    return best_cohort_from(retention_percentages(shoppers, events))


def retention_grid(shoppers: DataFrame, events: DataFrame) -> DataFrame:
    """The cohort report's grid: zero-filled counts, cohort size and percentage."""
    pct = percentages_from_counts(retention_active_counts(shoppers, events))
    return with_cohort_size(pct, shoppers).select(
        "cohort_month", "week_number", "active_users", "total_users", "retention_pct"
    )


def cohort_revenue(shoppers: DataFrame, events: DataFrame, products: DataFrame) -> DataFrame:
    """Purchasers and revenue per cohort and week offset 0..7."""
    users = signed_up_users(shoppers)
    priced = products.where(F.col("price").isNotNull()).select("product_id", "price")
    purchases = (
        events.where((F.col("event_type") == F.lit(PURCHASE)) & F.col("timestamp").isNotNull())
        .select("id", "user_id", "product_id", "timestamp")
        .dropDuplicates(["id"])
        .join(priced, "product_id", "inner")
    )
    return (
        join_users(purchases, users, "id")
        .withColumn("week_number", week_offset("signup_date", week_start("timestamp")))
        .where(F.col("week_number").between(0, LAST_WEEK))
        .groupBy("cohort_month", "week_number")
        .agg(
            F.count_distinct("user_id").alias("purchasers"),
            money(F.sum(price_as_decimal())).alias("revenue"),
        )
    )


REPEAT_WINDOWS_WEEKS = [1, 4, 8]


def repeat_purchase_rate(shoppers: DataFrame, events: DataFrame) -> DataFrame:
    """Per cohort: purchasers, and the share buying again within 1, 4 and 8 weeks.

    A repeat is a purchase strictly later than the user's first purchase;
    the gap runs from the first to the earliest such purchase.  No user's
    purchase list is gathered: the first purchase is a partial aggregate,
    purchases are joined back to it in parts, and the earliest later
    purchase is another partial aggregate.
    """
    users = signed_up_users(shoppers).select("user_id", "cohort_month")
    purchases = (
        events.where((F.col("event_type") == F.lit(PURCHASE)) & F.col("timestamp").isNotNull())
        .select("id", "user_id", "timestamp")
        .dropDuplicates(["id"])
    )
    purchases = join_users(purchases, users.select("user_id"), "id", "left_semi")
    first = purchases.groupBy("user_id").agg(F.min("timestamp").alias("first_ts"))
    second = (
        join_users(purchases, first, "id")
        .where(F.col("timestamp") > F.col("first_ts"))
        .groupBy("user_id")
        .agg(F.min("timestamp").alias("second_ts"))
    )
    within = lambda weeks: F.col("second_ts") <= F.col("first_ts") + F.expr(f"INTERVAL '{7 * weeks}' DAY")
    per_user = first.join(second, "user_id", "left").join(users, "user_id")
    return per_user.groupBy("cohort_month").agg(
        F.count("*").alias("purchasers"),
        *[
            (F.count_if(within(w)) / F.count("*")).alias(f"repeat_{w}w")
            for w in REPEAT_WINDOWS_WEEKS
        ],
    )


# Reference SQL (DuckDB) over the raw feeds registered as views.
_USERS_SQL = """
SELECT DISTINCT user_id, signup_date, strftime(signup_date, '%Y-%m') AS cohort_month
FROM shoppers WHERE signup_date IS NOT NULL
"""

_WEEK_OFFSET_SQL = (
    "CAST(floor(epoch(CAST(date_trunc('week', e.\"timestamp\") AS TIMESTAMP) - u.signup_date)"
    " / 604800.0) AS INTEGER)"
)

USER_COHORTS_SQL = _USERS_SQL

COHORT_SIZES_SQL = """
SELECT strftime(signup_date, '%Y-%m') AS cohort_month, COUNT(DISTINCT user_id) AS total_users
FROM shoppers WHERE signup_date IS NOT NULL GROUP BY 1
"""

USER_ACTIVITY_WEEKS_SQL = f"""
SELECT DISTINCT e.user_id, CAST(date_trunc('week', e."timestamp") AS DATE) AS activity_week,
       u.cohort_month
FROM shop_events e JOIN ({_USERS_SQL}) u ON e.user_id = u.user_id
WHERE e."timestamp" IS NOT NULL
"""

COHORT_ACTIVITY_SQL = f"""
SELECT cohort_month, activity_week, COUNT(*) AS active_users
FROM ({USER_ACTIVITY_WEEKS_SQL}) a GROUP BY 1, 2
"""

WEEK_OFFSETS_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT e.id, e.user_id, u.cohort_month,
         CAST(date_trunc('week', e."timestamp") AS DATE) AS activity_week,
         {_WEEK_OFFSET_SQL} AS week_number
  FROM shop_events e JOIN ({_USERS_SQL}) u ON e.user_id = u.user_id
  WHERE e."timestamp" IS NOT NULL
) t WHERE week_number BETWEEN 0 AND 7
"""

_ACTIVE_SQL = f"""
SELECT cohort_month, week_number, COUNT(DISTINCT user_id) AS active_users
FROM ({WEEK_OFFSETS_SQL}) w GROUP BY 1, 2
"""

COHORT_RETENTION_COUNTS_SQL = f"""
SELECT a.cohort_month, a.week_number, a.active_users, s.total_users
FROM ({_ACTIVE_SQL}) a JOIN ({COHORT_SIZES_SQL}) s USING (cohort_month)
"""

RETENTION_MATRIX_SQL = f"""
SELECT c.cohort_month, CAST(w.week_number AS INTEGER) AS week_number,
       COALESCE(a.active_users, 0) AS active_users
FROM (SELECT DISTINCT cohort_month FROM ({_ACTIVE_SQL}) x) c
CROSS JOIN (SELECT range AS week_number FROM range(8)) w
LEFT JOIN ({_ACTIVE_SQL}) a ON a.cohort_month = c.cohort_month AND a.week_number = w.week_number
"""

RETENTION_PERCENTAGES_SQL = f"""
SELECT cohort_month, week_number, active_users,
       100.0 * active_users / NULLIF(MAX(CASE WHEN week_number = 0 THEN active_users END)
                                     OVER (PARTITION BY cohort_month), 0) AS retention_pct
FROM ({RETENTION_MATRIX_SQL}) m
"""

RETENTION_SUMMARY_SQL = f"""
SELECT AVG(retention_pct) AS mean_week7, MEDIAN(retention_pct) AS median_week7,
       MAX(retention_pct) AS max_week7
FROM ({RETENTION_PERCENTAGES_SQL}) p WHERE week_number = 7 AND retention_pct IS NOT NULL
"""

RETENTION_TREND_SQL = f"""
SELECT CAST(w.range AS INTEGER) AS week_number, AVG(p.retention_pct) AS mean_retention_pct
FROM range(8) w LEFT JOIN ({RETENTION_PERCENTAGES_SQL}) p ON p.week_number = w.range
GROUP BY 1
"""

BEST_COHORT_SQL = f"""
SELECT cohort_month, retention_pct AS week7_pct
FROM ({RETENTION_PERCENTAGES_SQL}) p WHERE week_number = 7 AND retention_pct IS NOT NULL
ORDER BY retention_pct DESC, cohort_month ASC LIMIT 1
"""

COHORT_REPORT_SQL = f"""
SELECT p.cohort_month, p.week_number, p.active_users, s.total_users, p.retention_pct
FROM ({RETENTION_PERCENTAGES_SQL}) p JOIN ({COHORT_SIZES_SQL}) s USING (cohort_month)
"""

COHORT_REVENUE_SQL = f"""
SELECT cohort_month, week_number, COUNT(DISTINCT user_id) AS purchasers,
       CAST(ROUND(SUM(CAST(price AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue
FROM (
  SELECT e.id, e.user_id, u.cohort_month, p.price,
         {_WEEK_OFFSET_SQL} AS week_number
  FROM (SELECT DISTINCT id, user_id, product_id, "timestamp" FROM shop_events
        WHERE event_type = 'purchased' AND "timestamp" IS NOT NULL) e
  JOIN ({_USERS_SQL}) u ON e.user_id = u.user_id
  JOIN products p ON e.product_id = p.product_id
  WHERE p.price IS NOT NULL
) t WHERE week_number BETWEEN 0 AND 7
GROUP BY 1, 2
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH p AS (
  SELECT DISTINCT e.id, e.user_id, e."timestamp" FROM shop_events e
  WHERE e.event_type = 'purchased' AND e."timestamp" IS NOT NULL
    AND e.user_id IN (SELECT user_id FROM ({_USERS_SQL}) u)
),
f AS (SELECT user_id, MIN("timestamp") AS first_ts FROM p GROUP BY user_id),
s AS (
  SELECT p.user_id, MIN(p."timestamp") AS second_ts
  FROM p JOIN f USING (user_id) WHERE p."timestamp" > f.first_ts GROUP BY p.user_id
)
SELECT u.cohort_month, COUNT(*) AS purchasers,
       COUNT(*) FILTER (WHERE epoch(s.second_ts - f.first_ts) <= 604800) / COUNT(*) AS repeat_1w,
       COUNT(*) FILTER (WHERE epoch(s.second_ts - f.first_ts) <= 4 * 604800) / COUNT(*) AS repeat_4w,
       COUNT(*) FILTER (WHERE epoch(s.second_ts - f.first_ts) <= 8 * 604800) / COUNT(*) AS repeat_8w
FROM f LEFT JOIN s USING (user_id) JOIN ({_USERS_SQL}) u USING (user_id)
GROUP BY u.cohort_month
"""
