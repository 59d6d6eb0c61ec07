"""Shop KPIs: weekly active users, purchase revenue and the purchase funnel.

Plans, as Catalyst builds them:

* Weekly active users is a two-level aggregate: a partial aggregate on
  (week, user_id) runs map-side, so even the heaviest account shrinks to one
  row per week and task before the shuffle; the final count per week reads
  only distinct pairs.
* Revenue keeps only exact ``'purchased'`` rows (pushed into the Parquet
  scan), drops repeated deliveries by id, then joins the catalogue.  The
  catalogue does not grow with the event volume, so AQE broadcasts it when
  its measured size is under the broadcast threshold and falls back to a
  sort-merge join otherwise.  Prices are summed as ``decimal(18,2)`` so the
  total is exact and independent of row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import week_start

PURCHASE = "purchased"

# Precision of the approximate distinct count: an HLL sketch with 2^14
# buckets has a relative standard error of about 0.8%; below a few
# thousand distinct users the sketch keeps exact coupons.
HLL_LG_CONFIG_K = 14


def money(total: F.Column) -> F.Column:
    """An exact decimal sum of prices, rounded to cents, as double."""
    return F.round(total, 2).cast("double")


def price_as_decimal(price: str = "price") -> F.Column:
    return F.col(price).cast("decimal(18,2)")


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Distinct users per Monday-start week over every timestamped row."""
    return (
        events.where(F.col("timestamp").isNotNull())
        .select(week_start("timestamp").alias("week"), "user_id")
        .groupBy("week")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def approx_weekly_active_users(events: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Weekly active users estimated with a mergeable HLL sketch.

    No shuffle of distinct (week, user) pairs is needed: each task builds a
    sketch per week and only sketches move.  Repeated rows hash to the same
    coupon and never change the estimate.
    """
    return (
        events.where(F.col("timestamp").isNotNull())
        .select(week_start("timestamp").alias("week"), "user_id")
        .groupBy("week")
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
        .select("week", F.hll_sketch_estimate("sketch").alias("active_users"))
    )


def purchased_events(events: DataFrame) -> DataFrame:
    """Purchase rows (exact, case-sensitive type), one per id, with the product."""
    return (
        events.where(F.col("event_type") == F.lit(PURCHASE))
        .select("id", "product_id")
        .dropDuplicates(["id"])
    )


def purchase_prices(events: DataFrame, products: DataFrame) -> DataFrame:
    """Each purchase with the category and current price of its product."""
    catalogue = products.select("product_id", "category", "price")
    return purchased_events(events).join(catalogue, "product_id", "inner").select(
        "id", "product_id", "category", "price"
    )


def revenue_per_category(events: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue-price revenue of purchases per category, one unit each."""
    priced = products.where(F.col("price").isNotNull()).select("product_id", "category", "price")
    return (
        purchased_events(events)
        .join(priced, "product_id", "inner")
        .groupBy("category")
        .agg(money(F.sum(price_as_decimal())).alias("total_revenue"))
    )


def weekly_revenue_per_category(events: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase count and revenue per Monday-start week and category."""
    purchases = (
        events.where((F.col("event_type") == F.lit(PURCHASE)) & F.col("timestamp").isNotNull())
        .select("id", "product_id", "timestamp")
        .dropDuplicates(["id"])
    )
    priced = products.where(F.col("price").isNotNull()).select("product_id", "category", "price")
    return (
        purchases.join(priced, "product_id", "inner")
        .groupBy(week_start("timestamp").alias("week"), "category")
        .agg(
            F.count("*").alias("purchases"),
            money(F.sum(price_as_decimal())).alias("revenue"),
        )
    )


FUNNEL_STEPS = ["viewed", "add-to-cart", "purchased"]


def funnel_conversion(events: DataFrame, products: DataFrame) -> DataFrame:
    """Users at each funnel step per Monday week and category, with step rates.

    Only the exact step types count.  A rate is the share of a step's users who
    also took the next step in the same week and category, so it is 1 at most.
    Rows are first reduced to one per (week, category, user), a partial
    aggregate that collapses the heaviest account.
    """
    names = ["viewers", "carters", "purchasers"]
    users = (
        events.where(F.col("timestamp").isNotNull() & F.col("event_type").isin(FUNNEL_STEPS))
        .select("user_id", "event_type", "product_id", week_start("timestamp").alias("week"))
        .join(products.select("product_id", "category"), "product_id", "inner")
        .groupBy("week", "category", "user_id")
        .agg(*[F.bool_or(F.col("event_type") == F.lit(step)).alias(name) for step, name in zip(FUNNEL_STEPS, names)])
    )
    both = lambda a, b: F.count_if(F.col(a) & F.col(b)).cast("double")
    rate = lambda a, b: F.try_divide(both(a, b), F.nullif(F.count_if(F.col(a)), F.lit(0)))
    return users.groupBy("week", "category").agg(
        *[F.count_if(F.col(name)).alias(name) for name in names],
        rate("viewers", "carters").alias("view_to_cart"),
        rate("carters", "purchasers").alias("cart_to_purchase"),
    )


def kpi_cells(weekly: DataFrame, revenue: DataFrame) -> DataFrame:
    """Both KPI results as (kpi, bucket, value) rows."""
    wau = weekly.select(
        F.lit("weekly_active_users").alias("kpi"),
        F.date_format("week", "yyyy-MM-dd").alias("bucket"),
        F.col("active_users").cast("double").alias("value"),
    )
    rev = revenue.select(
        F.lit("revenue_per_category").alias("kpi"),
        F.col("category").alias("bucket"),
        F.col("total_revenue").alias("value"),
    )
    return wau.unionByName(rev)


# Reference SQL (DuckDB) for the queries above, over the raw feeds
# registered as views under their table names.
WEEKLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('week', "timestamp") AS DATE) AS week,
       COUNT(DISTINCT user_id) AS active_users
FROM shop_events
WHERE "timestamp" IS NOT NULL
GROUP BY 1
"""

PURCHASED_EVENTS_SQL = """
SELECT DISTINCT id, product_id FROM shop_events WHERE event_type = 'purchased'
"""

PURCHASE_PRICES_SQL = """
SELECT e.id, e.product_id, p.category, p.price
FROM (SELECT DISTINCT id, product_id FROM shop_events WHERE event_type = 'purchased') e
JOIN products p ON e.product_id = p.product_id
"""

REVENUE_PER_CATEGORY_SQL = """
SELECT p.category,
       CAST(ROUND(SUM(CAST(p.price AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue
FROM (SELECT DISTINCT id, product_id FROM shop_events WHERE event_type = 'purchased') e
JOIN products p ON e.product_id = p.product_id
WHERE p.price IS NOT NULL
GROUP BY p.category
"""

WEEKLY_REVENUE_PER_CATEGORY_SQL = """
SELECT CAST(date_trunc('week', e."timestamp") AS DATE) AS week, p.category,
       COUNT(*) AS purchases,
       CAST(ROUND(SUM(CAST(p.price AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT id, product_id, "timestamp" FROM shop_events
      WHERE event_type = 'purchased' AND "timestamp" IS NOT NULL) e
JOIN products p ON e.product_id = p.product_id
WHERE p.price IS NOT NULL
GROUP BY 1, 2
"""

KPI_REPORT_SQL = f"""
SELECT 'weekly_active_users' AS kpi, strftime(week, '%Y-%m-%d') AS bucket,
       CAST(active_users AS DOUBLE) AS value
FROM ({WEEKLY_ACTIVE_USERS_SQL}) w
UNION ALL
SELECT 'revenue_per_category', category, total_revenue
FROM ({REVENUE_PER_CATEGORY_SQL}) r
"""

FUNNEL_CONVERSION_SQL = """
SELECT week, category,
       COUNT(*) FILTER (WHERE v) AS viewers,
       COUNT(*) FILTER (WHERE c) AS carters,
       COUNT(*) FILTER (WHERE b) AS purchasers,
       COUNT(*) FILTER (WHERE v AND c)::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE v), 0) AS view_to_cart,
       COUNT(*) FILTER (WHERE c AND b)::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE c), 0) AS cart_to_purchase
FROM (
  SELECT CAST(date_trunc('week', e."timestamp") AS DATE) AS week, p.category, e.user_id,
         bool_or(e.event_type = 'viewed') AS v, bool_or(e.event_type = 'add-to-cart') AS c,
         bool_or(e.event_type = 'purchased') AS b
  FROM shop_events e JOIN products p ON e.product_id = p.product_id
  WHERE e."timestamp" IS NOT NULL AND e.event_type IN ('viewed', 'add-to-cart', 'purchased')
  GROUP BY ALL
) s
GROUP BY week, category
"""
