"""What each customer did: visits, purchases that searches led to, and profiles.

One account can hold a large share of all rows, so no step gathers a user's raw
actions in one task.  Visits are first formed inside single days, of which each
has 48 at most, and only these are joined across midnight.  Purchases meet clicks
per user and product.  Profile figures are partial sums per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import month_label
from cartwheel.operators.deliveries import one_per_id
from cartwheel.operators.kpis import PURCHASE, money, price_as_decimal
from cartwheel.operators.searches import UNKNOWN_CATEGORY, VALID_SEARCHES_SQL, behaviour, fine_counts

VISIT_GAP = "INTERVAL 30 MINUTES"
VISIT_COUNTS = ["searches", "events", "purchases"]


def _visits(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join a key's rows that lie at most ``VISIT_GAP`` apart; rows must not overlap in part."""
    in_order = Window.partitionBy(*keys).orderBy("session_start")
    apart = F.col("session_start") > F.lag("session_end").over(in_order) + F.expr(VISIT_GAP)
    return (
        rows.withColumn("first", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("number", F.sum("first").over(in_order))
        .groupBy(*keys, "number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(c).alias(c) for c in VISIT_COUNTS],
        )
        .drop("number")
    )


def user_sessions(searches: DataFrame, events: DataFrame) -> DataFrame:
    """Visits: a user's searches and shop events with no longer pause than 30 minutes.

    Repeated deliveries of an event count once, repeated search documents each time.
    """
    event = F.col("timestamp").isNotNull()
    bought = F.coalesce(F.col("event_type") == F.lit(PURCHASE), F.lit(False)).cast("long")
    once = one_per_id(events.where(event).select("id", "user_id", "timestamp", bought.alias("bought")))
    actions = searches.selectExpr("user_id", "timestamp", "1L AS searches", "0L AS events", "0L AS purchases").unionAll(
        once.selectExpr("user_id", "timestamp", "0L", "1L", "bought")
    )
    instants = actions.groupBy("user_id", F.to_date("timestamp").alias("day"), F.col("timestamp").alias("session_start")).agg(
        F.max("timestamp").alias("session_end"), *[F.sum(c).alias(c) for c in VISIT_COUNTS]
    )
    return _visits(_visits(instants, ["user_id", "day"]).drop("day"), ["user_id"])


def _priced(products: DataFrame) -> DataFrame:
    return products.where("price IS NOT NULL").select("product_id", price_as_decimal().alias("price"))


def search_revenue_attribution(searches: DataFrame, events: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per search text.

    A purchase is credited to the latest search of its user, up to that instant,
    from which the user clicked the product; of several, to the smallest text.
    """
    moment = ["user_id", "product_id", "timestamp"]
    known = F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    bought = (
        events.where(known & (F.col("event_type") == F.lit(PURCHASE)))
        .select("id", *moment)
        .dropDuplicates(["id"])
        .groupBy(*moment)
        .agg(F.count("*").alias("n"))
    )
    clicked = (
        searches.where(known & F.col("search_query").isNotNull())
        .select("user_id", F.explode("clicked_product_ids").alias("product_id"), "timestamp", "search_query")
        .groupBy(*moment)
        .agg(F.min("search_query").alias("search_query"))
    )
    # Clicks of the same instant are peers in this order, so they count too.
    so_far = Window.partitionBy("user_id", "product_id").orderBy("timestamp")
    credited = (
        bought.unionByName(clicked, allowMissingColumns=True)
        .withColumn("search_query", F.last("search_query", ignorenulls=True).over(so_far))
        .where(F.col("n").isNotNull() & F.col("search_query").isNotNull())
    )
    return (
        credited.join(_priced(products), "product_id")
        .groupBy("search_query", "user_id")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("price")).alias("spent"))
        .groupBy("search_query")
        .agg(F.sum("n").alias("purchases"), F.count("*").alias("buyers"), money(F.sum("spent")).alias("revenue"))
    )


def customer_profiles(shoppers: DataFrame, events: DataFrame, products: DataFrame, searches: DataFrame) -> DataFrame:
    """One row per registered user with signup, shop activity, spending and searches."""
    users = shoppers.where("user_id IS NOT NULL").select("user_id", "signup_date", "country").dropDuplicates(["user_id"])
    bought = F.col("event_type") == F.lit(PURCHASE)
    shop = (
        one_per_id(events.select("id", "user_id", "event_type", "product_id", "timestamp"))
        .join(_priced(products), "product_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(bought).alias("purchases"),
            money(F.sum(F.when(bought, F.col("price")))).alias("revenue"),
            F.max("timestamp").alias("last_event"),
        )
    )
    found = behaviour(fine_counts(searches))
    or_zero: dict[str, Column] = {c: F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ["events", "purchases", "searches", "clicks"]}
    return users.join(shop, "user_id", "left").join(found, "user_id", "left").select(
        "user_id",
        month_label("signup_date").alias("cohort_month"),
        "country",
        or_zero["events"],
        or_zero["purchases"],
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        or_zero["searches"],
        or_zero["clicks"],
        F.coalesce("main_category", F.lit(UNKNOWN_CATEGORY)).alias("main_category"),
        F.greatest("last_event", "last_search").alias("last_active"),
    )


# Reference SQL (DuckDB) over the raw feeds registered as views.
USER_SESSIONS_SQL = f"""
WITH a AS (
  SELECT user_id, "timestamp" AS t, 1 AS s, 0 AS e, 0 AS p FROM ({VALID_SEARCHES_SQL}) v
  UNION ALL
  SELECT user_id, "timestamp", 0, 1, CASE WHEN event_type = 'purchased' THEN 1 ELSE 0 END
  FROM (SELECT DISTINCT ON (id) * FROM shop_events WHERE "timestamp" IS NOT NULL) d),
b AS (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS before FROM a),
c AS (SELECT *, SUM(CASE WHEN before IS NULL OR t > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS n FROM b)
SELECT user_id, MIN(t), MAX(t), SUM(s)::BIGINT, SUM(e)::BIGINT, SUM(p)::BIGINT FROM c GROUP BY user_id, n
"""

SEARCH_REVENUE_ATTRIBUTION_SQL = f"""
WITH p AS (SELECT DISTINCT e.id, e.user_id, e.product_id, e."timestamp" AS t, CAST(pr.price AS DECIMAL(18, 2)) AS price
           FROM shop_events e JOIN products pr USING (product_id)
           WHERE e.event_type = 'purchased' AND e."timestamp" IS NOT NULL AND pr.price IS NOT NULL),
c AS (SELECT DISTINCT user_id, unnest(clicked_product_ids) AS product_id, "timestamp" AS t, search_query
      FROM ({VALID_SEARCHES_SQL}) v WHERE search_query IS NOT NULL),
m AS (SELECT p.*, c.search_query, row_number() OVER (PARTITION BY p.id ORDER BY c.t DESC, c.search_query) AS place
      FROM p JOIN c ON p.user_id = c.user_id AND p.product_id = c.product_id AND c.t <= p.t)
SELECT search_query, COUNT(*), COUNT(DISTINCT user_id), SUM(price)::DOUBLE FROM m WHERE place = 1 GROUP BY 1
"""

CUSTOMER_PROFILES_SQL = f"""
WITH u AS (SELECT DISTINCT ON (user_id) * FROM shoppers WHERE user_id IS NOT NULL),
e AS (SELECT user_id, COUNT(*) AS events, COUNT(*) FILTER (WHERE event_type = 'purchased') AS purchases,
             SUM(CAST(price AS DECIMAL(18, 2))) FILTER (WHERE event_type = 'purchased') AS revenue, MAX("timestamp") AS t
      FROM (SELECT DISTINCT ON (id) * FROM shop_events) d LEFT JOIN products USING (product_id) GROUP BY 1),
v AS ({VALID_SEARCHES_SQL}),
s AS (SELECT user_id, COUNT(search_query) AS searches, SUM(COALESCE(len(clicked_product_ids), 0))::BIGINT AS clicks,
             MAX("timestamp") AS t FROM v GROUP BY 1),
m AS (SELECT DISTINCT ON (user_id) user_id, category FROM (
        SELECT user_id, category, COUNT(*) AS n FROM v WHERE category IS NOT NULL GROUP BY 1, 2) k
      ORDER BY user_id, n DESC, category)
SELECT u.user_id, strftime(signup_date, '%Y-%m'), country, COALESCE(events, 0), COALESCE(purchases, 0),
       COALESCE(revenue, 0)::DOUBLE, COALESCE(searches, 0), COALESCE(clicks, 0), COALESCE(category, 'unknown'),
       GREATEST(e.t, s.t)
FROM u LEFT JOIN e USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN m USING (user_id)
"""
