"""Search-to-purchase conversion: did a search lead to a purchase within a week?

A search converts when the same user purchases a product of the searched
category at a time t with ``search_ts < t <= search_ts + 7 days``.

This is a time-band join.  Joining every search to every purchase of the
same user and category would emit all pairs inside a group, and the heaviest
account would blow up.  Instead purchases are reduced to one row per
(user, category, day) holding the first and last purchase time of that day,
and each search probes the eight days its window touches:

* its own day converts if that day's last purchase is after the search,
* the six whole days in between convert if they hold any purchase,
* the eighth day converts if its first purchase is within the limit.

Each search meets at most eight pre-aggregated rows, so the work is linear
in searches plus purchases whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import week_start
from cartwheel.operators.kpis import PURCHASE

WINDOW_DAYS = 7


def purchase_days(events: DataFrame, products: DataFrame) -> DataFrame:
    """(user_id, category, day, first_ts, last_ts) of purchases.

    Repeated deliveries do not change a first or last time, so no
    de-duplication by id is needed.
    """
    return (
        events.where((F.col("event_type") == F.lit(PURCHASE)) & F.col("timestamp").isNotNull())
        .select("user_id", "product_id", "timestamp")
        .join(products.select("product_id", "category"), "product_id", "inner")
        .groupBy("user_id", "category", F.to_date("timestamp").alias("day"))
        .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    )


def search_to_purchase_conversion(
    searches: DataFrame, events: DataFrame, products: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Per category and Monday week of the search: searchers, converters, rate."""
    probes = (
        searches.where(F.col("category").isNotNull())
        .select("user_id", "category", "timestamp")
        .distinct()
        .withColumn("limit_ts", F.timestamp_add("DAY", F.lit(days), F.col("timestamp")))
        .select(
            "*",
            F.explode(F.sequence(F.lit(0), F.lit(days))).alias("offset"),
        )
        .withColumn("day", F.date_add(F.to_date("timestamp"), F.col("offset")))
    )
    hit = (
        F.when(F.col("offset") == 0, F.col("last_ts") > F.col("timestamp"))
        .when(F.col("offset") == days, F.col("first_ts") <= F.col("limit_ts"))
        .otherwise(F.col("first_ts").isNotNull())
    )
    converted = (
        probes.join(purchase_days(events, products), ["user_id", "category", "day"], "left")
        .groupBy("user_id", "category", "timestamp")
        .agg(F.max(F.coalesce(hit, F.lit(False))).alias("converted"))
    )
    per_user_week = converted.groupBy(
        week_start("timestamp").alias("week"), "category", "user_id"
    ).agg(F.max("converted").alias("converted"))
    return (
        per_user_week.groupBy("week", "category")
        .agg(
            F.count("*").alias("searchers"),
            F.count_if("converted").alias("converters"),
        )
        .select(
            "week",
            "category",
            "searchers",
            "converters",
            (F.col("converters") / F.col("searchers")).alias("conversion_rate"),
        )
    )


# Reference SQL (DuckDB) over the raw feeds registered as views.
def _conversion_sql() -> str:
    from cartwheel.operators.searches import VALID_SEARCHES_SQL

    return f"""
WITH s AS (SELECT DISTINCT user_id, category, "timestamp" FROM ({VALID_SEARCHES_SQL}) v
           WHERE category IS NOT NULL),
p AS (SELECT DISTINCT e.id, e.user_id, pr.category, e."timestamp"
      FROM shop_events e JOIN products pr ON e.product_id = pr.product_id
      WHERE e.event_type = 'purchased' AND e."timestamp" IS NOT NULL),
c AS (
  SELECT s.user_id, s.category, s."timestamp",
         EXISTS (SELECT 1 FROM p WHERE p.user_id = s.user_id AND p.category = s.category
                 AND p."timestamp" > s."timestamp"
                 AND p."timestamp" <= s."timestamp" + INTERVAL 7 DAY) AS converted
  FROM s
),
u AS (SELECT CAST(date_trunc('week', "timestamp") AS DATE) AS week, category, user_id,
             BOOL_OR(converted) AS converted
      FROM c GROUP BY 1, 2, 3)
SELECT week, category, COUNT(*) AS searchers, COUNT(*) FILTER (WHERE converted) AS converters,
       (COUNT(*) FILTER (WHERE converted))::DOUBLE / COUNT(*) AS conversion_rate
FROM u GROUP BY 1, 2
"""


SEARCH_TO_PURCHASE_CONVERSION_SQL = _conversion_sql()
