"""Violation counts of the store's key, not-null and reference rules.

Each feed's null counts come from one aggregate.  Repeated event ids are counted
in blocks of 64 numbers, each a count and one bit per id: ids are given out one after
the other, so a task's rows fill few blocks, and only these are kept and shuffled.  The two reference rules count
the events of each key and join these counts to the distinct keys of the dimensions.  The result always has all thirteen rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMARY_KEYS = {"shoppers": "user_id", "products": "product_id", "shop_events": "id"}
NOT_NULL = {
    "shoppers": ["signup_date", "country"],
    "products": ["category", "price"],
    "shop_events": ["user_id", "event_type", "product_id", "timestamp"],
}


def repeated_numbers(df: DataFrame, key: str) -> DataFrame:
    """``violations``: rows of a whole-number key beyond the first of each value."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(key).bitwiseAND(F.lit(63)).cast("int"))
    marked = df.groupBy(F.shiftright(key, 6)).agg(F.count("*").alias("rows"), F.bit_count(F.bit_or(bit)).alias("ids"))
    return marked.agg(F.coalesce(F.sum(F.col("rows") - F.coalesce("ids", F.lit(0))), F.lit(0)).alias("violations"))


def _key_rows(table: str, df: DataFrame) -> DataFrame:
    key = PRIMARY_KEYS[table]
    counted = repeated_numbers(df, key) if table == "shop_events" else df.agg((F.count("*") - F.count_distinct(key)).alias("violations"))
    return counted.select(
        F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"), F.lit(key).alias("column_name"),
        F.col("violations").cast("long"),
    )


def _null_rows(table: str, df: DataFrame) -> DataFrame:
    cols = NOT_NULL[table]
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in cols])
    pairs = [
        F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                 F.col(f"nn_{c}").alias("violations"))
        for c in cols
    ]
    return agg.select(F.explode(F.array(*pairs)).alias("r")).select(
        F.lit(table).alias("table_name"), "r.rule", "r.column_name",
        F.col("r.violations").cast("long").alias("violations"),
    )


def _orphans(events: DataFrame, dim: DataFrame, column: str) -> DataFrame:
    # Not an anti-join: Spark would move it below the counts and sort single events.
    keys = dim.select(column).distinct().withColumn("known", F.lit(True))
    per_key = events.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    missing = per_key.join(keys, column, "left").where("known IS NULL")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
        F.lit("shop_events").alias("table_name"), F.lit("foreign_key").alias("rule"),
        F.lit(column).alias("column_name"), F.col("violations").cast("long"),
    )


def constraint_audit(shoppers: DataFrame, products: DataFrame, events: DataFrame) -> DataFrame:
    feeds = {"shoppers": shoppers, "products": products, "shop_events": events}
    parts = [
        *(rows(table, df) for table, df in feeds.items() for rows in (_key_rows, _null_rows)),
        _orphans(events.select("user_id"), shoppers, "user_id"),
        _orphans(events.select("product_id"), products, "product_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) over the raw feeds registered as views.
CONSTRAINT_AUDIT_SQL = """
SELECT 'shoppers' AS table_name, 'primary_key' AS rule, 'user_id' AS column_name,
       COUNT(*) - COUNT(DISTINCT user_id) AS violations FROM shoppers
UNION ALL SELECT 'shoppers', 'not_null', 'signup_date', COUNT(*) FILTER (WHERE signup_date IS NULL) FROM shoppers
UNION ALL SELECT 'shoppers', 'not_null', 'country', COUNT(*) FILTER (WHERE country IS NULL) FROM shoppers
UNION ALL SELECT 'products', 'primary_key', 'product_id', COUNT(*) - COUNT(DISTINCT product_id) FROM products
UNION ALL SELECT 'products', 'not_null', 'category', COUNT(*) FILTER (WHERE category IS NULL) FROM products
UNION ALL SELECT 'products', 'not_null', 'price', COUNT(*) FILTER (WHERE price IS NULL) FROM products
UNION ALL SELECT 'shop_events', 'primary_key', 'id', COUNT(*) - COUNT(DISTINCT id) FROM shop_events
UNION ALL SELECT 'shop_events', 'not_null', 'user_id', COUNT(*) FILTER (WHERE user_id IS NULL) FROM shop_events
UNION ALL SELECT 'shop_events', 'not_null', 'event_type', COUNT(*) FILTER (WHERE event_type IS NULL) FROM shop_events
UNION ALL SELECT 'shop_events', 'not_null', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM shop_events
UNION ALL SELECT 'shop_events', 'not_null', 'timestamp', COUNT(*) FILTER (WHERE "timestamp" IS NULL) FROM shop_events
UNION ALL SELECT 'shop_events', 'foreign_key', 'user_id', COUNT(*) FROM shop_events e
  WHERE e.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.user_id = e.user_id)
UNION ALL SELECT 'shop_events', 'foreign_key', 'product_id', COUNT(*) FROM shop_events e
  WHERE e.product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = e.product_id)
"""
