"""Declared schemas of the raw feeds and of the typed store tables.

Schemas are always declared, never inferred: Parquet files written by other
tools may disagree on nullability or widen a type, and JSON or CSV inference
would need an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw user export: one row per registered user, repeated rows are copies.
SHOPPERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("signup_date", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
    ]
)

# Product catalogue.
PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# Raw event feed in landing order; ``loaded_at`` is when the row landed.
SHOP_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Search documents as exported: the timestamp is ISO local date-time text.
USER_SEARCHES = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("search_query", T.StringType()),
        T.StructField("clicked_product_ids", T.ArrayType(T.StringType())),
        T.StructField("timestamp", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

# Encoder output: one vector per canonical query phrase.
QUERY_VECTORS = T.StructType(
    [
        T.StructField("search_query", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.DoubleType())),
    ]
)

# Typed store tables (keys unique, required fields not null).
USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType(), False),
        T.StructField("signup_date", T.TimestampNTZType(), False),
        T.StructField("country", T.StringType(), False),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("user_id", T.StringType(), False),
        T.StructField("event_type", T.StringType(), False),
        T.StructField("product_id", T.StringType(), False),
        T.StructField("timestamp", T.TimestampNTZType(), False),
    ]
)

# Search documents after their timestamp text has been parsed.
SEARCHES = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("search_query", T.StringType()),
        T.StructField("clicked_product_ids", T.ArrayType(T.StringType())),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("category", T.StringType()),
    ]
)

RAW_TABLES = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "shop_events": SHOP_EVENTS,
    "user_searches": USER_SEARCHES,
    "query_vectors": QUERY_VECTORS,
}
