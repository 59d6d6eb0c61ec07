"""Readers for the raw feeds, always with a declared schema.

Each feed is a Parquet file or folder named ``<table>.parquet`` under a data
folder.  Reading with the declared schema skips inference and lets Catalyst
push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw feed by name with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(data_dir, name))


def read_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def read_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def read_user_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_searches")


def read_query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_vectors")


def read_search_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Search documents exported as Parquet or JSON Lines, with the declared schema.

    A JSON document without a click list reads as a NULL list, the same as a
    missing field in the Parquet export.
    """
    reader = spark.read.schema(schemas.USER_SEARCHES)
    if fmt == "json":
        return reader.json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported search export format: {fmt}")
