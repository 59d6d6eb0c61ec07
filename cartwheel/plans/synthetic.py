"""Generator jobs: seeded tables drawn from the users, products and search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import synthetic
from cartwheel.plans.segmentation import search_documents
from cartwheel.sources.tables import read_products, read_query_vectors, read_shoppers


def run_generate_events(
    spark: SparkSession,
    data_dir: str,
    n: int = synthetic.DEFAULT_EVENTS,
    seed: int = 42,
    as_of: str = synthetic.DEFAULT_AS_OF,
) -> DataFrame:
    """``n`` seeded events, uniform in user, product and time."""
    return synthetic.generate_events(
        read_shoppers(spark, data_dir), read_products(spark, data_dir), n, seed, as_of
    )


def run_generate_churn_events(
    spark: SparkSession, data_dir: str, seed: int = 42, as_of: str = synthetic.DEFAULT_AS_OF
) -> DataFrame:
    """Seeded events from the weekly churn model."""
    return synthetic.generate_churn_events(
        read_shoppers(spark, data_dir), read_products(spark, data_dir), seed, as_of
    )


def search_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (category, query) pairs of valid searches whose query has a vector."""
    vectors = read_query_vectors(spark, data_dir).select("search_query")
    return (
        search_documents(spark, data_dir)
        .where(F.col("category").isNotNull())
        .select("category", "search_query")
        .join(vectors, "search_query", "left_semi")
        .distinct()
    )


def run_generate_searches(
    spark: SparkSession,
    data_dir: str,
    users: int = synthetic.DEFAULT_SEARCH_USERS,
    bursts: int = synthetic.DEFAULT_BURSTS,
    seed: int = 42,
    as_of: str = synthetic.DEFAULT_AS_OF,
) -> DataFrame:
    """A seeded search log of category bursts with clicks."""
    return synthetic.generate_searches(
        search_vocabulary(spark, data_dir), read_products(spark, data_dir), users, bursts, seed, as_of
    )


def run_generate_users(
    spark: SparkSession,
    data_dir: str,
    n: int | None = None,
    seed: int = 42,
    as_of: str = synthetic.DEFAULT_AS_OF,
) -> DataFrame:
    """Users drawn over the countries of the user export; as many as it holds by default."""
    shoppers = read_shoppers(spark, data_dir)
    countries = shoppers.where(F.col("country").isNotNull()).select("country")
    size = n if n is not None else shoppers.select("user_id").distinct().count()
    return synthetic.generate_users(countries, size, seed, as_of)


def run_generate_products(
    spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42
) -> DataFrame:
    """Products drawn over the catalogue's categories and their observed price ranges."""
    products = read_products(spark, data_dir)
    ranges = (
        products.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.min("price").alias("low"), F.max("price").alias("high"))
        .where(F.col("low").isNotNull())
    )
    size = n if n is not None else products.count()
    return synthetic.generate_products(ranges, size, seed)
