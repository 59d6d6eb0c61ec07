"""Customer jobs over the raw feeds in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import churn, customers, related
from cartwheel.plans.segmentation import search_documents
from cartwheel.session import ensure_checkpoint_dir
from cartwheel.sources.tables import read_products, read_shop_events, read_shoppers


def run_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits with their searches, shop events and purchases."""
    return customers.user_sessions(search_documents(spark, data_dir), read_shop_events(spark, data_dir))


def run_search_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per search text whose results the buyer clicked."""
    return customers.search_revenue_attribution(
        search_documents(spark, data_dir), read_shop_events(spark, data_dir), read_products(spark, data_dir)
    )


def run_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered user, from signup to the last action."""
    return customers.customer_profiles(
        read_shoppers(spark, data_dir),
        read_shop_events(spark, data_dir),
        read_products(spark, data_dir),
        search_documents(spark, data_dir),
    )


def run_predict_churn(
    spark: SparkSession, data_dir: str, as_of: str = churn.DEFAULT_AS_OF, days: int = churn.DEFAULT_DAYS
) -> DataFrame:
    """Recently active users with their chance of falling silent and what happened."""
    ensure_checkpoint_dir(spark)
    return churn.predict_churn(read_shoppers(spark, data_dir), read_shop_events(spark, data_dir), as_of, days)


def run_related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the products most often bought by the same users."""
    return related.related_products(read_shop_events(spark, data_dir), read_products(spark, data_dir))
