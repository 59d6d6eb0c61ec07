"""Search-log jobs over the raw feeds in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import conversion, query_vectors, searches, spelling, vector_lookup
from cartwheel.plans.segmentation import recent_documents, search_documents
from cartwheel.session import ensure_checkpoint_dir, new_work_dir
from cartwheel.sources import store
from cartwheel.sources.tables import read_products, read_query_vectors, read_shop_events


def run_recent_searches(
    spark: SparkSession,
    data_dir: str,
    as_of: str = searches.DEFAULT_AS_OF,
    days: int = searches.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Valid search documents in the lookback window ending at ``as_of``."""
    return recent_documents(spark, data_dir, as_of, days).select(
        "user_id", "search_query", "clicked_product_ids", "timestamp", "category"
    )


def run_flatten_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid search documents with the click list replaced by its length."""
    return searches.flatten_searches(search_documents(spark, data_dir))


def run_distinct_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct query texts of the valid search log."""
    return searches.distinct_queries(search_documents(spark, data_dir))


def run_user_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, searches per category as a map."""
    return searches.user_category_counts(search_documents(spark, data_dir))


def run_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the most searched category ('unknown' if none)."""
    return searches.main_category(search_documents(spark, data_dir))


def run_attach_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid search document with the vector of its exact query text."""
    return searches.attach_embeddings(search_documents(spark, data_dir), read_query_vectors(spark, data_dir))


def run_user_mean_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the mean query vector of all their searches."""
    return searches.user_mean_embedding(
        search_documents(spark, data_dir), read_query_vectors(spark, data_dir)
    )


def run_user_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compute and write the user feature table; return it read back."""
    out = output_dir or new_work_dir(spark, "user_features")
    features = searches.user_features(search_documents(spark, data_dir), read_query_vectors(spark, data_dir))
    path = store.write_table(features, f"{out}/user_features")
    return store.publish(spark, "user_features", path)


def run_search_row_cap(spark: SparkSession, data_dir: str, cap: int = searches.DEFAULT_ROW_CAP) -> DataFrame:
    """At most ``cap`` valid search documents."""
    return searches.search_row_cap(search_documents(spark, data_dir), cap)


def run_category_search_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches, clicks, click ratio and users per search category."""
    return searches.category_search_stats(search_documents(spark, data_dir))


def run_query_normalisation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of searches whose query has a vector exactly, and after folding the text."""
    return searches.query_normalisation_coverage(
        search_documents(spark, data_dir), read_query_vectors(spark, data_dir)
    )


def run_search_to_purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and week, the share of searchers who buy in that category within 7 days."""
    return conversion.search_to_purchase_conversion(
        search_documents(spark, data_dir), read_shop_events(spark, data_dir), read_products(spark, data_dir)
    )


def run_extend_query_vectors(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write a vector lookup that covers every search text of the log."""
    out = output_dir or new_work_dir(spark, "query_vectors")
    extended = vector_lookup.extend_vectors(search_documents(spark, data_dir), read_query_vectors(spark, data_dir))
    return store.read_written(spark, store.write_table(extended, f"{out}/query_vectors"))


def run_learn_query_vectors(spark: SparkSession, data_dir: str, seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """Write a vector lookup learned from the search log, for shops without an encoder.

    The segmentation jobs take it as their ``vectors``.
    """
    ensure_checkpoint_dir(spark)
    out = output_dir or new_work_dir(spark, "learned_vectors")
    learned = query_vectors.learn_vectors(search_documents(spark, data_dir), seed)
    return store.replace_table(learned, f"{out}/query_vectors")


def run_correct_search_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of the vector lookup that misspelt searches may have meant."""
    ensure_checkpoint_dir(spark)
    return spelling.suggest_spelling(search_documents(spark, data_dir), read_query_vectors(spark, data_dir))
