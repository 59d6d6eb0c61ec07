"""Report tables and the query-encoding job.

``run_report_tables`` runs the cohort, segmentation and pair jobs into one
folder, registers every written table as a view under its name (so charts
and reports can query them with Spark SQL) and returns the list of tables
with their row counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import embeddings, searches
from cartwheel.plans import cohort, segmentation
from cartwheel.session import new_work_dir
from cartwheel.sources import store

REPORT_TABLES = [
    "retention_grid",
    "retention_summary",
    "retention_trend",
    "best_cohort",
    "user_features",
    "segment_profiles",
    "segmented_users",
    "pair_assignments",
    "pair_cluster_stats",
    "explained_variance",
    "segment_centres",
]


def run_report_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: str = searches.DEFAULT_AS_OF,
    days: int = searches.DEFAULT_LOOKBACK_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the cohort, segment and pair report tables; list them with row counts."""
    out = output_dir or new_work_dir(spark, "reports")
    cohort.run_cohort_report(spark, data_dir, output_dir=out)
    segmentation.run_segment_users(spark, data_dir, as_of=as_of, days=days, output_dir=out)
    rows = []
    for name in REPORT_TABLES:
        try:
            table = store.publish(spark, name, f"{out}/{name}")
        except AnalysisException:  # skipped: the lookback window held no search
            continue
        rows.append((name, f"{out}/{name}", table.count()))
    return spark.createDataFrame(rows, "table_name string, path string, rows bigint")


def run_embed_queries(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = embeddings.DEFAULT_DIMENSIONS,
    make_predict_fn: Callable | None = None,
) -> DataFrame:
    """Encode every distinct query of the search log.

    ``make_predict_fn`` loads a pretrained encoder on the executors, as
    ``predict_batch_udf`` expects it; without one, tokens are hashed.
    """
    queries = searches.distinct_queries(segmentation.search_documents(spark, data_dir))
    if make_predict_fn is not None:
        return embeddings.model_vectors(queries, make_predict_fn, dimensions)
    return embeddings.hashed_token_vectors(queries, dimensions)
