"""The day-partitioned search store.

The store is a catalog table created once with its declared schema and
``PARTITIONED BY (day)``.  Appends go through ``INSERT INTO``, which adds
files under the days it touches and never rewrites existing days, so
appending the log in pieces gives the same rows as appending it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.searches import DOC_COLUMNS, valid_searches

STORE_COLUMNS = DOC_COLUMNS + ["day"]


def create_store(spark: SparkSession, table: str, path: str) -> None:
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {table} (
            user_id STRING,
            search_query STRING,
            clicked_product_ids ARRAY<STRING>,
            timestamp TIMESTAMP_NTZ,
            category STRING,
            day DATE
        ) USING parquet PARTITIONED BY (day) LOCATION '{path}'
        """
    )


def store_rows(raw: DataFrame) -> DataFrame:
    return valid_searches(raw).withColumn("day", F.to_date("timestamp")).select(*STORE_COLUMNS)


def append_to_store(spark: SparkSession, raw: DataFrame, table: str, path: str) -> DataFrame:
    """Append valid documents to the store (created if missing); return the store."""
    create_store(spark, table, path)
    store_rows(raw).write.insertInto(table)
    return spark.table(table).select(*STORE_COLUMNS)


# Reference SQL (DuckDB) over the raw feeds registered as views.
def _store_sql() -> str:
    from cartwheel.operators.searches import VALID_SEARCHES_SQL

    return f"""
SELECT user_id, search_query, clicked_product_ids, "timestamp", category,
       CAST("timestamp" AS DATE) AS day
FROM ({VALID_SEARCHES_SQL}) s
"""


INDEX_SEARCH_LOG_SQL = _store_sql()
