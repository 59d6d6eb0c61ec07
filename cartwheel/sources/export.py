"""CSV exports of the flattened search log and the user feature table.

CSV options are chosen so that every value reads back unchanged with the
same options: RFC 4180 quoting (a quote inside a value is doubled), no
trimming of leading or trailing white space, multi-line values allowed, and
NULL written as an unquoted empty field while the empty text is written as
``""`` (read back with a NUL-character marker as the null value, so the two
stay apart).  Maps and arrays are written as JSON text.  Spark writes no index
column.  Each task writes its own part file, so the export is parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.text import click_count, parse_local_datetime

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": None,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# On read, an unquoted empty field becomes ``nullValue`` and a quoted one
# ``emptyValue``; a marker no text contains keeps the two apart.
READ_NULL_MARKER = "\u0000null\u0000"
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "emptyValue": "", "nullValue": READ_NULL_MARKER}

SEARCH_EXPORT_SCHEMA = (
    "user_id string, search_query string, clicked_products int, timestamp string, category string"
)
FEATURE_EXPORT_SCHEMA = (
    "user_id string, searches bigint, clicks bigint, click_ratio double, main_category string, "
    "category_counts string, embedding string"
)


def _writer(df: DataFrame, path: str) -> None:
    w = df.write.mode("errorifexists")
    for k, v in CSV_OPTIONS.items():
        if v is not None:
            w = w.option(k, v)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    r = spark.read.schema(schema)
    for k, v in READ_OPTIONS.items():
        if v is not None:
            r = r.option(k, v)
    return r.csv(path)


def flattened_search_rows(raw: DataFrame) -> DataFrame:
    """Valid documents, click list as its length, timestamp as its exported text."""
    return raw.where(parse_local_datetime("timestamp").isNotNull()).select(
        "user_id",
        "search_query",
        click_count("clicked_product_ids").alias("clicked_products"),
        "timestamp",
        "category",
    )


def export_searches_csv(raw: DataFrame, path: str) -> DataFrame:
    """Write the valid flattened documents as CSV and return them read back."""
    _writer(flattened_search_rows(raw), path)
    return read_csv(raw.sparkSession, path, SEARCH_EXPORT_SCHEMA)


def feature_export_rows(features: DataFrame) -> DataFrame:
    return features.select(
        "user_id",
        "searches",
        "clicks",
        "click_ratio",
        "main_category",
        F.to_json("category_counts").alias("category_counts"),
        F.when(F.col("embedding").isNotNull(), F.to_json("embedding")).alias("embedding"),
    )


def export_user_features_csv(features: DataFrame, path: str) -> DataFrame:
    _writer(feature_export_rows(features), path)
    return read_csv(features.sparkSession, path, FEATURE_EXPORT_SCHEMA)


# Reference SQL (DuckDB) over the raw feeds registered as views.
EXPORT_SEARCHES_CSV_SQL = r"""
SELECT user_id, search_query, CAST(COALESCE(len(clicked_product_ids), 0) AS INTEGER)
       AS clicked_products, "timestamp", category
FROM user_searches
WHERE regexp_full_match("timestamp",
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
  AND substr("timestamp", 12, 2) < '24'
  AND TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) IS NOT NULL
"""
