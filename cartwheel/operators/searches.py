"""Search-log features: validation, flattening, per-user behaviour rows.

Plans
-----
The log is skewed twice: one promoted query makes a large share of all
searches, and heavy searchers make far more documents than others.  All
per-user figures therefore start from one partial aggregate on
(user_id, category, search_query): the promoted query collapses to one row
per user and task before any shuffle, and the vector lookup joins that
aggregate rather than every document.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import ntz_literal
from cartwheel.functions.text import click_count, parse_local_datetime

DOC_COLUMNS = ["user_id", "search_query", "clicked_product_ids", "timestamp", "category"]
UNKNOWN_CATEGORY = "unknown"
# Default size of a capped search read (search_row_cap).
DEFAULT_ROW_CAP = 10_000
DEFAULT_AS_OF = "2025-03-01 00:00:00"
DEFAULT_LOOKBACK_DAYS = 30


def with_parsed_timestamp(raw: DataFrame) -> DataFrame:
    """Adds ``parsed_ts`` (NTZ, NULL when the text is not a real date-time)."""
    return raw.withColumn("parsed_ts", parse_local_datetime("timestamp"))


def valid_searches(raw: DataFrame) -> DataFrame:
    """Documents whose timestamp text is a real local date-time, parsed."""
    return (
        with_parsed_timestamp(raw)
        .where(F.col("parsed_ts").isNotNull())
        .select(
            "user_id",
            "search_query",
            "clicked_product_ids",
            F.col("parsed_ts").alias("timestamp"),
            "category",
        )
    )


def invalid_searches(raw: DataFrame) -> DataFrame:
    """Documents that cannot be read, with the reason, for quarantine."""
    return (
        with_parsed_timestamp(raw)
        .where(F.col("parsed_ts").isNull())
        .select(
            *[F.col(c) for c in DOC_COLUMNS],
            F.when(F.col("timestamp").isNull(), F.lit("timestamp missing"))
            .otherwise(F.lit("timestamp unreadable"))
            .alias("reason"),
        )
    )


def on_days_of_window(raw: DataFrame, as_of: str, days: int) -> DataFrame:
    """Raw documents whose timestamp text lies on a day that the window touches.

    Valid timestamp texts sort like the times they name, so this plain range
    reaches the scan, which the parsed timestamp does not.
    """
    end = dt.datetime.fromisoformat(as_of)
    first = (end - dt.timedelta(days=days)).date()
    after = end.date() + dt.timedelta(days=1)
    return raw.where((F.col("timestamp") >= first.isoformat()) & (F.col("timestamp") < after.isoformat()))


def recent_searches(
    searches: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Valid documents with ``as_of - days <= timestamp <= as_of``."""
    end = ntz_literal(as_of)
    start = F.timestamp_add("DAY", F.lit(-days), end)
    return searches.where(F.col("timestamp").between(start, end))


def flatten_searches(searches: DataFrame) -> DataFrame:
    return searches.select(
        "user_id",
        "search_query",
        click_count("clicked_product_ids").alias("clicked_products"),
        "timestamp",
        "category",
    )


def search_row_cap(searches: DataFrame, cap: int = DEFAULT_ROW_CAP) -> DataFrame:
    """At most ``cap`` documents, in no particular order."""
    return searches.limit(cap)


def distinct_queries(searches: DataFrame) -> DataFrame:
    return searches.where(F.col("search_query").isNotNull()).select("search_query").distinct()


def attach_embeddings(searches: DataFrame, vectors: DataFrame) -> DataFrame:
    """Each document with the vector of its exact query text (NULL if none)."""
    return searches.join(
        vectors.select("search_query", "embedding"), "search_query", "left"
    ).select("user_id", "search_query", "category", "timestamp", "embedding")


def fine_counts(searches: DataFrame) -> DataFrame:
    """Documents, clicks and last time per (user_id, category, search_query)."""
    return searches.groupBy("user_id", "category", "search_query").agg(
        F.count("*").alias("docs"),
        F.sum(click_count("clicked_product_ids")).alias("clicks"),
        F.max("timestamp").alias("last_search"),
    )


def _category_map(counts: Column) -> Column:
    return F.map_from_entries(F.array_sort(counts))


def behaviour(fine: DataFrame) -> DataFrame:
    """Per user, from fine counts: searches (documents with a query), clicks,
    category map (sorted keys), main category and the time of the last document."""
    per_category = fine.groupBy("user_id", "category").agg(
        F.sum("docs").alias("n"),
        F.sum(F.when(F.col("search_query").isNotNull(), F.col("docs"))).alias("nq"),
        F.sum("clicks").alias("clicks"),
        F.max("last_search").alias("last_search"),
    )
    named = F.col("category").isNotNull()
    return per_category.groupBy("user_id").agg(
        F.coalesce(F.sum("nq"), F.lit(0)).cast("long").alias("searches"),
        F.sum("clicks").cast("long").alias("clicks"),
        _category_map(
            F.collect_list(F.when(named, F.struct(F.col("category"), F.col("n"))))
        ).alias("category_counts"),
        F.coalesce(
            F.min(F.when(named, F.struct((-F.col("n")).alias("neg_n"), F.col("category"))))[
                "category"
            ],
            F.lit(UNKNOWN_CATEGORY),
        ).alias("main_category"),
        F.max("last_search").alias("last_search"),
    )


def user_category_counts(searches: DataFrame) -> DataFrame:
    return behaviour(fine_counts(searches)).select("user_id", "category_counts")


def main_category(searches: DataFrame) -> DataFrame:
    return behaviour(fine_counts(searches)).select("user_id", "main_category")


def user_mean_embedding(searches: DataFrame, vectors: DataFrame) -> DataFrame:
    return user_features(searches, vectors).select("user_id", "embedding")


def mean_vectors(fine: DataFrame, vectors: DataFrame) -> DataFrame:
    """Mean vector of each user's documents whose exact query has one.

    Vectors are averaged whole, so the plan is the same at any vector length.
    """
    known = vectors.where(F.col("embedding").isNotNull()).select(
        "search_query", array_to_vector("embedding").alias("vector")
    )
    mean = Summarizer.mean(F.col("vector"), F.col("docs").cast("double"))
    return fine.join(known, "search_query").groupBy("user_id").agg(vector_to_array(mean).alias("embedding"))


def user_features(searches: DataFrame, vectors: DataFrame) -> DataFrame:
    """One behaviour row per user found in ``searches``.

    searches counts documents with a non-null query; clicks sums click-list
    lengths; click_ratio = clicks / searches (NULL for 0 searches).  Counts and
    vectors both start from the same (user, category, query) counts, whose
    shuffle Spark runs once.
    """
    fine = fine_counts(searches)
    return behaviour(fine).join(mean_vectors(fine, vectors), "user_id", "left").select(
        "user_id",
        "searches",
        "clicks",
        F.try_divide(F.col("clicks").cast("double"), F.col("searches")).alias("click_ratio"),
        "category_counts",
        "main_category",
        "embedding",
    )


def segmentable_users(features: DataFrame) -> DataFrame:
    """Users that take part in segmentation: some searches and a vector."""
    return features.where((F.col("searches") > 0) & F.col("embedding").isNotNull())


def category_search_stats(searches: DataFrame) -> DataFrame:
    """Searches, clicks, click ratio and distinct users per category."""
    return (
        searches.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count("search_query").alias("searches"),
            F.coalesce(F.sum(click_count("clicked_product_ids")), F.lit(0))
            .cast("long")
            .alias("clicks"),
            F.count_distinct("user_id").alias("users"),
        )
        .select(
            "category",
            "searches",
            "clicks",
            F.try_divide(F.col("clicks").cast("double"), F.col("searches")).alias("click_ratio"),
            "users",
        )
    )


def fold_query_udf():
    """A pandas UDF: query text in NFC form, lower case, white space collapsed.

    Spark has no built-in Unicode normalisation, so this is a vectorised
    Python helper; callers apply it to distinct query texts only.  It is
    built inside this factory so that it ships to the Python workers by
    value and needs nothing but the standard library there.
    """

    @F.pandas_udf("string")
    def fold_query(texts: pd.Series) -> pd.Series:
        import unicodedata

        return texts.map(
            lambda t: None if t is None else " ".join(unicodedata.normalize("NFC", t).lower().split())
        )

    return fold_query


def query_normalisation_coverage(searches: DataFrame, vectors: DataFrame) -> DataFrame:
    """How many searches reach a vector exactly, and how many after folding the text.

    Searches are first reduced to distinct query texts with counts (the
    promoted query collapses map-side), so the Python folding runs once per
    distinct text, not once per search.
    """
    fold_query = fold_query_udf()
    texts = (
        searches.where(F.col("search_query").isNotNull())
        .groupBy("search_query")
        .agg(F.count("*").alias("n"))
    )
    exact = vectors.select("search_query", F.lit(True).alias("exact"))
    folded_keys = (
        vectors.select(fold_query("search_query").alias("key")).distinct().withColumn("folded", F.lit(True))
    )
    flagged = (
        texts.join(exact, "search_query", "left")
        .withColumn("key", fold_query("search_query"))
        .join(folded_keys, "key", "left")
    )
    totals = flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("searches"),
        F.coalesce(F.sum(F.when(F.col("exact"), F.col("n"))), F.lit(0)).alias("exact_matches"),
        F.coalesce(F.sum(F.when(F.col("folded"), F.col("n"))), F.lit(0)).alias("folded_matches"),
    )
    return totals.select(
        F.col("searches").cast("long"),
        F.col("exact_matches").cast("long"),
        F.col("folded_matches").cast("long"),
        F.try_divide(F.col("exact_matches").cast("double"), F.nullif(F.col("searches"), F.lit(0))).alias(
            "exact_share"
        ),
        F.try_divide(F.col("folded_matches").cast("double"), F.nullif(F.col("searches"), F.lit(0))).alias(
            "folded_share"
        ),
    )


# Reference SQL (DuckDB) over the raw feeds registered as views.
VALID_SEARCHES_SQL = r"""
SELECT user_id, search_query, clicked_product_ids,
       CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) AS "timestamp", category
FROM user_searches
WHERE regexp_full_match("timestamp",
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
  AND substr("timestamp", 12, 2) < '24'
  AND TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) IS NOT NULL
"""

RECENT_SEARCHES_SQL = f"""
SELECT user_id, search_query, clicked_product_ids, "timestamp", category
FROM ({VALID_SEARCHES_SQL}) s
WHERE "timestamp" BETWEEN TIMESTAMP '2025-03-01 00:00:00' - INTERVAL 30 DAY
                      AND TIMESTAMP '2025-03-01 00:00:00'
"""

FLATTEN_SEARCHES_SQL = f"""
SELECT user_id, search_query, CAST(COALESCE(len(clicked_product_ids), 0) AS INTEGER)
       AS clicked_products, "timestamp", category
FROM ({VALID_SEARCHES_SQL}) s
"""

DISTINCT_QUERIES_SQL = f"""
SELECT DISTINCT search_query FROM ({VALID_SEARCHES_SQL}) s WHERE search_query IS NOT NULL
"""

ATTACH_EMBEDDINGS_SQL = f"""
SELECT s.user_id, s.search_query, s.category, s."timestamp", v.embedding
FROM ({VALID_SEARCHES_SQL}) s LEFT JOIN query_vectors v ON s.search_query = v.search_query
"""

USER_CATEGORY_COUNTS_SQL = f"""
SELECT u.user_id, COALESCE(m.category_counts, MAP {{}}) AS category_counts
FROM (SELECT DISTINCT user_id FROM ({VALID_SEARCHES_SQL}) s) u
LEFT JOIN (
  SELECT user_id, map_from_entries(list(struct_pack(k := category, v := n))) AS category_counts
  FROM (SELECT user_id, category, COUNT(*) AS n FROM ({VALID_SEARCHES_SQL}) s
        WHERE category IS NOT NULL GROUP BY 1, 2) c
  GROUP BY 1
) m USING (user_id)
"""

MAIN_CATEGORY_SQL = f"""
SELECT u.user_id, COALESCE(m.category, 'unknown') AS main_category
FROM (SELECT DISTINCT user_id FROM ({VALID_SEARCHES_SQL}) s) u
LEFT JOIN (
  SELECT user_id, category FROM (
    SELECT user_id, category,
           ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY COUNT(*) DESC, category) AS rk
    FROM ({VALID_SEARCHES_SQL}) s WHERE category IS NOT NULL GROUP BY 1, 2
  ) r WHERE rk = 1
) m USING (user_id)
"""

USER_MEAN_EMBEDDING_SQL = f"""
SELECT u.user_id, e.embedding
FROM (SELECT DISTINCT user_id FROM ({VALID_SEARCHES_SQL}) s) u
LEFT JOIN (
  SELECT user_id, list(m ORDER BY i) AS embedding FROM (
    SELECT user_id, i, AVG(x) AS m FROM (
      SELECT s.user_id, unnest(generate_series(1, len(v.embedding))) AS i,
             unnest(v.embedding) AS x
      FROM ({VALID_SEARCHES_SQL}) s
      JOIN query_vectors v ON s.search_query = v.search_query
    ) z GROUP BY 1, 2
  ) t GROUP BY 1
) e USING (user_id)
"""

USER_FEATURES_SQL = f"""
SELECT b.user_id, b.searches, b.clicks,
       CASE WHEN b.searches = 0 THEN NULL ELSE b.clicks / b.searches END AS click_ratio,
       c.category_counts, m.main_category, e.embedding
FROM (
  SELECT user_id, COUNT(search_query) AS searches,
         CAST(SUM(COALESCE(len(clicked_product_ids), 0)) AS BIGINT) AS clicks
  FROM ({VALID_SEARCHES_SQL}) s GROUP BY 1
) b
JOIN ({USER_CATEGORY_COUNTS_SQL}) c USING (user_id)
JOIN ({MAIN_CATEGORY_SQL}) m USING (user_id)
JOIN ({USER_MEAN_EMBEDDING_SQL}) e USING (user_id)
"""

CATEGORY_SEARCH_STATS_SQL = f"""
SELECT category, COUNT(search_query) AS searches,
       CAST(SUM(COALESCE(len(clicked_product_ids), 0)) AS BIGINT) AS clicks,
       CASE WHEN COUNT(search_query) = 0 THEN NULL
            ELSE SUM(COALESCE(len(clicked_product_ids), 0)) / COUNT(search_query) END
         AS click_ratio,
       COUNT(DISTINCT user_id) AS users
FROM ({VALID_SEARCHES_SQL}) s WHERE category IS NOT NULL GROUP BY 1
"""

QUERY_NORMALISATION_COVERAGE_SQL = f"""
WITH s AS (SELECT search_query, COUNT(*) AS n FROM ({VALID_SEARCHES_SQL}) v
           WHERE search_query IS NOT NULL GROUP BY 1),
k AS (SELECT DISTINCT trim(regexp_replace(lower(nfc_normalize(search_query)), '\\s+', ' ', 'g')) AS key
      FROM query_vectors)
SELECT SUM(n) AS searches,
       COALESCE(SUM(n) FILTER (WHERE s.search_query IN (SELECT search_query FROM query_vectors)), 0)
         AS exact_matches,
       COALESCE(SUM(n) FILTER (WHERE trim(regexp_replace(lower(nfc_normalize(s.search_query)), '\\s+', ' ', 'g'))
                                IN (SELECT key FROM k)), 0) AS folded_matches,
       COALESCE(SUM(n) FILTER (WHERE s.search_query IN (SELECT search_query FROM query_vectors)), 0)
         / NULLIF(SUM(n), 0) AS exact_share,
       COALESCE(SUM(n) FILTER (WHERE trim(regexp_replace(lower(nfc_normalize(s.search_query)), '\\s+', ' ', 'g'))
                                IN (SELECT key FROM k)), 0) / NULLIF(SUM(n), 0) AS folded_share
FROM s
"""
