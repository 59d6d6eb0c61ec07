"""A vector for every search text, in the space of an existing vector lookup.

Texts missing from the lookup take the vector of a variant of theirs, or one
learned from the lookup: a ridge regression of its vectors on the words of its
texts.  Words are hashed into ``SLOTS`` places, so the equations that reach the
driver have the same size however many texts there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.searches import distinct_queries, fold_query_udf

SLOTS = 1024
PENALTY = 0.3


def _slots(folded: str) -> Column:
    """Places of a text's words; every text also has place 0, for the average vector."""
    words = F.filter(F.split(folded, " "), lambda w: w != "")
    places = F.transform(words, lambda w: (F.pmod(F.xxhash64(w), F.lit(SLOTS - 1)) + 1).cast("int"))
    return F.array_distinct(F.concat(F.array(F.lit(0)), places))


def _total(values: Column) -> Column:
    return vector_to_array(Summarizer.metrics("sum").summary(array_to_vector(values))["sum"])


def learn_word_vectors(lookup: DataFrame) -> DataFrame:
    """``slot`` and ``weights`` from the folded texts (``key``) of a lookup and their vectors."""
    slots = _slots("key")
    marks = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.array_contains("slots", i).cast("double"))
    sums = (
        lookup.withColumn("slots", slots)
        .select(F.explode("slots").alias("slot"), F.concat(marks, F.col("embedding").cast("array<double>")).alias("row"))
        .groupBy("slot")
        .agg(_total(F.col("row")).alias("row"))
        .orderBy("slot")
        .collect()
    )
    used = [r["slot"] for r in sums]
    weights = np.zeros((0, 0))
    if used:
        rows = np.array([r["row"] for r in sums])
        weights = np.linalg.solve(rows[:, used] + PENALTY * np.eye(len(used)), rows[:, SLOTS:])
    return lookup.sparkSession.createDataFrame(
        [(slot, w.tolist()) for slot, w in zip(used, weights)], "slot int, weights array<double>"
    )


def extend_vectors(searches: DataFrame, vectors: DataFrame) -> DataFrame:
    """Each distinct search text with its ``source`` and ``embedding``.

    ``lookup``: the exact text is there.  ``variant``: a lookup text equals it but for
    case, Unicode composition and white space; of several, the smallest counts.
    ``learned``: predicted from its words, so variants of a text get equal vectors.
    An empty lookup gives null vectors.
    """
    fold = fold_query_udf()
    lookup = vectors.where("search_query IS NOT NULL AND embedding IS NOT NULL").select(
        "search_query", F.col("embedding").cast("array<double>").alias("exact")
    )
    # Of a text's repeated rows, the smallest vector counts.
    lookup = lookup.groupBy("search_query").agg(F.min("exact").alias("exact")).withColumn("key", fold("search_query"))
    by_key = lookup.groupBy("key").agg(F.min_by("exact", "search_query").alias("near"))
    texts = (
        distinct_queries(searches)
        .withColumn("key", fold("search_query"))
        .join(lookup.select("search_query", "exact"), "search_query", "left")
        .join(by_key, "key", "left")
    )
    word_vectors = learn_word_vectors(by_key.withColumnRenamed("near", "embedding"))
    learned = (
        texts.where("near IS NULL")
        .select("key")
        .distinct()
        .select("key", F.explode(_slots("key")).alias("slot"))
        .join(F.broadcast(word_vectors), "slot")  # SLOTS rows at most
        .groupBy("key")
        .agg(F.transform(_total(F.col("weights")), lambda x: F.round(x, 9)).alias("learned"))
    )
    source = F.when(F.col("exact").isNotNull(), "lookup").when(F.col("near").isNotNull(), "variant").otherwise("learned")
    return texts.join(learned, "key", "left").select(
        "search_query", source.alias("source"), F.coalesce("exact", "near", "learned").alias("embedding")
    )
