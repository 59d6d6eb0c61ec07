"""Vectors for search texts, learned from the search log alone.

A text is described by the words in it, by the categories it is searched in beyond
their usual share, and by the products clicked after it.  All three are hashed into
``SLOTS`` places.  The matrix of texts by places is then factorised: its leading
directions turn every description into ``DIMENSIONS`` numbers, in which texts that
share words, categories or clicks lie near each other.

Only a ``SLOTS`` by ``SLOTS`` matrix reaches the driver, however long the log is.
Descriptions are rounded to multiples of a power of two, so sums over them are exact
and don't depend on the order in which tasks finish.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.searches import distinct_queries, fold_query_udf

CATEGORIES, PRODUCTS, WORDS = 32, 480, 512
SLOTS = CATEGORIES + PRODUCTS + WORDS
# Weight of the clicks beside words and categories.
CLICKS = 0.6
DIMENSIONS = 128
UNIT = 2.0**-12


def _slot(value: Column, seed: int, first: int, size: int) -> Column:
    return (F.pmod(F.xxhash64(F.lit(seed), value), F.lit(size)) + first).cast("int")


def _unit(values: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(values)
    return values / length if length else values


def describe(slots: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """A text's place in the matrix from how often each slot was met.

    ``shares`` are those of the categories among all searches.
    """
    met = np.zeros(SLOTS)
    np.add.at(met, slots, counts)
    searched, clicked, words = np.split(met, [CATEGORIES, CATEGORIES + PRODUCTS])
    beyond = searched / searched.sum() - shares if searched.any() else searched
    parts = [_unit(beyond), CLICKS * _unit(np.sqrt(clicked)), _unit(words)]
    return np.round(np.concatenate(parts) / UNIT) * UNIT


def learn_vectors(searches: DataFrame, seed: int = 42, dimensions: int = DIMENSIONS) -> DataFrame:
    """``search_query`` and ``embedding`` of each distinct text of the log.

    Texts that differ only in case, Unicode composition or white space share a
    vector.  A text without words, categories and clicks has a vector of zeros.
    """
    texts = distinct_queries(searches).withColumn("key", fold_query_udf()("search_query")).checkpoint()
    # Counted per text before anything is joined: one text can be a large share of all searches.
    clicks = F.transform(F.coalesce("clicked_product_ids", F.array().cast("array<string>")), lambda p: _slot(p, seed, CATEGORIES, PRODUCTS))
    category = F.when(F.col("category").isNotNull(), _slot(F.col("category"), seed, 0, CATEGORIES))
    met = (
        searches.where("search_query IS NOT NULL")
        .select("search_query", F.explode(F.array_append(clicks, category)).alias("slot"))
        .where("slot IS NOT NULL")
        .groupBy("search_query", "slot")
        .count()
        .join(texts, "search_query")
        .select("key", "slot", "count")
    )
    words = F.filter(F.split("key", " "), lambda w: w != "")
    slots = F.transform(words, lambda w: _slot(w, seed, CATEGORIES + PRODUCTS, WORDS))
    in_text = texts.select("key").distinct().select("key", F.explode_outer(slots).alias("slot"), F.lit(1).cast("long").alias("count"))
    # At most SLOTS entries a text.
    entries = met.union(in_text).groupBy("key", "slot").agg(F.sum("count").alias("count")).checkpoint()
    listed = entries.groupBy("key").agg(F.collect_list("slot").alias("slots"), F.collect_list(F.when(F.col("slot").isNotNull(), F.col("count"))).alias("counts"))

    searched = {r["slot"]: r["n"] for r in entries.where(F.col("slot") < CATEGORIES).groupBy("slot").agg(F.sum("count").alias("n")).collect()}
    shares = np.array([searched.get(slot, 0) for slot in range(CATEGORIES)]) / max(1, sum(searched.values()))

    def rows_of(batch: pd.DataFrame) -> np.ndarray:
        return np.array([describe(s.astype(int), c, shares) for s, c in zip(batch["slots"], batch["counts"])]).reshape(-1, SLOTS)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((SLOTS, SLOTS))
        for batch in batches:
            rows = rows_of(batch)
            total += rows.T @ rows
        yield pd.DataFrame({"slot": range(SLOTS), "row": list(total)})

    summed = vector_to_array(Summarizer.metrics("sum").summary(array_to_vector(F.col("row")))["sum"])
    gram = listed.mapInPandas(products, "slot int, row array<double>").groupBy("slot").agg(summed.alias("row")).orderBy("slot").collect()
    _, directions = np.linalg.eigh(np.array([r["row"] for r in gram]).reshape(-1, SLOTS) if gram else np.zeros((SLOTS, SLOTS)))
    directions = directions[:, ::-1][:, :dimensions]
    # Either sign is a solution: the largest loading is made positive.
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), range(directions.shape[1])])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Adding zero turns a negative zero into a plain one.
            yield pd.DataFrame({"key": batch["key"], "embedding": list(np.round(rows_of(batch) @ directions, 9) + 0.0)})

    vectors = listed.mapInPandas(place, "key string, embedding array<double>")
    return texts.join(vectors, "key").select("search_query", "embedding")
