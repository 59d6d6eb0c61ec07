"""Known phrases one typing error away from misspelt search texts.

Two texts are one edit apart only if leaving out at most one character of each makes
them equal.  So every text is joined on these shortened forms, which finds all pairs
without comparing every text with every phrase.  A check of the pair then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.searches import fold_query_udf


def shortened(text: Column) -> Column:
    """Hashes of a text and of all texts with one of its characters left out."""
    without = lambda i: F.xxhash64(F.concat(F.left(text, i - 1), F.substr(text, i + 1)))
    cuts = F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), without))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.coalesce(cuts, F.array().cast("array<bigint>"))))


def one_edit_apart(a: Column, b: Column) -> Column:
    """One character added, left out or replaced, or two neighbours swapped."""
    swapped = lambda i: F.concat(F.left(a, i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b
    swap = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped)
    return (F.levenshtein(a, b) == 1) | ((a != b) & (F.length(a) == F.length(b)) & swap)


def suggest_spelling(searches: DataFrame, phrases: DataFrame) -> DataFrame:
    """``search_query``, ``suggestion`` and the number of ``searches`` of misspelt texts.

    Texts are compared in lower case, composed Unicode and single spaces.  One that
    then equals a phrase isn't misspelt.
    """
    fold = fold_query_udf()
    known = phrases.where("search_query IS NOT NULL").select(F.col("search_query").alias("suggestion")).distinct()
    known = known.withColumn("phrase", fold("suggestion")).checkpoint()
    # Longer texts can't be one edit from any phrase, however many pasted ones there are.
    longest = known.agg(F.max(F.length("phrase"))).first()[0] or 0
    texts = (
        searches.where("search_query IS NOT NULL")
        .groupBy("search_query")
        .agg(F.count("*").alias("searches"))
        .withColumn("text", fold("search_query"))
        .where(F.length("text") <= longest + 1)
        .join(known.select(F.col("phrase").alias("text")), "text", "left_anti")
    )
    forms = known.select("phrase", "suggestion", F.explode(shortened(F.col("phrase"))).alias("form"))
    near = texts.withColumn("form", F.explode(shortened(F.col("text")))).join(forms, "form")
    return near.where(one_edit_apart(F.col("text"), F.col("phrase"))).select("search_query", "suggestion", "searches").distinct()
