"""Query encoders: text of each distinct query to a dense vector.

Only distinct query texts are encoded, so the cost follows the vocabulary,
not the search volume (one promoted query is a large share of all searches).

Two encoders share one output shape, (search_query, embedding):

* ``hashed_token_vectors`` is the built-in default: feature hashing of
  lower-cased word tokens (Weinberger et al., 2009), signed, averaged over
  the tokens and computed entirely with Spark SQL functions.  It is
  lexical, not semantic, and independent of batching.
* ``model_vectors`` applies any pretrained sentence encoder through
  ``predict_batch_udf``: the model is loaded once per Python worker and fed
  Arrow batches.  Its ``make_predict_fn`` must return one vector per text
  with padding masked out, so a vector never depends on its batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_DIMENSIONS = 16
TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def hashed_token_vectors(queries: DataFrame, dimensions: int = DEFAULT_DIMENSIONS) -> DataFrame:
    """Signed feature-hashing vectors, mean over tokens; all-zero when no token."""
    tokens = queries.select(
        "search_query",
        F.explode_outer(
            F.filter(F.split(F.lower("search_query"), TOKEN_PATTERN), lambda t: F.length(t) > 0)
        ).alias("token"),
    )
    h = F.xxhash64("token")
    signed = tokens.select(
        "search_query",
        F.pmod(h, F.lit(dimensions)).cast("int").alias("slot"),
        F.when(F.pmod(F.shiftright(h, 32), F.lit(2)) == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("sign"),
        F.col("token").isNotNull().alias("has_token"),
    )
    slots = signed.groupBy("search_query").agg(
        F.collect_list(F.when(F.col("has_token"), F.struct("slot", "sign"))).alias("hits"),
        F.count_if("has_token").alias("n"),
    )
    dims = F.sequence(F.lit(0), F.lit(dimensions - 1))
    vector = F.transform(
        dims,
        lambda i: F.aggregate(
            F.filter("hits", lambda x: x["slot"] == i), F.lit(0.0), lambda acc, x: acc + x["sign"]
        )
        / F.greatest(F.col("n"), F.lit(1)),
    )
    return slots.select("search_query", vector.alias("embedding"))


def model_vectors(
    queries: DataFrame,
    make_predict_fn: Callable,
    dimensions: int,
    batch_size: int = 256,
) -> DataFrame:
    """Vectors from a pretrained encoder applied in Arrow batches on executors."""
    encode = predict_batch_udf(
        make_predict_fn,
        return_type=T.ArrayType(T.DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=None,
    )
    return queries.select("search_query", encode("search_query").alias("embedding"))
