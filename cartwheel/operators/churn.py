"""How likely recently active users are to fall silent.

A model of past periods scores the current one.  For each reference point, at the
cutoff and whole periods before it, a user's history is summed up in the same
figures.  At the earlier points the outcome is already known at the cutoff, so the
model is fitted there; nothing after the cutoff reaches it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import ntz_literal

DEFAULT_AS_OF = "2025-03-01 00:00:00"
DEFAULT_DAYS = 28
# Earlier reference points to learn from.
PERIODS = 6
_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000
FIGURES = ["recency", "last_week", "last_period", "all_days", "tenure", "pace"]


def activity_history(users: DataFrame, events: DataFrame, days: int, periods: int) -> DataFrame:
    """One row per active user and reference point, ``period`` periods before the cutoff.

    ``events`` has ``user_id`` and ``age``, days before the cutoff.  ``silent`` tells
    whether the period after the point had no event; it is null at the cutoff itself.
    """
    # One row per user and day first: the heaviest account shrinks to its active days.
    daily = events.groupBy("user_id", F.floor("age").alias("day")).agg(F.min("age").alias("age"))
    points = F.explode(F.sequence(F.lit(0), F.lit(periods))).alias("period")
    seen = daily.select("user_id", "age", points).withColumn("age", F.col("age") - F.col("period") * days)
    before = F.col("age") >= 0
    log_days = lambda limit: F.log1p(F.count_if(before & (F.col("age") < limit)).cast("double"))
    history = seen.groupBy("user_id", "period").agg(
        F.min(F.when(before, F.col("age"))).alias("last"),
        F.max("age").alias("oldest"),
        F.count_if(before).alias("n"),
        log_days(7).alias("last_week"),
        log_days(days).alias("last_period"),
        F.when(F.col("period") > 0, ~F.bool_or((F.col("age") < 0) & (F.col("age") >= -days))).alias("silent"),
    )
    # The last pause against the user's usual pause.
    pause = (F.col("oldest") - F.col("last") + 1) / F.col("n")
    return history.where(F.col("last") < days).join(users, "user_id").select(
        "user_id",
        "period",
        "silent",
        F.log1p("last").alias("recency"),
        "last_week",
        "last_period",
        F.log1p(F.col("n").cast("double")).alias("all_days"),
        F.log1p(F.greatest(F.col("signup_age") - F.col("period") * days, F.lit(0.0))).alias("tenure"),
        F.log1p(F.col("last") / pause).alias("pace"),
    )


def predict_churn(
    shoppers: DataFrame, events: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Per user active in the period up to the cutoff, ``days`` before ``as_of``:
    whether the user then fell silent, and the probability given beforehand.

    Without any earlier period to learn from, every probability is 0.5.
    """
    end = ntz_literal(as_of)
    cutoff = F.timestamp_add("DAY", F.lit(-days), end)
    age = lambda c: F.timestamp_diff("MICROSECOND", F.col(c), cutoff) / F.lit(float(_MICROS_PER_DAY))
    users = (
        shoppers.where("user_id IS NOT NULL AND signup_date IS NOT NULL")
        .groupBy("user_id")
        .agg(F.min("signup_date").alias("signup_date"))
        .select("user_id", age("signup_date").alias("signup_age"))
    )
    known = events.where(F.col("timestamp") <= cutoff).select("user_id", age("timestamp").alias("age"))
    history = VectorAssembler(inputCols=FIGURES, outputCol="features").transform(
        activity_history(users, known, days, PERIODS)
    ).checkpoint()
    past = history.where("period > 0").select("features", F.col("silent").cast("double").alias("label"))
    current = history.where("period = 0")
    if past.isEmpty():
        scored = current.select("user_id", F.lit(0.5).alias("churn_probability"))
    else:
        model = LogisticRegression(regParam=1e-3, maxIter=100).fit(past)
        chance = F.round(vector_to_array("probability")[1], 6)
        scored = model.transform(current).select("user_id", chance.alias("churn_probability"))
    later = events.where((F.col("timestamp") > cutoff) & (F.col("timestamp") <= end)).select("user_id").distinct()
    return scored.join(later.withColumn("back", F.lit(True)), "user_id", "left").select(
        "user_id", F.col("back").isNull().alias("churned"), "churn_probability"
    )
