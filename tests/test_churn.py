"""Churn scores against outcomes they have not seen."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cartwheel.operators.churn import predict_churn
from cartwheel.sources.tables import read_shop_events, read_shoppers


def ranked_right(silent, score):
    """Share of (silent, active) pairs in which the silent user scores higher."""
    ahead = score[silent][:, None] - score[~silent][None, :]
    return np.mean((ahead > 0) + 0.5 * (ahead == 0))


def test_scores_rank_and_fit_unseen_outcomes(spark, data_dir):
    shoppers, events = read_shoppers(spark, data_dir), read_shop_events(spark, data_dir)
    known = events.where("timestamp <= TIMESTAMP_NTZ '2025-02-01'")
    last = known.groupBy("user_id").agg(F.max("timestamp").alias("last"))
    found = predict_churn(shoppers, events)
    rows = found.join(last, "user_id").toPandas()
    silent, score = rows["churned"].to_numpy(), rows["churn_probability"].to_numpy()
    assert ranked_right(silent, score) >= ranked_right(silent, -rows["last"].astype("int64").to_numpy()) - 0.02
    assert np.mean((score - silent) ** 2) <= 0.8 * np.mean((silent.mean() - silent) ** 2)
    blind = predict_churn(shoppers, known).select("user_id", "churn_probability")
    assert blind.exceptAll(found.select("user_id", "churn_probability")).isEmpty()
    assert predict_churn(shoppers, events.where("false")).isEmpty()
