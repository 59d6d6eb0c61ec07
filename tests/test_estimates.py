"""Sketches, bitmaps and shortened forms against exact or plain versions."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import cohorts, quality
from cartwheel.operators.spelling import suggest_spelling
from cartwheel.plans import cohort, search
from cartwheel.plans.segmentation import search_documents
from cartwheel.sources.tables import read_query_vectors, read_shop_events, read_shoppers


def counts(df):
    return {(r["cohort_month"], r["week_number"]): r["active_users"] for r in df.collect()}


def test_sketches_that_are_not_full_count_exactly(spark, data_dir, out_dir):
    exact = counts(cohort.run_cohort_retention_counts(spark, data_dir))
    assert counts(cohort.run_retention_from_sketches(spark, data_dir, out_dir)) == exact


def test_full_sketches_stay_near(spark):
    # Made up: 60,000 users of one month, of whom every third is active in each week.
    users = spark.range(60_000).selectExpr("CAST(id AS STRING) AS user_id", "TIMESTAMP_NTZ '2024-01-02 10:00:00' AS signup_date")
    weeks = F.explode(F.sequence(F.lit(0), F.lit(7)))
    events = users.withColumn("w", weeks).where("(user_id + w) % 3 = 0").selectExpr("user_id", "TIMESTAMP_NTZ '2024-01-09 00:00:00' + make_dt_interval(7 * w) AS timestamp")
    found = counts(cohorts.retention_from_sketches(cohorts.signup_sketches(users, 12), cohorts.activity_sketches(events, 12)))
    assert len(found) == 8 and all(abs(n / 20_000 - 1) < 0.1 for n in found.values())


@pytest.mark.parametrize("stride", [1, 1_000_000])
def test_repeated_ids_are_counted_by_bitmaps_and_without(spark, stride):
    ids = [-40_000, -1, 0, 1, 1, 32_768, 32_768, 32_769, 70_000, 70_000, 70_000]
    df = spark.createDataFrame([(i * stride,) for i in ids * (50 if stride == 1 else 1)], "id bigint")
    assert quality.repeated_numbers(df, "id").first()[0] == df.count() - len(set(ids))
    assert quality.repeated_numbers(df.where("false"), "id").first()[0] == 0


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    near = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return b in near or a in {b[:i] + b[i + 1 :] for i in range(len(b))} or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def plain_suggestions(texts, phrases):
    fold = lambda t: " ".join(unicodedata.normalize("NFC", t).lower().split())
    known = {fold(p) for p in phrases}
    return {(t, p): n for t, n in texts.items() if fold(t) not in known for p in phrases if one_edit(fold(t), fold(p))}


def suggested(df):
    rows = df.collect()
    found = {(r["search_query"], r["suggestion"]): r["searches"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_suggestions_equal_all_pairs(spark, small_dir):
    texts = {r["search_query"]: r["count"] for r in search_documents(spark, small_dir).where("search_query IS NOT NULL").groupBy("search_query").count().collect()}
    phrases = [r["search_query"] for r in read_query_vectors(spark, small_dir).collect()]
    expected = plain_suggestions(texts, phrases)
    assert expected and suggested(search.run_correct_search_spelling(spark, small_dir)) == expected


def test_suggestions_for_odd_texts(spark):
    # Made-up texts: swaps, accents, letters outside the basic plane, and very short ones.
    phrases = ["ab", "Café cup", "a", "𝒳yz", "abba", "cafe cup", "x" * 60]
    texts = ["ba", "café  cupp", "", "b", "𝒳zy", "yz", "baba", "abab", "café cup", "cafe cp", "x" * 59, "x" * 5000, "ab", None]
    log = spark.createDataFrame([(t,) for t in texts + ["ba"]], "search_query string")
    known = spark.createDataFrame([(p,) for p in [*phrases, None]], "search_query string")
    expected = plain_suggestions({t: 1 + (t == "ba") for t in texts if t is not None}, phrases)
    assert suggested(suggest_spelling(log, known)) == expected
    assert suggest_spelling(log, known.where("false")).isEmpty()
