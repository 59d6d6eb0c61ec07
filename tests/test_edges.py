"""Exact results on small hand-built tables: week edges, ties, missing lists, naming rules."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel import schemas
from cartwheel.operators import cohorts, kpis, searches, segments


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def shop(spark):
    # Made-up users, products and events for the test.
    users = spark.createDataFrame(
        [
            ("u1", ts("2024-01-01 00:00:00"), "A"),  # exactly Monday midnight
            ("u2", ts("2024-01-03 12:00:00"), "A"),  # mid-week
            ("u3", ts("2024-01-31 23:00:00"), "A"),  # never active
            ("u4", ts("2024-02-05 00:00:01"), "A"),  # one second after Monday midnight
            ("u5", ts("2024-03-06 09:00:00"), "A"),  # cohort with no week 0
            ("u5", ts("2024-03-06 09:00:00"), "A"),  # repeated export row
        ],
        schemas.SHOPPERS,
    )
    products = spark.createDataFrame(
        [("p1", "Books", 10.0), ("p2", "Books", 20.5), ("p3", "Toys", 30.5), ("p4", "Food", 5.0)],
        schemas.PRODUCTS,
    )
    rows = [
        (1, "u1", "viewed", "p1", "2024-01-01 00:00:00"),
        (2, "u1", "purchased", "p1", "2024-01-07 23:59:59"),
        (3, "u1", "purchased", "p2", "2024-01-08 00:00:00"),
        (4, "u1", "viewed", "p4", "2024-02-19 10:00:00"),
        (5, "u1", "viewed", "p4", "2024-02-26 10:00:00"),
        (6, "u2", "add-to-cart", "p3", "2024-01-04 08:00:00"),
        (7, "u2", "purchased", "p3", "2024-01-09 08:00:00"),
        (8, "u4", "viewed", "p1", "2024-02-05 09:00:00"),
        (9, "u4", "purchased", "p1", "2024-02-12 09:00:00"),
        (10, "u5", "viewed", "p2", "2024-03-19 09:00:00"),
        (10, "u5", "viewed", "p2", "2024-03-19 09:00:00"),  # repeated delivery
        (11, "u1", "Purchased", "p3", "2024-01-02 00:00:00"),  # variant type, not a purchase
    ]
    events = spark.createDataFrame(
        [(i, u, t, p, ts(s), ts(s)) for i, u, t, p, s in rows], schemas.SHOP_EVENTS
    )
    return users, products, events


def test_weekly_active_users(shop):
    _, _, events = shop
    got = {r.week.isoformat(): r.active_users for r in kpis.weekly_active_users(events).collect()}
    assert got == {
        "2024-01-01": 2, "2024-01-08": 2, "2024-02-05": 1, "2024-02-12": 1,
        "2024-02-19": 1, "2024-02-26": 1, "2024-03-18": 1,
    }


def test_revenue_counts_exact_purchases_only(shop):
    _, products, events = shop
    got = {r.category: r.total_revenue for r in kpis.revenue_per_category(events, products).collect()}
    assert got == {"Books": 40.5, "Toys": 30.5}


def test_retention_counts(shop):
    users, _, events = shop
    got = sorted(tuple(r) for r in cohorts.cohort_retention_counts(users, events).collect())
    assert got == [
        ("2024-01", 0, 2, 3), ("2024-01", 1, 1, 3), ("2024-01", 7, 1, 3),
        ("2024-02", 0, 1, 1), ("2024-03", 1, 1, 1),
    ]


def test_retention_percentages_and_summaries(shop):
    users, _, events = shop
    pct = {
        (r.cohort_month, r.week_number): r.retention_pct
        for r in cohorts.retention_percentages(users, events).collect()
    }
    assert [pct[("2024-01", w)] for w in range(8)] == [100, 50, 0, 0, 0, 0, 0, 50]
    assert [pct[("2024-02", w)] for w in range(8)] == [100, 0, 0, 0, 0, 0, 0, 0]
    assert all(pct[("2024-03", w)] is None for w in range(8))
    summary = cohorts.retention_summary(users, events).first()
    assert (summary.mean_week7, summary.median_week7, summary.max_week7) == (25.0, 25.0, 50.0)
    best = cohorts.best_cohort(users, events).first()
    assert (best.cohort_month, best.week7_pct) == ("2024-01", 50.0)
    trend = [r.mean_retention_pct for r in cohorts.retention_trend(users, events).orderBy("week_number").collect()]
    assert trend == [100, 25, 0, 0, 0, 0, 0, 25]


def test_week_offsets_floor_before_signup(shop):
    users, _, events = shop
    got = {r.id: r.week_number for r in cohorts.week_offsets(users, events).collect()}
    # Events 6 and 8 fall in the signup week after the signup instant: offset -1, dropped.
    assert got == {1: 0, 2: 0, 3: 1, 4: 7, 7: 0, 9: 0, 10: 1, 11: 0}


@pytest.fixture(scope="module")
def search_log(spark):
    # Made-up search documents for the test.
    docs = spark.createDataFrame(
        [
            ("a", "laptop", ["p1", "p2"], "2024-03-01T00:00:00", "Electronics"),
            ("a", "laptop", [], "2024-03-10T12:00:00.5", "Electronics"),
            ("a", "jeans", ["p3"], "2024-03-31T00:00:00", "Clothing"),
            ("b", "jeans", None, "2024-03-05T08:00:00", "Clothing"),
            ("b", "cookbooks", [], "2024-03-06T08:00:00", "Books"),
            ("c", "yoga mat", ["p1", "p1", "p2"], "2024-03-20T18:00:00", "Sports"),
            ("d", "laptop", ["p1"], "2024-02-29T23:59:59", "Electronics"),
            ("e", "laptop", ["p1"], "2024-02-30T10:00:00", "Electronics"),
            ("e", "laptop", ["p1"], "2024-03-10 10:00:00", "Electronics"),
            ("e", None, ["p1"], None, "Electronics"),
        ],
        schemas.USER_SEARCHES,
    )
    vectors = spark.createDataFrame(
        [("laptop", [3.0, 0.0]), ("jeans", [0.0, 3.0]), ("cookbooks", [2.0, 1.0]), ("yoga mat", [1.0, 1.0])],
        schemas.QUERY_VECTORS,
    )
    return docs, vectors


def test_validity_and_window(search_log):
    docs, _ = search_log
    valid = searches.valid_searches(docs)
    assert valid.count() == 7
    assert searches.invalid_searches(docs).count() == 3
    kept = searches.recent_searches(valid, "2024-03-31 00:00:00", 30)
    assert sorted(r.user_id for r in kept.collect()) == ["a", "a", "a", "b", "b", "c"]


def test_user_features(search_log):
    docs, vectors = search_log
    valid = searches.recent_searches(searches.valid_searches(docs), "2024-03-31 00:00:00", 30)
    got = {r.user_id: r for r in searches.user_features(valid, vectors).collect()}
    assert (got["a"].searches, got["a"].clicks, got["a"].click_ratio) == (3, 3, 1.0)
    assert got["a"].main_category == "Electronics"
    assert got["a"].embedding == pytest.approx([2.0, 1.0])
    assert (got["b"].searches, got["b"].clicks, got["b"].main_category) == (2, 0, "Books")
    assert got["b"].embedding == pytest.approx([1.0, 2.0])
    assert (got["c"].clicks, got["c"].click_ratio, got["c"].main_category) == (3, 3.0, "Sports")
    assert dict(got["b"].category_counts) == {"Books": 1, "Clothing": 1}


def test_segment_names_follow_rule_order(spark):
    profiles = spark.createDataFrame(
        [(0, 0.71, 25.0), (1, 0.70, 21.0), (2, 0.29, 20.0), (3, 0.30, 20.0),
         (4, 0.50, 10.0), (5, 0.50, 10.0), (6, 0.50, 10.0)],
        "cluster int, mean_click_ratio double, mean_searches double",
    )
    means = [[0, 0, 1], [0, 0, 1], [0, 0, 1], [1, 1, 0], [-3, 1, 0], [0, 0, 1], [None, None, None]]
    semantic = spark.createDataFrame(
        [(i, *[float(x) if x is not None else None for x in m], None, None) for i, m in enumerate(means)],
        "cluster int, mean_pc_1 double, mean_pc_2 double, mean_pc_3 double, mean_pc_4 double, mean_pc_5 double",
    )
    got = {r.cluster: r.segment_name for r in segments.name_segments(profiles, semantic).collect()}
    assert got == {
        0: "High-Intent Shoppers", 1: "Research-Oriented Users", 2: "Window Shoppers",
        3: "Tech-Focused Users", 4: "Fashion-Focused Users", 5: "Semantic Group 5", 6: "Balanced Users",
    }


def test_top_categories_break_ties_by_text(spark):
    labelled = spark.createDataFrame(
        [(f"u{i}", 0, c) for i, c in enumerate(["b", "a", "c", "c", "d", "a"])],
        "user_id string, cluster int, main_category string",
    )
    got = [(r["rank"], r.main_category, r.users) for r in segments.top_categories(labelled).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "c", 2), (3, "b", 1)]


def test_quartiles_match_linear_interpolation(spark):
    import numpy as np

    values = [0.0, 0.1, 0.1, 0.2, 0.5, 0.9, 3.0, 0.3]
    labelled = spark.createDataFrame([(f"u{i}", 1, v) for i, v in enumerate(values)],
                                     "user_id string, cluster int, click_ratio double")
    r = segments.click_ratio_quartiles(labelled).first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
    hi = q3 + 1.5 * (q3 - q1)
    assert r.outliers == sum(v > hi or v < q1 - 1.5 * (q3 - q1) for v in values)
    assert r.upper_whisker == max(v for v in values if v <= hi)


def test_histogram_puts_maximum_in_last_bin(spark):
    labelled = spark.createDataFrame([(f"u{i}", 0, s) for i, s in enumerate([1, 2, 5, 11])],
                                     "user_id string, cluster int, searches long")
    got = {r.bin: r.users for r in segments.search_frequency_histogram(labelled, 5).collect()}
    # lo = 1, hi = 11, width = 2: 1 and 2 in bin 0, 5 in bin 2, the maximum in bin 4.
    assert got == {0: 2, 2: 1, 4: 1}


def test_query_folding_coverage(spark):
    # Made-up variant spellings of vocabulary phrases.
    docs = spark.createDataFrame(
        [
            ("u1", "kettlebell", None, "2024-03-01T00:00:00", "Sports"),
            ("u1", " Kettlebell  ", None, "2024-03-01T00:00:00", "Sports"),
            ("u2", "café beans", None, "2024-03-01T00:00:00", "Food"),
            ("u2", "yoga\tmat", None, "2024-03-01T00:00:00", "Sports"),
            ("u3", "kettlebel", None, "2024-03-01T00:00:00", "Sports"),
            ("u3", None, None, "2024-03-01T00:00:00", "Sports"),
        ],
        schemas.USER_SEARCHES,
    )
    vectors = spark.createDataFrame(
        [("kettlebell", [1.0]), ("café beans", [2.0]), ("yoga mat", [3.0])], schemas.QUERY_VECTORS
    )
    r = searches.query_normalisation_coverage(searches.valid_searches(docs), vectors).first()
    assert (r.searches, r.exact_matches, r.folded_matches) == (5, 1, 4)
    assert r.folded_share == pytest.approx(0.8)


def test_search_conversion_window_edges(spark):
    from cartwheel.operators import conversion

    # Made-up searches and purchases around the 7-day window's edges.
    docs = spark.createDataFrame(
        [
            ("a", "kettlebell", None, "2024-03-04T10:00:00", "Sports"),
            ("b", "kettlebell", None, "2024-03-04T10:00:00", "Sports"),
            ("c", "kettlebell", None, "2024-03-04T10:00:00", "Sports"),
            ("d", "novel", None, "2024-03-05T10:00:00", "Books"),
        ],
        schemas.USER_SEARCHES,
    )
    products = spark.createDataFrame([("p1", "Sports", 10.0), ("p2", "Books", 5.0)], schemas.PRODUCTS)
    rows = [
        (1, "a", "purchased", "p1", "2024-03-11 10:00:00"),  # exactly 7 days later: converts
        (2, "b", "purchased", "p1", "2024-03-11 10:00:01"),  # one second late
        (3, "b", "purchased", "p1", "2024-03-04 09:00:00"),  # before the search
        (4, "c", "purchased", "p2", "2024-03-05 10:00:00"),  # other category
        (5, "d", "purchased", "p2", "2024-03-05 10:00:01"),  # same day, after: converts
    ]
    events = spark.createDataFrame([(i, u, t, p, ts(s), ts(s)) for i, u, t, p, s in rows], schemas.SHOP_EVENTS)
    got = {
        r.category: (r.searchers, r.converters)
        for r in conversion.search_to_purchase_conversion(searches.valid_searches(docs), events, products).collect()
    }
    assert got == {"Sports": (3, 1), "Books": (1, 1)}
