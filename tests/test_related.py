"""Related products against a count of all pairs, with an account that buys nearly everything."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from cartwheel.operators.related import BLOCK, basket_blocks, related_products

PRODUCTS = [f"p{i:03d}" for i in range(3 * BLOCK - 5)]


def test_a_large_basket_is_listed_in_bounded_rows(spark):
    baskets = spark.createDataFrame([(1, PRODUCTS), (2, PRODUCTS[:2])], "users long, basket array<string>")
    blocks = basket_blocks(baskets)
    assert blocks.groupBy("users").count().orderBy("users").collect() == [(1, 6), (2, 1)]
    assert blocks.agg(F.max(F.greatest(F.size("left"), F.size("right")))).first()[0] == BLOCK


def test_related_products_match_a_count_of_all_pairs(spark):
    bought = {"everything": PRODUCTS, "some": PRODUCTS[50:90], "few": PRODUCTS[60:75:3], "same few": PRODUCTS[60:75:3], "one": PRODUCTS[:1]}
    events = [("purchased", user, p) for user, basket in bought.items() for p in basket]
    events += events[:9] + [("viewed", "few", PRODUCTS[0]), ("purchased", None, PRODUCTS[0]), ("purchased", "few", "unknown")]
    found = related_products(
        spark.createDataFrame(events, "event_type string, user_id string, product_id string"),
        spark.createDataFrame([(p,) for p in PRODUCTS], "product_id string"),
    ).collect()

    buyers = {p: {u for u, basket in bought.items() if p in basket} for p in PRODUCTS}
    expected = {p: [] for p in PRODUCTS}
    for a, b in combinations(PRODUCTS, 2):
        both = len(buyers[a] & buyers[b])
        if both > 1:
            share = both / len(buyers[a] | buyers[b])
            expected[a].append((-share, -both, b))
            expected[b].append((-share, -both, a))
    rows = {(p, i, b, -n, -s) for p, pairs in expected.items() for i, (s, n, b) in enumerate(sorted(pairs)[:10], 1)}
    assert {tuple(r) for r in found} == rows
