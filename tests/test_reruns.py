"""Jobs that run again: growing landing dates, reloads, and other session settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.text import click_count, parse_local_datetime
from cartwheel.operators.kpis import funnel_conversion
from cartwheel.operators.synthetic import with_ordinal


def test_ordinals_do_not_depend_on_the_partition_count(spark):
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    found, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("8", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append({r["key"]: r["ordinal"] for r in with_ordinal(keys, "key").collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
    assert sorted(found[0].values()) == list(range(3000))


def test_timestamp_with_a_trailing_newline_is_invalid(spark):
    df = spark.createDataFrame([("2025-01-01T00:00:00\n",), ("2025-01-01T00:00:00",)], "t string")
    assert [r[0] for r in df.select(parse_local_datetime("t")).collect()] == [None, dt.datetime(2025, 1, 1)]


def test_missing_click_list_counts_no_clicks_without_ansi(spark):
    df = spark.createDataFrame([(None,), (["a", "a"],)], "ids array<string>")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert [r[0] for r in df.select(click_count("ids")).collect()] == [0, 2]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_funnel_counts_only_users_of_the_step_before(spark):
    at = dt.datetime(2025, 1, 7)
    rows = [("a", "viewed"), ("b", "viewed"), ("b", "add-to-cart"), ("c", "purchased"), ("b", "purchased")]
    events = spark.createDataFrame([(u, e, "P1", at) for u, e in rows], "user_id string, event_type string, product_id string, timestamp timestamp_ntz")
    products = spark.createDataFrame([("P1", "Books")], "product_id string, category string")
    row = funnel_conversion(events, products).first()
    assert (row.viewers, row.carters, row.purchasers, row.view_to_cart, row.cart_to_purchase) == (2, 1, 2, 0.5, 1.0)
