"""Generators: exact laws, reproducibility and stated distributions."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.operators import synthetic
from cartwheel.plans import synthetic as jobs
from cartwheel.sources.tables import read_products, read_shoppers


def test_uniform_events_laws(spark, data_dir):
    ev = jobs.run_generate_events(spark, data_dir, n=20_000, seed=3)
    again = jobs.run_generate_events(spark, data_dir, n=20_000, seed=3)
    assert ev.count() == 20_000 and ev.select("id").distinct().count() == 20_000
    assert ev.exceptAll(again).count() == 0
    users = read_shoppers(spark, data_dir).dropDuplicates(["user_id"])
    joined = ev.join(users, "user_id")
    assert joined.count() == 20_000
    end = F.lit("2025-03-01 00:00:00").cast("timestamp_ntz")
    assert joined.where((F.col("timestamp") < F.col("signup_date")) | (F.col("timestamp") > end)).count() == 0
    shares = {r.event_type: r["count"] / 20_000 for r in ev.groupBy("event_type").count().collect()}
    assert abs(shares["viewed"] - 0.7) < 0.02 and abs(shares["purchased"] - 0.1) < 0.02


def test_churn_events_stay_in_eight_weeks(spark, data_dir):
    ev = jobs.run_generate_churn_events(spark, data_dir, seed=5)
    users = read_shoppers(spark, data_dir).dropDuplicates(["user_id"])
    days = F.timestamp_diff("MINUTE", F.col("signup_date"), F.col("timestamp")) / (24 * 60)
    assert ev.join(users, "user_id").where((days < 0) | (days >= 56)).isEmpty()
    assert ev.select("id").distinct().count() == ev.count()
    assert ev.join(read_products(spark, data_dir), "product_id", "left_anti").count() == 0


def test_users_leave_at_the_stated_rates(spark, data_dir):
    # Made-up users who signed up long enough ago for all eight weeks.
    users = spark.range(12_000).selectExpr("CAST(id AS STRING) AS user_id", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS signup_date")
    events = synthetic.generate_churn_events(users, read_products(spark, data_dir), seed=4)
    week = F.floor(F.timestamp_diff("MINUTE", F.lit("2024-01-01").cast("timestamp_ntz"), F.col("timestamp")) / (7 * 24 * 60))
    active = {r["week"]: r["users"] for r in events.groupBy(week.alias("week")).agg(F.count_distinct("user_id").alias("users")).collect()}
    assert active[0] > 5_000
    for number, share in enumerate([1, 0.9, 0.765, 0.612, 0.459, 0.321, 0.209, 0.125]):
        assert abs(active[number] / active[0] - share) <= 0.02


def test_search_log_has_the_stated_means(spark, data_dir):
    log = jobs.run_generate_searches(spark, data_dir, users=3_000, bursts=10, seed=2)
    searches, users, clicks = log.agg(F.count("*"), F.count_distinct("user_id"), F.avg(F.size("clicked_product_ids"))).first()
    assert abs(searches / users / 20 - 1) <= 0.02 and abs(clicks / 1.5 - 1) <= 0.03


def test_searches_laws(spark, data_dir):
    log = jobs.run_generate_searches(spark, data_dir, users=300, bursts=10, seed=9)
    per_user = log.groupBy("user_id").count().agg(F.min("count"), F.max("count")).first()
    assert per_user[0] >= 10 and per_user[1] <= 30
    vocab = jobs.search_vocabulary(spark, data_dir)
    assert log.join(vocab, ["category", "search_query"], "left_anti").count() == 0
    clicks = log.select(F.explode("clicked_product_ids").alias("product_id"))
    assert clicks.join(read_products(spark, data_dir), "product_id", "left_anti").count() == 0


def test_ordinal_is_dense(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    got = sorted(r.o for r in synthetic.with_ordinal(df, "k", "o").collect())
    assert got == list(range(1000))


def test_generated_users_and_products(spark, data_dir):
    users = jobs.run_generate_users(spark, data_dir, n=2_000, seed=11)
    assert users.count() == 2_000 == users.select("user_id").distinct().count()
    end = F.lit("2025-03-01 00:00:00").cast("timestamp_ntz")
    start = F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")
    assert users.where(~F.col("signup_date").between(start, end)).count() == 0
    countries = read_shoppers(spark, data_dir).select("country")
    assert users.join(countries, "country", "left_anti").count() == 0
    prods = jobs.run_generate_products(spark, data_dir, n=500, seed=11)
    assert prods.select("product_id").distinct().count() == 500
    assert prods.where(~F.col("product_id").rlike("^P[0-9a-f]{8}$")).count() == 0
    ranges = read_products(spark, data_dir).groupBy("category").agg(
        F.min("price").alias("lo"), F.max("price").alias("hi")
    )
    outside = prods.join(ranges, "category").where(
        (F.col("price") < F.col("lo") - 0.005) | (F.col("price") > F.col("hi") + 0.005)
    )
    assert outside.count() == 0
    assert prods.exceptAll(jobs.run_generate_products(spark, data_dir, n=500, seed=11)).count() == 0


def test_search_times_do_not_depend_on_the_session_zone(spark, small_dir):
    found, before = [], spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            # New York's clocks went forward on 9 March 2025.
            log = jobs.run_generate_searches(spark, small_dir, users=200, as_of="2025-03-20 00:00:00")
            found.append(sorted(r["timestamp"] for r in log.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1]
    assert {len(text) for text in found[0]} == {26}
