"""Results do not depend on the session time zone or on input partitioning."""

from __future__ import annotations

import pytest

from cartwheel.operators import cohorts, kpis, searches
from cartwheel.sources.tables import read_query_vectors, read_shop_events, read_shoppers, read_user_searches
from tests.helpers import diff_rows, rows_of


def _results(spark, folder, parts=None):
    events = read_shop_events(spark, folder)
    shoppers = read_shoppers(spark, folder)
    docs = read_user_searches(spark, folder)
    if parts:
        events, shoppers, docs = events.repartition(parts), shoppers.repartition(parts), docs.repartition(parts)
    valid = searches.valid_searches(docs)
    return {
        "wau": rows_of(kpis.weekly_active_users(events)),
        "retention": rows_of(cohorts.retention_percentages(shoppers, events)),
        "offsets": rows_of(cohorts.week_offsets(shoppers, events)),
        "recent": rows_of(searches.recent_searches(valid, "2025-03-01 00:00:00", 30)),
        "features": rows_of(searches.user_features(valid, read_query_vectors(spark, folder))),
    }


@pytest.fixture(scope="module")
def baseline(spark, small_dir):
    return _results(spark, small_dir)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia", "Europe/London"])
def test_session_time_zone_does_not_matter(spark, small_dir, baseline, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _results(spark, small_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for name, rows in got.items():
        assert diff_rows(rows, baseline[name]) is None, name


@pytest.mark.parametrize("parts", [1, 7])
def test_partitioning_does_not_matter(spark, small_dir, baseline, parts):
    got = _results(spark, small_dir, parts)
    for name, rows in got.items():
        assert diff_rows(rows, baseline[name]) is None, name


def test_approximate_retention_counts_within_bound(spark, data_dir):
    from cartwheel.sources.tables import read_shop_events, read_shoppers

    events, shoppers = read_shop_events(spark, data_dir), read_shoppers(spark, data_dir)
    exact = {(r.cohort_month, r.week_number): r for r in cohorts.cohort_retention_counts(shoppers, events).collect()}
    approx = {(r.cohort_month, r.week_number): r for r in cohorts.approx_cohort_retention_counts(shoppers, events).collect()}
    assert approx.keys() == exact.keys()
    for key, row in exact.items():
        n = row.active_users
        assert abs(approx[key].active_users - n) <= (1 if n < 100 else 0.05 * n)
        assert approx[key].total_users == row.total_users
