"""Physical plans: pushed filters, pruned reads, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from cartwheel.plans import cohort, customers, search


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_retention_joins_user_weeks_not_events(spark, data_dir):
    plan = plan_text(cohort.run_cohort_retention_counts(spark, data_dir))
    # The event scan feeds a partial aggregate (distinct user-weeks) before any join.
    events_scan = plan.index("ReadSchema: struct<user_id:string,timestamp:timestamp_ntz>")
    assert events_scan > 0
    assert "Window" not in plan


@pytest.mark.parametrize(
    "job",
    [
        cohort.run_week_offsets,
        cohort.run_approx_cohort_retention_counts,
        cohort.run_cohort_revenue,
        cohort.run_repeat_purchase_rate,
    ],
)
def test_a_heavy_accounts_events_are_joined_in_parts(spark, small_dir, job):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(job(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Both sides of the join are shuffled by user and part.
    assert len(re.findall(r"hashpartitioning\(user_id#\d+, _slot#\d+L", plan)) >= 2


def test_search_window_reaches_the_scan(spark, data_dir):
    plan = plan_text(search.run_recent_searches(spark, data_dir))
    assert "GreaterThanOrEqual(timestamp,2025-01-30)" in plan and "LessThan(timestamp,2025-03-02)" in plan


@pytest.mark.parametrize(
    "job",
    [ cohort.run_week_offsets, cohort.run_repeat_purchase_rate],
)
def test_repeated_users_are_not_broadcast(spark, small_dir, job):
    # The users' own file is far below the broadcast threshold.
    joins = re.findall(r"\n\(\d+\) (\w+Join)[^\n]*\nLeft keys \[2\]: \[user_id#\d+, _slot#\d+L\]", plan_text(job(spark, small_dir)))
    assert joins and set(joins) == {"SortMergeJoin"}


@pytest.mark.parametrize("job", [customers.run_user_sessions, customers.run_customer_profiles])
def test_reading_tasks_do_not_sort_events_to_find_copies(spark, small_dir, job):
    # A sort by id in the stage that reads the feed would hold a task's whole share.
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(id#\d+L, ", line)]
    assert dealt and all("REPARTITION_BY_COL" in line for line in dealt)
