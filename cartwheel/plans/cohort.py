"""Cohort and retention jobs over the raw feeds in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import cohorts
from cartwheel.session import new_work_dir
from cartwheel.sources import store
from cartwheel.sources.tables import read_products, read_shop_events, read_shoppers


def _feeds(spark: SparkSession, data_dir: str):
    return read_shoppers(spark, data_dir), read_shop_events(spark, data_dir)


def run_user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user with a signup time, labelled with the signup month."""
    return cohorts.user_cohorts(read_shoppers(spark, data_dir))


def run_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per signup month, active or not."""
    return cohorts.cohort_sizes(read_shoppers(spark, data_dir))


def run_week_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of known users with their week offset (0-7) since signup."""
    return cohorts.week_offsets(*_feeds(spark, data_dir))


def run_user_activity_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per known user and calendar week with any event."""
    return cohorts.user_activity_weeks(*_feeds(spark, data_dir))


def run_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per signup month and calendar week."""
    return cohorts.cohort_activity(*_feeds(spark, data_dir))


def run_cohort_retention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per cohort and week offset 0-7, with cohort size."""
    return cohorts.cohort_retention_counts(*_feeds(spark, data_dir))


def run_approx_cohort_retention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention counts with HLL estimates of active users."""
    return cohorts.approx_cohort_retention_counts(*_feeds(spark, data_dir))


def run_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled active-user counts, eight week offsets per active cohort."""
    return cohorts.retention_matrix(*_feeds(spark, data_dir))


def run_retention_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users per week offset as a percentage of week-0 actives."""
    return cohorts.retention_percentages(*_feeds(spark, data_dir))


def run_retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and maximum week-7 retention over cohorts."""
    return cohorts.retention_summary(*_feeds(spark, data_dir))


def run_retention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean retention percentage over cohorts for each week offset."""
    return cohorts.retention_trend(*_feeds(spark, data_dir))


def run_best_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort with the highest week-7 retention (earliest on ties)."""
    return cohorts.best_cohort(*_feeds(spark, data_dir))


def run_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchasers and revenue per cohort and week offset 0-7."""
    shoppers, events = _feeds(spark, data_dir)
    return cohorts.cohort_revenue(shoppers, events, read_products(spark, data_dir))


def run_repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, the share of purchasers buying again within 1, 4 and 8 weeks."""
    return cohorts.repeat_purchase_rate(*_feeds(spark, data_dir))


def run_cohort_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the retention grid and its side tables; return the grid.

    The grid is computed once and written; the summary, trend and best
    cohort are read from the written grid, so the event feed is scanned once.
    """
    out = output_dir or new_work_dir(spark, "cohort_report")
    # At most eight rows per cohort month: the report order is a small sort.
    grid = cohorts.retention_grid(*_feeds(spark, data_dir)).orderBy("cohort_month", "week_number")
    grid_path = store.write_table(grid, f"{out}/retention_grid")
    grid = store.publish(spark, "retention_grid", grid_path)
    store.write_table(cohorts.retention_summary_from(grid), f"{out}/retention_summary")
    store.write_table(cohorts.retention_trend_from(grid), f"{out}/retention_trend")
    store.write_table(cohorts.best_cohort_from(grid), f"{out}/best_cohort")
    return grid


def run_retention_from_sketches(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Estimated retention counts, from stored sketches of signups and of weekly activity.

    A sketch is a few megabytes however many events a week has, so the tables also
    answer later questions about the overlap of cohorts and weeks.
    """
    out = output_dir or new_work_dir(spark, "retention_sketches")
    shoppers, events = _feeds(spark, data_dir)
    signups = store.replace_table(cohorts.signup_sketches(shoppers), f"{out}/signup_sketches")
    activity = store.replace_table(cohorts.activity_sketches(events), f"{out}/activity_sketches")
    return cohorts.retention_from_sketches(signups, activity)
