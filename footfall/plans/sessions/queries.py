"""Session, navigation path and user reports across all sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import navigation, paths, sessions, users
from footfall.plans.inputs import read_actions, read_clicks
from footfall.sources.warehouse import FolderWarehouse


def session_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate actions to one row per session, including its keywords and categories."""
    return sessions.aggregate_sessions(
        read_actions(spark, folder), *sessions.interest_measures()
    )


def session_bucket_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate each day's sessions by duration bucket and depth bucket."""
    return sessions.build_bucket_matrix(
        sessions.aggregate_sessions(read_actions(spark, folder))
    )


def segment_session_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of session length and purchase metrics by sex, age band and profession."""
    accounts = FolderWarehouse(spark, folder).users()
    return sessions.build_segment_cube(read_actions(spark, folder), accounts)


def inactivity_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Split sessions into visits at inactivity gaps longer than 30 minutes."""
    return sessions.split_sessions_by_inactivity(read_actions(spark, folder))


def peak_open_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Count session starts and peak concurrent sessions per hour."""
    return sessions.compute_session_concurrency(
        sessions.aggregate_sessions(read_actions(spark, folder))
    )


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily sessions reaching each funnel stage in sequence: search, click, order, pay."""
    return navigation.compute_funnel(read_actions(spark, folder))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise page-to-page transitions and their durations."""
    return navigation.transitions(read_actions(spark, folder))


def page_payment_chance(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each page's probability of leading to a payment from the observed transitions."""
    return navigation.compute_payment_probabilities(read_actions(spark, folder))


def frequent_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find paths of three or more pages that are frequent across sessions."""
    return paths.find_frequent_paths(read_actions(spark, folder))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each daily cohort of first-time users."""
    return users.compute_retention(read_actions(spark, folder))


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each account's visits, payments, favourite category and ad clicks."""
    accounts = FolderWarehouse(spark, folder).users()
    clicks = read_clicks(spark, folder)
    return users.build_activity_profiles(accounts, read_actions(spark, folder), clicks)


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into connected components linked by shared sessions."""
    return users.group_linked_accounts(read_actions(spark, folder))
