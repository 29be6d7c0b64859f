"""Approximate reports with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import sketches
from footfall.operators.sessions import aggregate_sessions
from footfall.plans.inputs import read_actions, read_non_blacklisted_clicks
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.store import Store, Table

CATEGORY_USER_SKETCH = Table(
    "category_user_sketch",
    {
        "action_date": "date",
        "category_id": "bigint",
        "click_count": "bigint",
        "users": "binary",
    },
    partition="action_date",
)


def approx_ad_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct non-blacklisted users per ad and day, typically within 1%."""
    return sketches.estimate_daily_reach(read_non_blacklisted_clicks(spark, folder))


def approx_weekly_category_users(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Write a sketch per day and category, and estimate weekly users from the stored sketches."""
    store = store or ParquetStore.new(spark)
    daily_sketches = sketches.build_daily_category_sketches(read_actions(spark, folder))
    store.overwrite(CATEGORY_USER_SKETCH, daily_sketches)
    return sketches.weekly_users(store.read(CATEGORY_USER_SKETCH))


def approx_session_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each day's session duration and depth."""
    return sketches.estimate_session_quantiles(
        aggregate_sessions(read_actions(spark, folder))
    )


def approx_heavy_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter keywords by their estimated share of all searches."""
    return sketches.find_heavy_hitter_keywords(
        read_actions(spark, folder, "search_keyword")
    )


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate pairwise audience overlap for the 20 most clicked ads."""
    return sketches.estimate_audience_overlap(
        read_non_blacklisted_clicks(spark, folder)
    )
