"""Session-level aggregation of actions, and statistics on session duration and depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from footfall.functions.buckets import (
    ALL_BUCKETS,
    BUCKET_COLUMNS,
    STEP_BUCKETS,
    VISIT_BUCKETS,
    age_band,
    fill_unknown,
    rounded_ratio,
)
from footfall.functions.clock import MINUTE, seconds_between, window_index
from footfall.functions.parsing import join_with_commas
from footfall.operators.actions import IS_PAYMENT
from footfall.operators.sequences import compute_hourly_peak_concurrency, assign_run_ids


def aggregate_sessions(
    actions: DataFrame, *measures: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each session's user, start, end, duration, action count and extra ``measures``.

    A session is assigned its minimum user ID. All measures are partially aggregated before the
    shuffle, so even a very large session produces only one row per map task.
    """
    return actions.groupBy(*within, "session_id").agg(
        expr("min(user_id) AS user_id"),
        expr("min(action_time) AS start_time"),
        expr("max(action_time) AS end_time"),
        seconds_between("min(action_time)", "max(action_time)").alias("visit_length"),
        expr("count(*) AS step_length"),
        *measures,
    )


def interest_measures() -> list[Column]:
    """Return aggregates listing a session's distinct keywords and clicked categories, ascending."""
    keywords = "sort_array(collect_set(nullif(search_keyword, '')))"
    categories = "sort_array(collect_set(click_category_id))"
    return [
        join_with_commas(keywords).alias("search_keywords"),
        join_with_commas(categories).alias("click_category_ids"),
    ]


def has_paid() -> Column:
    """Return an aggregate that is true if the session includes a payment."""
    return expr(f"bool_or({IS_PAYMENT}) AS paid")


def with_buckets(sessions: DataFrame) -> DataFrame:
    """Add each session's ``visit_bucket`` (duration) and ``step_bucket`` (depth)."""
    return sessions.select("*", VISIT_BUCKETS.label(), STEP_BUCKETS.label())


def compute_histogram(sessions: DataFrame, groups: DataFrame) -> DataFrame:
    """Count total and per-bucket sessions for each row of ``groups``; empty groups get zeros."""
    padded = with_buckets(sessions).unionByName(groups, allowMissingColumns=True)
    return padded.groupBy(*groups.columns).agg(*_histogram_count_exprs())


def compute_with_histogram(sessions: DataFrame, group: DataFrame) -> DataFrame:
    """Materialize cached sessions and get one group's ``compute_histogram`` counts in one pass.

    The metrics are observed in the final stage, where task retries do not double-count them.
    """
    observation = Observation()
    padded = with_buckets(sessions).unionByName(group, allowMissingColumns=True)
    padded.observe(observation, *_histogram_count_exprs()).write.save(
        format="noop", mode="append"
    )
    return group.selectExpr(
        "*", *(f"{count:d}L AS {name}" for name, count in observation.get.items())
    )


def _histogram_count_exprs() -> list[Column]:
    bucket_counts = [
        expr(f"count_if({measure}_bucket = '{label}') AS {measure}_{label}")
        for measure, label in ALL_BUCKETS
    ]
    return [expr("count(step_length) AS session_count"), *bucket_counts]


def compute_bucket_shares(counts: DataFrame) -> DataFrame:
    """Convert ``compute_histogram`` bucket counts to session shares, rounded to two decimals."""
    shares = {name: rounded_ratio(name, "session_count") for name in BUCKET_COLUMNS}
    return counts.withColumns(shares)


def build_bucket_matrix(sessions: DataFrame) -> DataFrame:
    """Count each day's sessions by duration and depth bucket, with each cell's share of the day."""
    daily_total = F.sum("session_count").over(Window.partitionBy("start_date"))
    return (
        with_buckets(sessions)
        .groupBy(
            expr("to_date(start_time) AS start_date"), "visit_bucket", "step_bucket"
        )
        .agg(expr("count(*) AS session_count"))
        .withColumn("share", col("session_count") / daily_total)
    )


def split_sessions_by_inactivity(
    actions: DataFrame, gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Split sessions into visits at inactivity gaps longer than ``gap_seconds``.

    Actions are pre-aggregated into time bins of that length, since no such gap fits inside a bin.
    """
    time_bins = actions.groupBy(
        "session_id", window_index("action_time", gap_seconds)
    ).agg(
        expr("min(action_time) AS start_time"),
        expr("max(action_time) AS end_time"),
        expr("count(*) AS step_length"),
    )
    return (
        assign_run_ids(time_bins, ["session_id"], gap_seconds)
        .groupBy("session_id", expr("run AS visit_no"))
        .agg(
            expr("min(start_time) AS start_time"),
            expr("max(end_time) AS end_time"),
            expr("sum(step_length) AS step_length"),
        )
    )


def compute_session_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute hourly session starts and peak concurrent sessions, at one-second resolution."""
    intervals = sessions.selectExpr(
        "start_time AS opens", "end_time + INTERVAL 1 SECOND AS closes"
    )
    peaks = compute_hourly_peak_concurrency(intervals, keys=[])
    return peaks.withColumnsRenamed({"opened": "started", "peak": "peak_open"})


def build_segment_cube(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of known users' session metrics by sex, age band and profession.

    Sessions are pre-aggregated per user. The cube then expands one row per user, so a plain row
    count gives the distinct user count.
    """
    dimensions = ["sex", "age_band", "professional"]
    user_totals = (
        aggregate_sessions(actions, has_paid())
        .groupBy("user_id")
        .agg(
            expr("count(*) AS sessions"),
            expr("count_if(paid) AS paying_sessions"),
            expr("sum(visit_length) AS seconds"),
            expr("sum(step_length) AS steps"),
        )
    )
    segments = users.select(
        "user_id", fill_unknown("sex"), age_band(), fill_unknown("professional")
    )
    cube = (
        user_totals.join(segments, "user_id")
        .cube(*dimensions)
        .agg(
            expr("int(grouping_id()) AS level"),
            expr("sum(sessions) AS sessions"),
            expr("count(*) AS users"),
            expr("sum(paying_sessions) AS paying_sessions"),
            expr("sum(seconds) / sum(sessions) AS mean_visit_length"),
            expr("sum(steps) / sum(sessions) AS mean_step_length"),
        )
    )
    return cube.fillna("all", dimensions).select("level", *cube.drop("level").columns)
