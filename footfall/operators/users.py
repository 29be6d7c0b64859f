"""User reports: activity profiles, cohort retention and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, row_number, unix_seconds

from footfall.operators.components import with_components
from footfall.operators.joins import join_lookup
from footfall.operators.sessions import has_paid, aggregate_sessions
from footfall.runtime import materialize

_SESSION_TOTAL_COLUMNS = ("sessions", "actions", "total_seconds", "paying_sessions")


def compute_retention(actions: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts defined by each user's first active day."""
    active_days = (
        actions.filter("user_id IS NOT NULL")
        .selectExpr("user_id", "to_date(action_time) AS day")
        .distinct()
    )
    # Every cohort member is active on day 0, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        active_days.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", expr("datediff(day, cohort_date) AS day_offset"))
        .agg(expr("count(*) AS active_users"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr("*", "active_users / cohort_size AS retention")
    )


def build_activity_profiles(
    users: DataFrame, actions: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Compute each user's session totals, favourite category and ad click count.

    All actions in a session are attributed to the session's user, including those before sign-in.
    """
    # A session has one row per clicked category here, so window partitions stay small.
    session_window = Window.partitionBy("session_id")
    start = F.min("start_time").over(session_window)
    end = F.max("end_time").over(session_window)
    session_categories = aggregate_sessions(
        actions, has_paid(), within=["click_category_id"]
    ).withColumns(
        {
            "user_id": F.min("user_id").over(session_window),
            "visit_length": unix_seconds(end) - unix_seconds(start),
            "paid": bool_or("paid").over(session_window),
            "stands_for_session": row_number().over(
                session_window.orderBy("click_category_id")
            )
            == 1,
        }
    )
    top_category = (
        "min_by(category, (-actions, category)) FILTER (WHERE category IS NOT NULL)"
    )
    user_totals = (
        session_categories.groupBy("user_id", expr("click_category_id AS category"))
        .agg(
            expr("count_if(stands_for_session) AS sessions"),
            expr("sum(step_length) AS actions"),
            expr("sum(IF(stands_for_session, visit_length, 0)) AS total_seconds"),
            expr("count_if(stands_for_session AND paid) AS paying_sessions"),
            expr("max(end_time) AS last_seen"),
        )
        .groupBy("user_id")
        .agg(
            *[expr(f"sum({name}) AS {name}") for name in _SESSION_TOTAL_COLUMNS],
            expr("max(last_seen) AS last_seen"),
            expr(f"{top_category} AS favourite_category_id"),
        )
    )
    ad_clicks = clicks.groupBy("user_id").agg(expr("count(*) AS ad_clicks"))
    return (
        users.select("user_id")
        .join(user_totals, "user_id", "left")
        .join(ad_clicks, "user_id", "left")
        .fillna(0, [*_SESSION_TOTAL_COLUMNS, "ad_clicks"])
    )


def group_linked_accounts(actions: DataFrame) -> DataFrame:
    """Group users into connected components, linked directly or transitively by shared sessions.

    Each user in a shared session gets an edge only to the session's minimum user ID. This yields
    the same components as adding an edge for every pair.
    """
    session_users = materialize(
        actions.filter("user_id IS NOT NULL").select("session_id", "user_id").distinct()
    )
    shared_sessions = materialize(
        session_users.groupBy("session_id")
        .agg(expr("min(user_id) AS a"), expr("count(*) AS users"))
        .filter("users > 1")
    )
    edges = join_lookup(session_users, shared_sessions, ["session_id"]).selectExpr(
        "a", "user_id AS b"
    )
    nodes = session_users.selectExpr("user_id AS node").distinct()
    return with_components(nodes, materialize(edges)).toDF(
        "user_id", "group_id", "group_size"
    )
