"""Clicks, orders and payments by product category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, broadcast, desc, expr, row_number

from footfall.operators.audience import get_sub_bucket_columns, spans
from footfall.operators.ranking import top_n

TOP_CATEGORIES = 10
TOP_SESSIONS = 10

_EVENT_TYPES = ("click", "order", "pay")
COUNT_COLUMNS = [f"{event_type}_count" for event_type in _EVENT_TYPES]


def explode_category_events(actions: DataFrame) -> DataFrame:
    """Explode each action into one row per referenced category, with ``category_id`` and ``kind``.

    A category listed twice in one order or payment produces two rows.
    """
    category_ids = (
        "concat(array(click_category_id), order_category_ids, pay_category_ids)"
    )
    event_type = (
        "CASE WHEN _place = 0 THEN 'click' WHEN _place <= size(order_category_ids) THEN 'order'"
        " ELSE 'pay' END"
    )
    return (
        actions.selectExpr("*", f"posexplode({category_ids}) AS (_place, category_id)")
        .filter("category_id IS NOT NULL")
        .withColumn("kind", expr(event_type))
        .drop("_place")
    )


def count_category_events(
    actions: DataFrame, group_by: Sequence[Column | str], *measures: Column
) -> DataFrame:
    """Count clicks, orders and payments per category in one pass, plus any extra ``measures``."""
    counts = [
        expr(f"count_if(kind = '{event_type}') AS {event_type}_count")
        for event_type in _EVENT_TYPES
    ]
    return (
        explode_category_events(actions)
        .groupBy(*group_by, "category_id")
        .agg(*counts, *measures)
    )


def sum_counts(
    counts: DataFrame, group_by: Sequence[str], *measures: Column
) -> DataFrame:
    """Roll up category counts to a coarser grain."""
    sums = [expr(f"sum({name}) AS {name}") for name in COUNT_COLUMNS]
    return counts.groupBy(*group_by, "category_id").agg(*sums, *measures)


def aggregate_session_activity(actions: DataFrame) -> DataFrame:
    """Return the event counts and first event time per session and category."""
    return count_category_events(
        actions, ["session_id"], expr("min(action_time) AS first_time")
    )


def aggregate_audience_activity(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count events per category and partition date for each of the given task sessions.

    The aggregation runs before the join, so all tasks share it and even a very large session enters
    the join as one row per day and category.
    """
    session_keys = ["session_id", *get_sub_bucket_columns(actions)]
    return (
        count_category_events(actions, [*session_keys, "date"])
        .join(spans(sessions), session_keys)
        .filter("date BETWEEN first_date AND last_date")
        .select("task_id", "session_id", "category_id", *COUNT_COLUMNS)
    )


def _popularity_order() -> list[Column]:
    return [*[desc(name) for name in COUNT_COLUMNS], asc("category_id")]


def top_categories(
    counts: DataFrame, partition_by: Sequence[str], n: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top ``n`` categories by clicks, then orders, then payments, then smallest id."""
    return top_n(counts, partition_by, _popularity_order(), n, rank="category_rank")


def rank_categories(actions: DataFrame) -> DataFrame:
    """Rank all categories, and count the sessions with activity in each.

    The global window sees one row per category, and the category count does not grow with traffic.
    """
    totals = sum_counts(
        aggregate_session_activity(actions), [], expr("count(*) AS session_count")
    )
    rank = row_number().over(Window.orderBy(*_popularity_order()))
    return totals.withColumn("category_rank", rank.cast("bigint"))


def get_top_sessions(
    activity: DataFrame, categories: DataFrame, n: int = TOP_SESSIONS
) -> DataFrame:
    """Return the ``n`` sessions with the most clicks in each of a task's top ``categories``.

    ``categories`` comes from ``top_categories``. It has only a few rows per task, so it is broadcast.
    """
    keys = ["task_id", "category_id"]
    clicks = (
        activity.filter("click_count > 0")
        .join(broadcast(categories.select(*keys)), keys, "left_semi")
        .groupBy(*keys, "session_id")
        .agg(expr("sum(click_count) AS click_count"))
    )
    return top_n(clicks, keys, [desc("click_count"), "session_id"], n)
