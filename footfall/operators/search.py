"""Search reports: top search terms and click attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, unix_date, zeroifnull

from footfall.operators.actions import IS_CATEGORY_CLICK, IS_SEARCH
from footfall.operators.ranking import top_n
from footfall.operators.sequences import forward_fill
from footfall.runtime import materialize


def top_terms(actions: DataFrame, n: int = 10) -> DataFrame:
    """Rank each day's top ``n`` terms by sessions, then searches, with prior-day session counts.

    A term is a trimmed, lowercased search keyword.
    """
    daily_counts = (
        actions.filter(IS_SEARCH)
        .selectExpr(
            "to_date(action_time) AS action_date",
            "lower(trim(search_keyword)) AS term",
            "session_id",
        )
        .filter("term <> ''")
        .groupBy("action_date", "term")
        .agg(
            expr("count(DISTINCT session_id) AS sessions"), expr("count(*) AS searches")
        )
    )
    prior_day_window = (
        Window.partitionBy("term")
        .orderBy(unix_date("action_date"))
        .rangeBetween(-1, -1)
    )
    previous_sessions = zeroifnull(F.sum("sessions").over(prior_day_window))
    term_stats = daily_counts.withColumn("previous_sessions", previous_sessions)
    order_by = [desc("sessions"), desc("searches"), "term"]
    return top_n(term_stats, ["action_date"], order_by, n, rank="term_rank").select(
        "action_date", "term", "term_rank", "sessions", "searches", "previous_sessions"
    )


def attribute_clicks_to_searches(actions: DataFrame) -> DataFrame:
    """Attribute each category click to its session's latest search, and aggregate by keyword."""
    event_counts = materialize(
        actions.filter(f"{IS_SEARCH} OR {IS_CATEGORY_CLICK}")
        .groupBy(
            "session_id",
            "action_time",
            expr("nullif(search_keyword, '') AS searched"),
            "click_category_id",
        )
        .agg(expr("count(*) AS actions"))
    )
    attributed_clicks = (
        forward_fill(event_counts, ["session_id"], "action_time", "searched")
        .filter(f"{IS_CATEGORY_CLICK} AND latest IS NOT NULL")
        .groupBy(expr("latest AS keyword"), "click_category_id")
        .agg(expr("sum(actions) AS clicks"))
        .groupBy("keyword")
        .agg(
            expr("sum(clicks) AS credited_clicks"),
            expr(
                "min_by(click_category_id, (-clicks, click_category_id)) AS top_category_id"
            ),
        )
    )
    search_counts = (
        event_counts.filter("searched IS NOT NULL")
        .groupBy(expr("searched AS keyword"))
        .agg(expr("sum(actions) AS searches"))
    )
    return search_counts.join(attributed_clicks, "keyword", "left").fillna(
        0, ["credited_clicks"]
    )
