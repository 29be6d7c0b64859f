"""Attribution of orders and purchases to ad clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    explode,
    expr,
    sequence,
    when,
)

from footfall.functions.clock import HOUR, MINUTE, window_index
from footfall.operators.actions import IS_ORDER, IS_PAYMENT
from footfall.operators.ad_counts import count_clicks
from footfall.operators.joins import join_lookup, join_nearest
from footfall.runtime import materialize

ORDER_ATTRIBUTION_WINDOW_SECONDS = 30 * MINUTE
_TIME_BIN_SECONDS = 10 * MINUTE


def _select_event_times(actions: DataFrame, condition: str) -> DataFrame:
    events = actions.filter(f"{condition} AND user_id IS NOT NULL")
    return events.selectExpr("user_id", "action_time AS time")


def _prefilter_clicks_before_events(
    clicks: DataFrame, events: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Drop the many clicks too far from any of their user's materialized ``events`` to match."""
    event_bin = window_index("time", lookback_seconds)
    candidate_bins = events.select(
        "user_id", explode(array(event_bin, event_bin - 1)).alias("_slice")
    )
    binned_clicks = clicks.withColumn(
        "_slice", window_index("click_time", lookback_seconds)
    )
    candidate_clicks = join_lookup(
        binned_clicks,
        materialize(candidate_bins.distinct()),
        candidate_bins.columns,
        "left_semi",
    )
    return candidate_clicks.select(*clicks.columns)


def select_order_times(actions: DataFrame) -> DataFrame:
    """Return the user and ``time`` of every order placed by a signed-in user."""
    return _select_event_times(actions, IS_ORDER)


def attribute_purchases(
    clicks: DataFrame, actions: DataFrame, lookback_seconds: int = HOUR
) -> DataFrame:
    """Aggregate purchases per ad using last-click attribution within the lookback window.

    A user's payments in the same second count as one purchase. Ties on click time are broken by
    the smallest ad id.
    """
    purchases = materialize(_select_event_times(actions, IS_PAYMENT).distinct())
    touchpoints = (
        _prefilter_clicks_before_events(clicks, purchases, lookback_seconds)
        .groupBy("user_id", expr("click_time AS time"))
        .agg(expr("min(ad_id) AS ad_id"))
    )
    purchase_counts = (
        join_nearest(purchases, touchpoints, ["user_id"], "ad_id", lookback_seconds)
        .groupBy("ad_id")
        .agg(expr("count(*) AS purchases"), expr("count(DISTINCT user_id) AS buyers"))
    )
    click_counts = clicks.groupBy("ad_id").agg(count_clicks())
    return click_counts.join(purchase_counts, "ad_id", "left").fillna(
        0, ["purchases", "buyers"]
    )


def click_time_bin(time_expr: str) -> Column:
    """Return the time bin used to join a click to the output of ``index_upcoming_orders``."""
    return window_index(time_expr, _TIME_BIN_SECONDS)


def lookback_time_bins(time_expr: str) -> Column:
    """Return the time bins covering the attribution window of an order at ``time_expr``."""
    lookback_start = (
        f"{time_expr} - INTERVAL {ORDER_ATTRIBUTION_WINDOW_SECONDS} SECONDS"
    )
    return sequence(click_time_bin(lookback_start), click_time_bin(time_expr))


def index_upcoming_orders(orders: DataFrame) -> DataFrame:
    """Index the output of ``select_order_times`` by user and time bin (``slice``).

    Each bin lists the candidates for the first order after a click in it: the bin's own orders and
    the earliest later one. Order times have one-second precision, so the list stays short even for
    very active users.
    """
    time_in_bin = when(col("slice") == click_time_bin("time"), col("time"))
    time_after_bin = when(col("slice") < click_time_bin("time"), col("time"))
    return (
        orders.withColumn("slice", explode(lookback_time_bins("time")))
        .groupBy("user_id", "slice")
        .agg(
            array_append(collect_set(time_in_bin), F.min(time_after_bin)).alias(
                "order_times"
            )
        )
    )


def join_first_orders(clicks: DataFrame, order_index: DataFrame) -> DataFrame:
    """Return the clicks whose user orders within 30 minutes, with the ``first_order_time``."""
    binned_clicks = clicks.withColumn("slice", click_time_bin("click_time"))
    first_order_time = expr(
        "array_min(filter(order_times, ordered -> ordered >= click_time))"
    )
    return (
        join_lookup(binned_clicks, order_index, ["user_id", "slice"])
        .select(*clicks.columns, first_order_time.alias("first_order_time"))
        .filter(
            f"first_order_time <= click_time + INTERVAL {ORDER_ATTRIBUTION_WINDOW_SECONDS} SECONDS"
        )
    )
