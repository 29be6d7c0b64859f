"""Streaming conversion attribution that joins ad clicks to orders in the action log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnull, to_date, when
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.clock import HOUR, window_index
from footfall.operators.actions import parse_actions
from footfall.operators.attribution import (
    click_time_bin,
    join_first_orders,
    select_order_times,
    lookback_time_bins,
    index_upcoming_orders,
)
from footfall.operators.clicks import parse_clicks
from footfall.runtime import cached
from footfall.sinks.store import Load, WriteMode, Store, Table, collect_partition_values
from footfall.sinks.tables import counts
from footfall.streaming.runner import StreamConfig, for_each_batch

# All clicks and orders received so far. Orders have a null ``message_id`` and ``ad_id``.
AD_CONVERSION_EVENT = Table(
    "ad_conversion_event",
    {"time": "timestamp", **counts("hour", "user_id", "message_id", "ad_id")},
    partition="hour",
)
AD_CONVERSION = Table(
    "ad_conversion",
    {
        **counts("message_id", "user_id", "ad_id"),
        "click_time": "timestamp",
        "first_order_time": "timestamp",
        "date": "date",
    },
    WriteMode.UPSERT_REPLACE,
    keys=("message_id",),
    partition="date",
)


def start_conversions(
    feed: DataFrame, log: DataFrame, store: Store, schedule: StreamConfig
) -> StreamingQuery:
    """Start a query that records converted clicks with the user's first order within 30 minutes.

    Either stream may arrive first and be arbitrarily late, so a stream-stream join could never
    evict state, and it would pair every click of a high-volume user with every order. Instead, both
    are written to an event table, and each micro-batch recomputes matches from only its own and
    adjacent hour partitions.
    """
    clicks = parse_clicks(feed).selectExpr(
        "user_id", "click_time AS time", "message_id", "ad_id"
    )
    events = clicks.unionByName(
        select_order_times(parse_actions(log)), allowMissingColumns=True
    )
    events_with_hour = events.withColumn("hour", window_index("time", HOUR))
    return for_each_batch(
        events_with_hour,
        partial(_attribute_conversions, store=store),
        schedule,
        AD_CONVERSION.name,
    )


def _attribute_conversions(events: DataFrame, load: Load, store: Store) -> None:
    is_order = isnull("message_id")
    bins = when(is_order, lookback_time_bins("time")).otherwise(
        array(click_time_bin("time"))
    )
    affected_keys = events.select("user_id", explode(bins).alias("slice")).distinct()
    scan_hours = events.selectExpr("explode(array(hour - 1, hour, hour + 1)) AS hour")
    with cached(events):
        store.write(AD_CONVERSION_EVENT, events, load)
        stored_events = store.read(
            AD_CONVERSION_EVENT, collect_partition_values(scan_hours, "hour")
        )
        clicks = stored_events.filter(~is_order).withColumns(
            {"click_time": col("time"), "date": to_date("time")}
        )
        order_index = index_upcoming_orders(stored_events.filter(is_order))
        with cached(
            order_index.join(affected_keys, affected_keys.columns, "left_semi")
        ) as orders:
            store.write(AD_CONVERSION, join_first_orders(clicks, orders), load)
