"""Hourly health metrics for the click feed: volume, malformed messages and arrival lag."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.clock import HOUR, window_index
from footfall.operators.blacklist import INTERVAL_SECONDS
from footfall.operators.clicks import parse_messages
from footfall.runtime import cached
from footfall.sinks.store import Load, WriteMode, Store, Table, collect_partition_values
from footfall.sinks.tables import counts
from footfall.streaming.runner import StreamConfig, for_each_batch

# A click is late if its arrival lag exceeds the one-hour trend window.
LATE_AFTER_MS = HOUR * 1000

_COUNT_COLUMNS = ("messages", "malformed", "early_clicks", "late_clicks")

# Partial aggregates per micro-batch and 5-second arrival interval.
AD_FEED_INTERVAL = Table(
    "ad_feed_interval",
    counts("hour", "interval", *_COUNT_COLUMNS, "max_lag_ms"),
    partition="hour",
)
AD_FEED_HEALTH = Table(
    "ad_feed_health",
    {"hour_start": "timestamp", **counts(*_COUNT_COLUMNS, "max_lag_ms", "peak_batch")},
    WriteMode.UPSERT_REPLACE,
    keys=("hour_start",),
)


def start_feed_health(
    feed: DataFrame, store: Store, schedule: StreamConfig
) -> StreamingQuery:
    """Start a query that maintains one row of health metrics per arrival hour.

    Per-interval counts are persisted in a table, so out-of-order messages are never dropped.
    """
    lags = parse_messages(feed).selectExpr(
        "arrival_time", "unix_millis(arrival_time) - unix_millis(click_time) AS lag"
    )
    process_batch = partial(_write_hourly_health, store=store)
    return for_each_batch(lags, process_batch, schedule, AD_FEED_HEALTH.name)


def _write_hourly_health(lags: DataFrame, load: Load, store: Store) -> None:
    interval_metrics_df = lags.groupBy(
        window_index("arrival_time", HOUR).alias("hour"),
        window_index("arrival_time", INTERVAL_SECONDS).alias("interval"),
    ).agg(
        expr("count(*) AS messages"),
        expr("count_if(lag IS NULL) AS malformed"),
        expr("count_if(lag < 0) AS early_clicks"),
        expr(f"count_if(lag > {LATE_AFTER_MS}) AS late_clicks"),
        expr("max(lag) AS max_lag_ms"),
    )
    with cached(interval_metrics_df):
        affected_hours = collect_partition_values(interval_metrics_df, "hour")
        store.write(AD_FEED_INTERVAL, interval_metrics_df, load)
    aggs = [
        expr("max(max_lag_ms) AS max_lag_ms"),
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS),
    ]
    hourly_metrics_df = (
        store.read(AD_FEED_INTERVAL, affected_hours)
        .groupBy("hour", "interval")
        .agg(*aggs)
        .groupBy(timestamp_seconds(col("hour") * HOUR).alias("hour_start"))
        .agg(expr("max(messages) AS peak_batch"), *aggs)
    )
    store.write(AD_FEED_HEALTH, hourly_metrics_df, load)
