"""Streaming jobs that process all available data in the stored logs and then stop.

Order-independent jobs stream directly from the table's files. Jobs that depend on arrival order
read a replay of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.jobs.ad_stats import (
    ALL_REPORTS,
    BAN_TABLES,
    import_stored_state,
    summarise_user_status,
)
from footfall.runtime import unique_folder_path, run_concurrently
from footfall.sinks import tables
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.store import Store, Table
from footfall.sources.warehouse import FolderWarehouse
from footfall.streaming import (
    actions,
    archive,
    bursts,
    conversions,
    feed_health,
    trends,
)
from footfall.streaming.progress import STREAM_DELIVERY, BatchProgressLog
from footfall.streaming.runner import StreamConfig, await_all_queries

RESTART_AT = datetime(2024, 3, 7, 20, 30, tzinfo=UTC)

_FEED = "ad_click_log"
_ACTION_LOG = "user_visit_action"
_MESSAGES_PER_STATE_PARTITION = 1_000_000

Job = Callable[..., StreamingQuery]


def _available_now_schedule(output: str) -> StreamConfig:
    return StreamConfig(f"{output}/_checkpoints", every=None)


def _run_in_place(
    spark: SparkSession, folder: str, job: Job, *input_tables: str
) -> Store:
    warehouse = FolderWarehouse(spark, folder)
    store = ParquetStore.new(spark)
    await_all_queries(
        job(
            *map(warehouse.stream, input_tables),
            store,
            _available_now_schedule(store.root),
        )
    )
    return store


def stream_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the feed's hourly volume, malformed lines and arrival lag."""
    store = _run_in_place(spark, folder, feed_health.start_feed_health, _FEED)
    return store.read(feed_health.AD_FEED_HEALTH)


def stream_click_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain per-minute click counts for each ad."""
    return _run_in_place(spark, folder, trends.start_click_trend, _FEED).read(
        tables.AD_CLICK_TREND
    )


def stream_last_hour_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain per-minute click counts for each ad over the last hour of arrival time."""
    store = _run_in_place(spark, folder, trends.start_last_hour_trend, _FEED)
    return store.read(trends.AD_LAST_HOUR_TREND)


def stream_ad_click_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive the feed as typed clicks partitioned by date, with exactly-once semantics."""
    feed = FolderWarehouse(spark, folder).stream(_FEED)
    output = output or unique_folder_path(spark, "archive")
    await_all_queries(
        *archive.start_archive(feed, output, _available_now_schedule(output))
    )
    return archive.read_archive(spark, output)


def stream_click_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate clicks whose feed lines are sent more than once."""
    store = _run_in_place(spark, folder, archive.start_deduplication, _FEED)
    return store.read(archive.AD_DISTINCT_CLICK).drop("click_date")


def stream_click_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of 20 or more clicks by one user, each within 30 seconds of the previous."""
    return _run_in_place(spark, folder, bursts.start_bursts, _FEED).read(
        bursts.AD_CLICK_BURST
    )


def stream_click_to_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find ad clicks followed by an order from the same user within 30 minutes."""
    store = _run_in_place(
        spark, folder, conversions.start_conversions, _FEED, _ACTION_LOG
    )
    return store.read(conversions.AD_CONVERSION).drop("date")


def stream_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain session counts for each duration and depth bucket."""
    store = _run_in_place(
        spark, folder, actions.start_session_distribution, _ACTION_LOG
    )
    return store.read(actions.SESSION_DISTRIBUTION)


def stream_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the top ten categories per hour."""
    store = _run_in_place(
        spark, folder, actions.start_hourly_top_categories, _ACTION_LOG
    )
    return store.read(actions.HOURLY_TOP_CATEGORY).select(
        "hour_start",
        "category_id",
        "category_rank",
        "click_count",
        "order_count",
        "pay_count",
    )
