"""Streaming reports on the action log. Rows may arrive out of order and arbitrarily late."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, inline, to_date
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.buckets import ALL_BUCKETS, STEP_BUCKETS, VISIT_BUCKETS
from footfall.functions.clock import HOUR, window_start
from footfall.functions.literals import create_literal_df
from footfall.operators.actions import parse_actions
from footfall.operators.categories import count_category_events, top_categories
from footfall.operators.sessions import aggregate_sessions
from footfall.sinks.store import Load, WriteMode, Store, Table, collect_partition_values
from footfall.sinks.tables import CATEGORY_COUNT_FIELDS
from footfall.streaming.runner import StreamConfig, for_each_update

SESSION_DISTRIBUTION = Table(
    "session_distribution",
    {"measure": "string", "bucket": "string", "session_count": "bigint"},
    WriteMode.UPSERT_ADD,
    keys=("measure", "bucket"),
)

_HOUR_FIELDS = {
    "action_date": "date",
    "hour_start": "timestamp",
    **CATEGORY_COUNT_FIELDS,
}
HOURLY_CATEGORY = Table(
    "hourly_category",
    _HOUR_FIELDS,
    WriteMode.UPSERT_REPLACE,
    keys=("hour_start", "category_id"),
    partition="action_date",
)
HOURLY_TOP_CATEGORY = Table(
    "hourly_top_category",
    {**_HOUR_FIELDS, "category_rank": "int"},
    WriteMode.REPLACE_GROUPS,
    keys=("hour_start",),
    partition="action_date",
)


def start_session_distribution(
    log: DataFrame, store: Store, schedule: StreamConfig
) -> StreamingQuery:
    """Start a query that maintains the session count for each duration and depth bucket.

    Sessions are aggregated in streaming state without a watermark. Duration and depth never
    decrease, so a session enters each bucket at most once, leaving the previous one. Each
    micro-batch sums these transitions into count deltas without reading any table.
    """
    reached_buckets = concat(VISIT_BUCKETS.reached(), STEP_BUCKETS.reached())
    transitions_df = (
        aggregate_sessions(parse_actions(log))
        .select("session_id", inline(reached_buckets))
        .dropDuplicates(["session_id", "measure", "bucket"])
    )
    process_batch = partial(_update_session_distribution, store=store)
    return for_each_update(
        transitions_df, process_batch, schedule, SESSION_DISTRIBUTION.name
    )


def _update_session_distribution(moves: DataFrame, load: Load, store: Store) -> None:
    empty_buckets = [(measure, label, 0) for measure, label in ALL_BUCKETS]
    deltas_df = (
        create_literal_df(store.spark, SESSION_DISTRIBUTION.fields, empty_buckets)
        .union(moves.selectExpr("measure", "stack(2, bucket, 1L, previous, -1L)"))
        .filter("bucket IS NOT NULL")
        .groupBy("measure", "bucket")
        .agg(expr("sum(session_count) AS session_count"))
    )
    store.write(SESSION_DISTRIBUTION, deltas_df, load)


def start_hourly_top_categories(
    log: DataFrame, store: Store, schedule: StreamConfig
) -> StreamingQuery:
    """Start a query that maintains the top ten categories for each clock hour.

    Streaming state holds one row per hour and category. It grows with time rather than traffic, so
    no watermark is needed. Streaming DataFrames do not support ranking, so hours whose counts have
    changed are re-ranked from the counts table.
    """
    hour_start = window_start("action_time", HOUR).alias("hour_start")
    counts = count_category_events(parse_actions(log), [hour_start])
    dated_counts_df = counts.withColumn("action_date", to_date("hour_start"))
    process_batch = partial(_update_hourly_top_categories, store=store)
    return for_each_update(
        dated_counts_df, process_batch, schedule, HOURLY_TOP_CATEGORY.name
    )


def _update_hourly_top_categories(counts: DataFrame, load: Load, store: Store) -> None:
    dates = collect_partition_values(counts, "action_date")
    store.write(HOURLY_CATEGORY, counts, load)
    hourly_df = store.read(
        HOURLY_CATEGORY, dates, matching=counts.select("hour_start").distinct()
    )
    store.write(HOURLY_TOP_CATEGORY, top_categories(hourly_df, ["hour_start"]), load)
