"""Streaming detection of ad-click bursts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.bursts import (
    bursts,
    merge_daily_runs,
    hour_pieces,
    build_partial_runs,
)
from footfall.operators.clicks import parse_clicks
from footfall.runtime import cached
from footfall.sinks.store import Load, WriteMode, Store, Table, collect_partition_values
from footfall.sinks.tables import counts
from footfall.streaming.runner import StreamConfig, for_each_batch

# Slices compress well in a shuffle, so tasks sized by bytes would each sort millions of rows.
SLICES_PER_TASK = 250_000

_SEGMENT_FIELDS = {
    "click_date": "date",
    **counts("user_id", "piece", "ad_id", "click_count"),
    "start_time": "timestamp",
    "end_time": "timestamp",
}

AD_CLICK_SLICE = Table(
    "ad_click_slice", _SEGMENT_FIELDS | counts("hour"), partition="hour"
)
AD_HOURLY_RUN = Table(
    "ad_hourly_run",
    AD_CLICK_SLICE.fields,
    WriteMode.REPLACE_GROUPS,
    keys=("click_date", "hour", "user_id"),
    partition="click_date",
)
AD_DAILY_RUN = Table(
    "ad_daily_run",
    _SEGMENT_FIELDS,
    WriteMode.REPLACE_GROUPS,
    keys=("click_date", "user_id"),
    partition="click_date",
    lookup="user_id",
)
AD_CLICK_BURST = Table(
    "ad_click_burst",
    {
        "user_id": "bigint",
        "first_click": "timestamp",
        "last_click": "timestamp",
        **counts("click_count", "ad_count"),
    },
    WriteMode.REPLACE_GROUPS,
    keys=("user_id",),
)


def start_bursts(
    feed: DataFrame, store: Store, schedule: StreamConfig
) -> StreamingQuery:
    """Start a query that maintains each user's click bursts, including ongoing ones.

    A late click can extend a run or merge two runs of any age. A session window would have evicted
    their state, so each micro-batch instead recomputes runs for the affected users and hours.
    """
    clicks = parse_clicks(feed).select("click_time", "click_date", "user_id", "ad_id")
    return for_each_batch(
        clicks, partial(_rebuild_bursts, store=store), schedule, AD_CLICK_BURST.name
    )


def _rebuild_bursts(clicks: DataFrame, load: Load, store: Store) -> None:
    with cached(build_partial_runs(clicks)) as new_slices:
        hours = collect_partition_values(new_slices, "hour")
        dates = collect_partition_values(new_slices, "click_date")
        store.write(AD_CLICK_SLICE, new_slices, load)

        slices = store.read(
            AD_CLICK_SLICE, hours, new_slices.select("hour", "user_id").distinct()
        )
        num_partitions = (
            store.read(AD_CLICK_SLICE, hours).count() // SLICES_PER_TASK + 1
        )
        num_partitions = max(
            num_partitions, store.spark.sparkContext.defaultParallelism
        )
        slices = slices.repartition(num_partitions, *AD_HOURLY_RUN.keys)
        store.write(AD_HOURLY_RUN, hour_pieces(slices), load)

        runs = store.read(
            AD_HOURLY_RUN, dates, new_slices.select("click_date", "user_id").distinct()
        )
        store.write(AD_DAILY_RUN, merge_daily_runs(runs), load)

        affected_users = new_slices.select("user_id").distinct()
        store.write(
            AD_CLICK_BURST,
            bursts(store.read(AD_DAILY_RUN, matching=affected_users)),
            load,
        )
