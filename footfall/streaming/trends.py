"""Click counts per ad and minute, from the unfiltered feed. Messages may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.clock import HOUR, window_index
from footfall.operators.ad_counts import MINUTE_KEY, minute_counts, sum_clicks
from footfall.operators.clicks import parse_clicks, parse_messages
from footfall.sinks.store import Load, Store, Table
from footfall.sinks.tables import AD_CLICK_TREND, TREND_FIELDS, counts
from footfall.streaming.runner import StreamConfig, for_each_batch

SLIDE_SECONDS = 10
_PANES_PER_WINDOW = HOUR // SLIDE_SECONDS

AD_LAST_HOUR_TREND = Table("ad_last_hour_trend", TREND_FIELDS)
# Counts per 10-second pane of arrival time. Malformed messages also advance the window, so they are
# stored with a null ad_id.
AD_TREND_PANE = Table(
    "ad_trend_pane",
    {**counts("arrival_hour", "pane"), **TREND_FIELDS},
    partition="arrival_hour",
)


def start_click_trend(
    feed: DataFrame, store: Store, schedule: StreamConfig
) -> StreamingQuery:
    """Count clicks by event-time minute, no matter how late they arrive.

    Totals accumulate in the table, so the query has no growing state and never drops late clicks.
    """

    def write_minute_counts(clicks: DataFrame, load: Load) -> None:
        store.write(AD_CLICK_TREND, minute_counts(clicks), load)

    clicks = parse_clicks(feed).select("click_time", "ad_id")
    return for_each_batch(clicks, write_minute_counts, schedule, AD_CLICK_TREND.name)


def start_last_hour_trend(
    feed: DataFrame, store: Store, schedule: StreamConfig
) -> StreamingQuery:
    """Publish click counts for a one-hour arrival-time window that slides every 10 seconds.

    A sliding ``window()`` would replicate each click 360 times. Instead clicks are pre-aggregated
    per pane, and the current window is the sum of its panes. Expired panes are dropped.
    """
    messages = feed.withColumn(
        "pane", window_index("arrival_time", SLIDE_SECONDS)
    ).drop("message_key")
    return for_each_batch(
        messages,
        partial(_update_sliding_window, store=store),
        schedule,
        AD_LAST_HOUR_TREND.name,
    )


def _update_sliding_window(messages: DataFrame, load: Load, store: Store) -> None:
    pane_ids_df = messages.select("pane").union(
        store.read(AD_TREND_PANE).select("pane")
    )
    (max_pane,) = pane_ids_df.agg(F.max("pane")).first()
    if max_pane is None:
        return
    min_pane = max_pane - _PANES_PER_WINDOW + 1
    recent_df = parse_messages(messages.filter(f"pane >= {min_pane}")).withColumns(
        {
            "arrival_hour": window_index("arrival_time", HOUR),
            "pane": window_index("arrival_time", SLIDE_SECONDS),
        }
    )
    store.write(AD_TREND_PANE, minute_counts(recent_df, "arrival_hour", "pane"), load)

    panes_df = store.read(AD_TREND_PANE)
    window_df = panes_df.filter(f"pane >= {min_pane} AND ad_id IS NOT NULL")
    store.overwrite(
        AD_LAST_HOUR_TREND, window_df.groupBy(*MINUTE_KEY).agg(sum_clicks())
    )

    hours = store.partitions(AD_TREND_PANE)
    expired_partitions = [
        int(hour) for hour in hours if int(hour) < min_pane // _PANES_PER_WINDOW
    ]
    if expired_partitions:
        store.overwrite(AD_TREND_PANE, panes_df.limit(0), expired_partitions)
