"""Streaming jobs that write the click feed to a typed archive and a deduplicated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.clicks import CLICK_FIELDS, malformed_messages, parse_clicks
from footfall.sinks.store import Load, Store, Table
from footfall.sources.warehouse import read_parquet
from footfall.streaming.runner import StreamConfig, start_parquet_sink, for_each_update

_DEDUP_KEYS = ("click_time", "province", "city", "user_id", "ad_id")

AD_DISTINCT_CLICK = Table(
    "ad_distinct_click",
    {name: CLICK_FIELDS[name] for name in (*_DEDUP_KEYS, "click_date")},
    partition="click_date",
)


def start_archive(
    feed: DataFrame, output_path: str, schedule: StreamConfig
) -> list[StreamingQuery]:
    """Start queries that append each message exactly once to one of two Parquet tables.

    Clicks go to ``<output_path>/ad_click``, partitioned by click date, and malformed messages to
    ``<output_path>/ad_malformed_message``.
    """
    return [
        start_parquet_sink(
            parse_clicks(feed), f"{output_path}/ad_click", schedule, "click_date"
        ),
        start_parquet_sink(
            malformed_messages(feed), f"{output_path}/ad_malformed_message", schedule
        ),
    ]


def read_archive(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the clicks that ``start_archive`` has committed."""
    return read_parquet(spark, f"{output_path}/ad_click", CLICK_FIELDS)


def start_deduplication(
    feed: DataFrame, store: Store, schedule: StreamConfig
) -> StreamingQuery:
    """Start a query that appends each distinct click once, however late its duplicates arrive.

    Deduplication keys are kept in the on-disk state store without a watermark, so each micro-batch
    only looks up its own keys.
    """

    def process_batch(clicks: DataFrame, load: Load) -> None:
        store.write(AD_DISTINCT_CLICK, clicks, load)

    clicks = (
        parse_clicks(feed)
        .select(*AD_DISTINCT_CLICK.fields)
        .dropDuplicates(list(_DEDUP_KEYS))
    )
    return for_each_update(clicks, process_batch, schedule, AD_DISTINCT_CLICK.name)
