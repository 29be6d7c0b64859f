"""Burst detection: long runs of a user's ad clicks with only short gaps between consecutive clicks.

Runs are merged from partial runs. A partial run is a sequence of a user's clicks with no gap above
``GAP_SECONDS``, and has one row per ad with the ``start_time``, ``end_time`` and ``click_count``.
Short time buckets are merged into hourly runs, then daily runs, then runs across midnight. Each
step keeps only the runs that are long enough or may continue, so no step sorts individual clicks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_micros

from footfall.functions.clock import HOUR, window_index
from footfall.operators.ad_counts import count_clicks, sum_clicks

GAP_SECONDS = 30
MIN_CLICKS = 20


def build_partial_runs(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks into time buckets too short to contain a gap that would end a run."""
    bucket = window_index("click_time", GAP_SECONDS).alias("piece")
    hour = window_index("click_time", HOUR).alias("hour")
    return clicks.groupBy("click_date", hour, "user_id", bucket, "ad_id").agg(
        expr("min(click_time) AS start_time"),
        expr("max(click_time) AS end_time"),
        count_clicks(),
    )


def hour_pieces(partial_runs: DataFrame) -> DataFrame:
    """Merge the output of ``build_partial_runs`` into hourly runs."""
    return _merge_adjacent_runs(
        partial_runs,
        ["click_date", "hour", "user_id"],
        _is_burst_or_near_boundary("hour"),
    )


def merge_daily_runs(hourly_runs: DataFrame) -> DataFrame:
    """Merge the output of ``hour_pieces`` into daily runs."""
    return _merge_adjacent_runs(
        hourly_runs, ["click_date", "user_id"], _is_burst_or_near_boundary("day")
    )


def _is_burst_or_near_boundary(unit: str) -> str:
    gap = f"INTERVAL {GAP_SECONDS} SECONDS"
    return (
        f"run_clicks >= {MIN_CLICKS}"
        f" OR date_trunc('{unit}', run_start - {gap}) < date_trunc('{unit}', run_end + {gap})"
    )


def bursts(daily_runs: DataFrame) -> DataFrame:
    """Merge daily runs across midnight and summarize those with at least ``MIN_CLICKS`` clicks."""
    return (
        _merge_adjacent_runs(daily_runs, ["user_id"], f"run_clicks >= {MIN_CLICKS}")
        .groupBy(
            "user_id", expr("start_time AS first_click"), expr("end_time AS last_click")
        )
        .agg(sum_clicks(), expr("count(*) AS ad_count"))
    )


def _merge_adjacent_runs(
    partial_runs: DataFrame, keys: Sequence[str], predicate: str
) -> DataFrame:
    """Merge each key's adjacent partial runs, and keep the runs that satisfy ``predicate``.

    A new run begins at a row that starts more than ``GAP_SECONDS`` after all earlier rows have
    ended. Most runs fail the predicate, so the filter is applied before the aggregation.
    """
    time_window = Window.partitionBy(*keys).orderBy("start_time")
    previous_end = F.max("end_time").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = (
        unix_micros("start_time") - unix_micros(previous_end) <= GAP_SECONDS * 1_000_000
    )
    run_window = Window.partitionBy(*keys, "run_start")
    return (
        partial_runs.withColumn("goes_on", continues_run)
        .withColumn(
            "run_start", F.max(expr("IF(goes_on, NULL, start_time)")).over(time_window)
        )
        .withColumns(
            {
                "run_end": F.max("end_time").over(run_window),
                "run_clicks": F.sum("click_count").over(run_window),
            }
        )
        .filter(predicate)
        .groupBy(
            *keys, expr("run_start AS start_time"), expr("run_end AS end_time"), "ad_id"
        )
        .agg(sum_clicks())
        .withColumn("piece", unix_micros("start_time"))
    )
