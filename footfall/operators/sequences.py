"""Order-dependent operators that avoid sorting all rows of a session or user in a single task.

Keys can be heavily skewed: one crawler session may account for much of the log. Each operator
therefore works on short time bins and passes only one or two rows per bin to the per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lag,
    lead,
    unix_micros,
    when,
    zeroifnull,
)

from footfall.functions.clock import HOUR, MINUTE, window_index, window_start

TIME_BIN_SECONDS = 10 * MINUTE

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, item_col: str
) -> DataFrame:
    """Deduplicate on key, time and item, and add the lagged time and item within each key.

    Orders by time, then item. ``previous_time`` and ``previous_item`` are null in the first row.
    """
    bin_window = Window.partitionBy(*keys, "_slice").orderBy(time_col, item_col)
    key_window = Window.partitionBy(*keys).orderBy(time_col, item_col)
    lagged = (
        df.select(*keys, time_col, item_col)
        .distinct()
        .withColumn("_slice", window_index(time_col, TIME_BIN_SECONDS))
        .withColumns(
            {
                "previous_time": lag(time_col).over(bin_window),
                "previous_item": lag(item_col).over(bin_window),
                "_next_time": lead(time_col).over(bin_window),
            }
        )
        .withColumn("_opens_slice", isnull("previous_time"))
    )
    first_in_bin = (
        lagged.filter("_opens_slice OR _next_time IS NULL")
        .withColumns(
            {
                "previous_time": lag(time_col).over(key_window),
                "previous_item": lag(item_col).over(key_window),
            }
        )
        .filter("_opens_slice")
    )
    combined = lagged.filter("NOT _opens_slice").unionByName(first_in_bin)
    return combined.select(*keys, time_col, item_col, "previous_time", "previous_item")


def forward_fill(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add ``latest``: the key's last non-null value at or before each row, with unbounded lookback.

    Timestamp ties are broken by the smallest value. Scans ``df`` twice.
    """
    binned = df.withColumn("_slice", window_index(time_col, TIME_BIN_SECONDS))
    recency_key = expr(
        f"IF({value_col} IS NULL, NULL, struct(-unix_micros({time_col}) AS age, {value_col} AS value))"
    )
    prior_bins_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*_PRECEDING_FRAME)
    )
    carryover = (
        binned.groupBy(*keys, "_slice")
        .agg(F.min(recency_key).alias("_closing"))
        .select(
            *keys, "_slice", F.min("_closing").over(prior_bins_window).alias("_carried")
        )
    )
    latest_in_bin = F.min(recency_key).over(
        Window.partitionBy(*keys, "_slice").orderBy(time_col)
    )
    latest = coalesce(latest_in_bin, col("_carried"))["value"]
    return binned.join(carryover, [*keys, "_slice"]).select(
        *df.columns, latest.alias("latest")
    )


def assign_run_ids(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add a 1-based ``run`` ID that increments after each gap longer than ``gap_seconds``.

    ``intervals`` are aggregates, such as a session's time bins, whose ``start_time`` to ``end_time``
    ranges do not overlap within a key. Their count scales with elapsed time, not event volume.
    """
    key_window = Window.partitionBy(*keys).orderBy("start_time")
    gap_micros = unix_micros("start_time") - unix_micros(
        lag("end_time").over(key_window)
    )
    is_new_run = when(gap_micros <= gap_seconds * 1_000_000, 0).otherwise(1)
    return (
        intervals.withColumn("_opens_run", is_new_run)
        .withColumn(
            "run", F.sum("_opens_run").over(key_window.rowsBetween(*_CUMULATIVE_FRAME))
        )
        .drop("_opens_run")
    )


def compute_hourly_peak_concurrency(
    intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute peak concurrency per key for each hour in which one of its intervals starts.

    Intervals are half-open: ``[opens, closes)``. Returns ``hour_start``, the number of intervals
    ``opened`` in the hour, the ``peak`` concurrency and ``peak_time``, when it was first reached.
    """
    deltas = (
        intervals.withColumn("_hour", window_start("opens", HOUR))
        .selectExpr(*keys, "stack(3, opens, 1, closes, -1, _hour, 0) AS (time, change)")
        .groupBy(*keys, "time")
        .agg(expr("sum(change) AS change"), expr("count_if(change > 0) AS opened"))
        .withColumn("hour_start", window_start("time", HOUR))
    )
    running_window = (
        Window.partitionBy(*keys, "hour_start")
        .orderBy("time")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    hourly_stats = (
        deltas.withColumn("rise", F.sum("change").over(running_window))
        .groupBy(*keys, "hour_start")
        .agg(
            expr("sum(change) AS change"),
            expr("sum(opened) AS opened"),
            expr("max(rise) AS rise"),
            expr("min_by(time, (-rise, time)) AS peak_time"),
        )
    )
    prior_hours_window = (
        Window.partitionBy(*keys).orderBy("hour_start").rowsBetween(*_PRECEDING_FRAME)
    )
    return (
        hourly_stats.withColumn(
            "peak", zeroifnull(F.sum("change").over(prior_hours_window)) + col("rise")
        )
        .filter("opened > 0")
        .select(*keys, "hour_start", "opened", "peak", "peak_time")
    )
