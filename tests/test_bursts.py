"""Test that click burst detection keeps task size bounded as the batch grows."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from footfall.operators.bursts import hour_pieces
from footfall.plans.streams.queries import stream_click_bursts
from footfall.streaming import bursts
from tests.rows import at, click, collect_sorted_rows, write_tables


def test_task_count_scales_with_slice_count(spark, tmp_path, monkeypatch):
    rows_per_task = []

    def hour_pieces_spy(slices_df):
        counts_df = (
            slices_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        rows_per_task.extend(count for _, count in collect_sorted_rows(counts_df))
        return hour_pieces(slices_df)

    monkeypatch.setattr(bursts, "SLICES_PER_TASK", 100, raising=False)
    monkeypatch.setattr(bursts, "hour_pieces", hour_pieces_spy)
    midnight_burst = [click(at(30 * i), 0, i % 3) for i in range(-10, 10)]
    click_after_gap = click(at(300.001), 0, 5)
    isolated_clicks = [click(at(100), user, 1) for user in range(1, 1500)]
    folder = write_tables(
        tmp_path, ad_click_log=[*midnight_burst, click_after_gap, *isolated_clicks]
    )

    assert collect_sorted_rows(stream_click_bursts(spark, folder)) == [
        (0, at(-300), at(270), 20, 3)
    ]
    assert sum(rows_per_task) == 1520 and max(rows_per_task) < 150
