"""Test that action log compaction shuffles each row at most once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.action_log import write_compacted
from footfall.operators.actions import compact_actions
from tests.measures import measured
from tests.rows import make_input_df, collect_sorted_rows


def make_single_session_df(
    spark: SparkSession, num_rows: int, seconds_expr: str
) -> DataFrame:
    actions_df = spark.range(num_rows, numPartitions=4).selectExpr(
        "'1970-01-09' AS date",
        "'s' AS session_id",
        f"string(timestamp_seconds({seconds_expr})) AS action_time",
    )
    return make_input_df(spark, "user_visit_action", []).unionByName(
        actions_df, allowMissingColumns=True
    )


def test_compaction_shuffles_once_and_writes_few_files(spark, tmp_path):
    make_single_session_df(spark, 10_000, "id % 9000 * 30").write.parquet(
        str(tmp_path / "log")
    )
    with measured(spark) as metrics:
        compacted_df = write_compacted(
            spark.read.parquet(str(tmp_path / "log")), str(tmp_path)
        )
    assert collect_sorted_rows(compacted_df.groupBy("copies").count()) == [
        (1, 8000),
        (2, 1000),
    ]
    assert metrics["shuffled_rows"] < 11_000
    num_days = 4
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert num_days <= len(compacted_df.inputFiles()) < num_days + num_tasks


def test_duplicates_are_aggregated_before_shuffle(spark):
    with measured(spark) as metrics:
        copies = collect_sorted_rows(
            compact_actions(make_single_session_df(spark, 100_000, "least(id, 2)")),
            "copies",
        )
    assert copies == [(1,), (1,), (99_998,)]
    assert metrics["shuffled_rows"] < 100
