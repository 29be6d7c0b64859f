"""Tests for physical plan properties that matter at scale but are not visible in small results."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from footfall.operators.audience import Audience
from footfall.operators.joins import join_lookup
from footfall.operators.sequences import with_previous
from footfall.plans.catalog import discover_queries
from footfall.runtime import configure_session
from footfall.sources.tasks import Task
from footfall.sources.warehouse import FolderWarehouse
from tests.rows import collect_sorted_rows

QUERIES = discover_queries()
SINGLE_PASS_QUERIES = [
    "action_quality_report",
    "ad_audience_profile",
    "ad_click_spikes",
    "ad_region_subtotals",
    "approx_audience_overlap",
    "approx_heavy_keywords",
    "blacklist_threshold_sweep",
    "category_ranking",
    "daily_top_keywords",
    "inactivity_visits",
    "page_transitions",
    "peak_open_sessions",
    "purchase_funnel",
    "retract_barred_user_clicks",
    "task_filter_attrition",
    "unpaid_orders",
    "user_retention",
]
ROWS = 120_000


def get_executed_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_partition_rows(df: DataFrame) -> int:
    partition_ids_df = df.select(spark_partition_id().alias("partition"))
    return max(
        count
        for _, count in collect_sorted_rows(
            partition_ids_df.groupBy("partition").count()
        )
    )


@pytest.fixture
def cluster_like(spark) -> SparkSession:
    """Return a SparkSession with automatic broadcast joins and partition coalescing disabled."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def crawled(cluster_like) -> DataFrame:
    """Return two weeks of skewed actions, half of which belong to one session of one user."""
    return cluster_like.range(0, ROWS, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 0, id) AS user_id",
        "string(user_id) AS session_id",
        "timestamp_seconds(id * 10) AS action_time",
        "id % 7 AS page_id",
    )


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_report_scans_log_once_without_cross_joins_or_python_udfs(
    spark, awkward_tables, name
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_tables))
    assert len(re.findall(r"FileScan parquet \[[^]]*(?:session_id|value)#", plan)) == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_task_scan_pushes_down_dates_and_prunes_columns(cluster_like, awkward_tables):
    warehouse = FolderWarehouse(cluster_like, awkward_tables)
    task = Task(1, date(2024, 3, 7), date(2024, 3, 8))
    plan = get_executed_plan(
        Audience(warehouse.action_log(), warehouse.users(), [task]).sessions
    )
    assert (
        "GreaterThanOrEqual(date,2024-03-07), LessThanOrEqual(date,2024-03-08)" in plan
    )
    assert "city_id" not in plan and "username" not in plan


def test_tasks_are_applied_after_daily_aggregation(spark, awkward_tables):
    plan = get_executed_plan(QUERIES["task_eligible_sessions"](spark, awkward_tables))
    plan_above_scan = re.split(r"FileScan parquet \[[^]]*session_id#", plan)[0]
    pre_shuffle_plan = plan_above_scan.rpartition("Exchange hashpartitioning(date#")[2]
    assert "HashAggregate" in pre_shuffle_plan
    assert "Generate" not in pre_shuffle_plan


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_tables):
    plan = get_executed_plan(QUERIES["click_abuse_report"](spark, awkward_tables))
    assert re.search(r"WindowGroupLimit .*, 101, Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_uses_salted_join_instead_of_broadcast(cluster_like, crawled, how):
    lookup_df = cluster_like.range(0, ROWS, 3).selectExpr(
        "id AS user_id", "-id AS extra"
    )
    joined_df = join_lookup(
        crawled, lookup_df, ["user_id"], how, broadcast_bytes=100_000
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert get_max_partition_rows(joined_df) < ROWS / 5
    salted = joined_df.toArrow()
    plain = crawled.join(lookup_df, "user_id", how).toArrow()
    assert salted.sort_by("action_time").equals(plain.sort_by("action_time"))


def test_skewed_session_is_sorted_across_partitions(crawled):
    lagged_df = with_previous(crawled, ["session_id"], "action_time", "page_id")
    assert get_max_partition_rows(lagged_df) < ROWS / 5
    gaps = lagged_df.filter("session_id = '0'").groupBy(
        expr("int(action_time) - int(previous_time)")
    )
    assert collect_sorted_rows(gaps.count()) == [(None, 1), (20, ROWS // 2 - 1)]


def test_lookup_size_estimate_includes_string_lengths(cluster_like, crawled):
    def is_broadcast(name_length: int) -> bool:
        name_expr = f"repeat('x', {name_length}) AS name"
        lookup_df = cluster_like.range(10).selectExpr("id AS user_id", name_expr)
        joined_df = join_lookup(crawled, lookup_df, ["user_id"], broadcast_bytes=1000)
        return "Broadcast" in get_executed_plan(joined_df.filter("user_id > 0"))

    assert is_broadcast(10) and not is_broadcast(100)


def test_join_distributes_duplicate_rows_across_partitions(cluster_like):
    duplicates_df = cluster_like.range(0, ROWS, numPartitions=64).selectExpr("7L AS id")
    joined_df = join_lookup(
        duplicates_df, cluster_like.range(10), ["id"], broadcast_bytes=0
    )
    assert joined_df.count() == ROWS
    assert get_max_partition_rows(joined_df) < ROWS / 3
