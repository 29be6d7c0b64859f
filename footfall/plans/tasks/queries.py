"""Reports on the audiences of the stored analysis tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.parsing import join_with_commas
from footfall.operators import categories, navigation, sessions
from footfall.operators.actions import cast_action_columns
from footfall.operators.audience import PROFILE_COLUMNS, Audience
from footfall.sinks import tables
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.store import Store
from footfall.sources.tasks import (
    LIST_PARAMETERS,
    parse_tasks,
    get_task,
    get_runnable_tasks,
)
from footfall.sources.warehouse import FolderWarehouse


def _load_audience(spark: SparkSession, folder: str) -> Audience:
    warehouse = FolderWarehouse(spark, folder)
    return Audience(
        warehouse.action_log(), warehouse.users(), get_runnable_tasks(warehouse.tasks())
    )


def decode_task_params(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each task's parameters into typed columns and report whether the task is runnable."""
    parsed_tasks = parse_tasks(FolderWarehouse(spark, folder).tasks())
    return parsed_tasks.withColumns(
        {name: join_with_commas(name) for name in LIST_PARAMETERS}
    )


def task_eligible_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions in each task's audience with their user profile columns."""
    return _load_audience(spark, folder).sessions.select(
        "task_id",
        "session_id",
        "user_id",
        "start_time",
        "visit_length",
        "step_length",
        *PROFILE_COLUMNS,
    )


def task_filter_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions that pass each of a task's filters, to help diagnose a small audience."""
    return _load_audience(spark, folder).attrition()


def task_session_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count each task's sessions per duration and depth bucket, as used for the session ratios."""
    audience = _load_audience(spark, folder)
    return sessions.compute_histogram(audience.sessions, audience.task_ids())


def task_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks, orders and payments per category for each task's audience."""
    audience = _load_audience(spark, folder)
    activity = categories.aggregate_audience_activity(
        audience.actions, audience.sessions
    )
    return categories.sum_counts(activity, ["task_id"])


def page_flow_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each audience's step-to-step conversion along its task's page flow."""
    warehouse = FolderWarehouse(spark, folder)
    tasks = [task for task in get_runnable_tasks(warehouse.tasks()) if task.page_flow]
    audience = Audience(warehouse.action_log(), warehouse.users(), tasks)
    return navigation.compute_flow_conversion(
        cast_action_columns(audience.all_actions()), tasks
    )
