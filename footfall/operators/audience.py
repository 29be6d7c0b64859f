"""Audience selection: the sessions in each task's date range that pass its six filters.

All tasks share a single scan of the log and a single aggregation of its actions. An unset filter
matches every session; a set filter rejects missing values. Matching is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, explode, expr

from footfall.functions.clock import seconds_between
from footfall.functions.literals import literal_structs
from footfall.operators.actions import (
    is_log_date_between,
    filter_valid_rows,
    cast_action_columns,
)
from footfall.operators.joins import fits_broadcast, join_lookup
from footfall.operators.sessions import aggregate_sessions
from footfall.runtime import materialize
from footfall.sources.schemas import SUB_BUCKET_COLUMN
from footfall.sources.tasks import TASK_TYPES, Task

PROFILE_COLUMNS = ("age", "professional", "city", "sex")
# Columns that identify which actions belong to a task's session.
SESSION_SPAN_COLUMNS = ("task_id", "session_id", "first_date", "last_date")

# Filters on the profile of a session's user. An age range with only one bound is unset, and the
# city is where the user lives, not where the request came from.
USER_FILTERS = {
    "pass_age": (
        "task.start_age IS NULL OR task.end_age IS NULL"
        " OR age BETWEEN task.start_age AND task.end_age"
    ),
    "pass_professional": (
        "task.professionals IS NULL OR array_contains(task.professionals, professional)"
    ),
    "pass_city": "task.cities IS NULL OR array_contains(task.cities, city)",
    "pass_sex": "task.sex IS NULL OR task.sex = sex",
}
# Filters that a session passes if any of its actions has one of the task's values in a column.
ACTION_FILTERS = {
    "pass_keyword": ("search_keyword", "keywords"),
    "pass_category": ("click_category_id", "category_ids"),
}
_FILTER_FLAG_COLUMNS = [*USER_FILTERS, *ACTION_FILTERS]
_IS_ELIGIBLE = " AND ".join(["known", *_FILTER_FLAG_COLUMNS])


def get_sub_bucket_columns(df: DataFrame) -> list[str]:
    """Return the sub-bucket column if ``df`` is from a session-bucketed log, else an empty list."""
    return [SUB_BUCKET_COLUMN] if SUB_BUCKET_COLUMN in df.columns else []


def spans(sessions: DataFrame) -> DataFrame:
    """Return each task session's keys and date range, with one row per sub-bucket if bucketed."""
    sub_bucket_exprs = [
        f"explode(sequence(0, {column})) AS {column}"
        for column in get_sub_bucket_columns(sessions)
    ]
    return sessions.selectExpr(*SESSION_SPAN_COLUMNS, *sub_bucket_exprs)


class Audience:
    """The sessions selected from the log by a set of tasks.

    ``raw_actions`` and ``actions`` hold the valid rows, raw and parsed respectively, in the tasks'
    overall date range. ``sessions`` has one row per task and session that has a known user and
    passes all six filters. Set ``is_valid`` if the log is known to contain only valid rows.

    If the log is bucketed by session and sub-bucket (``lane``), actions are never shuffled.
    Sessions are aggregated within each bucket and record their highest sub-bucket, and only the
    session side is broadcast or shuffled when joining back to the actions.
    """

    def __init__(
        self,
        log: DataFrame,
        users: DataFrame,
        tasks: Sequence[Task],
        is_valid: bool = False,
    ) -> None:
        self.tasks = list(tasks)
        self._parameters = literal_structs(TASK_TYPES, map(astuple, tasks))
        start_date = min((task.start_date for task in tasks), default=date.max)
        end_date = max((task.end_date for task in tasks), default=date.min)
        self._log = log.filter(is_log_date_between(start_date, end_date))

        self.raw_actions = self._log if is_valid else filter_valid_rows(self._log)
        self.actions = cast_action_columns(self.raw_actions)
        self._screened = self._screen(self._task_sessions(), users)
        self.sessions = self._screened.filter(_IS_ELIGIBLE).drop(
            "known", *_FILTER_FLAG_COLUMNS
        )

    def actions_of(self, sessions: DataFrame) -> DataFrame:
        """Return the raw actions of materialized or cached ``sessions``, with their ``task_id``."""
        session_spans = spans(sessions)
        if get_sub_bucket_columns(sessions):
            # A sort-merge join would sort all actions, even to look up only a few sessions.
            session_spans = materialize(session_spans)
            session_spans = (
                broadcast(session_spans)
                if fits_broadcast(session_spans)
                else session_spans
            )
            matched_actions = self.raw_actions.join(
                session_spans, ["session_id", SUB_BUCKET_COLUMN]
            )
        else:
            matched_actions = join_lookup(
                self.raw_actions, session_spans, ["session_id"], keys_like=self._log
            )
        in_range = matched_actions.filter(
            "try_cast(date AS date) BETWEEN first_date AND last_date"
        )
        return in_range.select(
            "task_id", *self.raw_actions.drop(SUB_BUCKET_COLUMN).columns
        )

    def all_actions(self) -> DataFrame:
        """Return the raw actions of all ``sessions``, with their ``task_id``."""
        return self.actions_of(
            materialize(
                self.sessions.select(
                    *SESSION_SPAN_COLUMNS, *get_sub_bucket_columns(self.sessions)
                )
            )
        )

    def task_ids(self) -> DataFrame:
        """Return one row per task, so that reports can include tasks with no matching sessions."""
        return self._task_rows().select("task_id")

    def attrition(self) -> DataFrame:
        """Count the sessions per task that pass each filter when it is applied independently."""
        return (
            self._screened.unionByName(self.task_ids(), allowMissingColumns=True)
            .groupBy("task_id")
            .agg(
                expr("count(session_id) AS sessions"),
                expr("count_if(known) AS known_sessions"),
                *[
                    expr(f"count_if(known AND {name}) AS {name}")
                    for name in _FILTER_FLAG_COLUMNS
                ],
                expr(f"count_if({_IS_ELIGIBLE}) AS eligible_sessions"),
            )
        )

    def _task_rows(self) -> DataFrame:
        one_row = self.actions.sparkSession.range(1, numPartitions=1)
        return self._for_each_task(one_row).drop("id")

    def _for_each_task(self, df: DataFrame) -> DataFrame:
        return df.withColumn("task", explode(self._parameters)).select(
            "*", "task.task_id"
        )

    def _task_sessions(self) -> DataFrame:
        """Aggregate each task's sessions from the actions whose log date is in its date range.

        Actions are pre-aggregated by session and date, with a flag for each filter a task sets, so
        only the aggregates are replicated per task. The range can truncate a session, so
        ``first_date`` and ``last_date`` record which of its actions belong to the task.
        """
        flags, filter_aggregations = [], []
        for name, (column, parameter) in ACTION_FILTERS.items():
            conditions = [f"task.{parameter} IS NULL"]
            for task in self.tasks:
                if (values := getattr(task, parameter)) is not None:
                    conditions.append(
                        f"task_id = {task.task_id:d}L AND flag_{len(flags)}"
                    )
                    flags.append(
                        bool_or(col(column).isin(values)).alias(f"flag_{len(flags)}")
                    )
            filter_aggregations.append(
                expr(f"bool_or({' OR '.join(conditions)}) AS {name}")
            )
        sub_bucket_columns = get_sub_bucket_columns(self.actions)
        daily_sessions = aggregate_sessions(
            self.actions, *flags, within=["date", *sub_bucket_columns]
        ).repartition("session_id")
        return (
            self._for_each_task(daily_sessions)
            .filter("date BETWEEN task.start_date AND task.end_date")
            .groupBy("task_id", "session_id")
            .agg(
                expr("min(user_id) AS user_id"),
                expr("min(start_time) AS start_time"),
                expr("max(end_time) AS end_time"),
                seconds_between("min(start_time)", "max(end_time)").alias(
                    "visit_length"
                ),
                expr("sum(step_length) AS step_length"),
                expr("min(date) AS first_date"),
                expr("max(date) AS last_date"),
                *(F.max(name).alias(name) for name in sub_bucket_columns),
                *filter_aggregations,
            )
        )

    def _screen(self, sessions: DataFrame, users: DataFrame) -> DataFrame:
        """Join user profiles to sessions, adding ``known`` and a flag for each user filter."""
        profiles = users.selectExpr("user_id", *PROFILE_COLUMNS, "true AS known")
        return (
            join_lookup(sessions, profiles, ["user_id"], "left", keys_like=self._log)
            .join(broadcast(self._task_rows()), "task_id")
            .withColumns(
                {name: expr(condition) for name, condition in USER_FILTERS.items()}
            )
            .drop("task")
        )
