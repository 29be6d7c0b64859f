"""Analysis tasks: stored requests that specify a date range and audience filters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, isnull

from footfall.functions.parsing import (
    ID_PATTERN,
    split_comma_list,
    parse_strict_date,
    has_bad_entry,
    matches_pattern,
    parse_json_object,
)

# Maps keys of the ``task_param`` JSON object to column names.
PARAMETERS = {
    "startDate": "start_date",
    "endDate": "end_date",
    "startAge": "start_age",
    "endAge": "end_age",
    "professionals": "professionals",
    "cities": "cities",
    "sex": "sex",
    "keywords": "keywords",
    "categoryIds": "category_ids",
    "targetPageFlow": "page_flow",
}
LIST_PARAMETERS = ("professionals", "cities", "keywords", "category_ids", "page_flow")
_ID_LIST_PARAMETERS = ("category_ids", "page_flow")
_DATE_PARAMETERS = ("start_date", "end_date")
_AGE_PARAMETERS = ("start_age", "end_age")


class TaskError(ValueError):
    """Raised when a task does not exist or has invalid parameters."""


@dataclass(frozen=True)
class Task:
    """The parameters of one runnable task. ``None`` leaves a filter unset."""

    task_id: int
    start_date: date
    end_date: date
    start_age: int | None = None
    end_age: int | None = None
    professionals: list[str] | None = None
    cities: list[str] | None = None
    sex: str | None = None
    keywords: list[str] | None = None
    category_ids: list[int] | None = None
    page_flow: list[int] | None = None


# Spark SQL types for the fields of ``Task``.
TASK_TYPES = {
    "task_id": "bigint",
    "start_date": "date",
    "end_date": "date",
    "start_age": "bigint",
    "end_age": "bigint",
    "professionals": "array<string>",
    "cities": "array<string>",
    "sex": "string",
    "keywords": "array<string>",
    "category_ids": "array<bigint>",
    "page_flow": "array<bigint>",
}


def parse_tasks(tasks_df: DataFrame) -> DataFrame:
    """Parse ``task_param`` into typed columns alongside ``task_id`` and ``runnable``.

    Each JSON value is an array, and only its first element is used; a missing or empty element
    leaves the parameter unset. A task is runnable if both dates are valid and its ages, categories
    and pages match the id format. All parameters are null for tasks that are not runnable.
    """
    param_map = parse_json_object(
        "task_param", "map<string, array<string>>", numbers_as_text=True
    )
    first_elements = [
        f"nullif(get(json['{key}'], 0), '') AS {name}"
        for key, name in PARAMETERS.items()
    ]
    invalid_conditions = [
        *[isnull(parse_strict_date(name)) for name in _DATE_PARAMETERS],
        *[~matches_pattern(name, ID_PATTERN) for name in _AGE_PARAMETERS],
        *[has_bad_entry(name) for name in _ID_LIST_PARAMETERS],
    ]
    typed_cols = {
        "runnable": ~greatest(*invalid_conditions),
        **{name: parse_strict_date(name) for name in _DATE_PARAMETERS},
        **{name: expr(f"try_cast({name} AS bigint)") for name in _AGE_PARAMETERS},
        **{name: split_comma_list(name) for name in LIST_PARAMETERS},
    }
    param_exprs = [
        f"IF(runnable, {name}, NULL) AS {name}" for name in PARAMETERS.values()
    ]
    return (
        tasks_df.withColumn("json", param_map)
        .selectExpr("task_id", *first_elements)
        .withColumns(typed_cols)
        .selectExpr("task_id", "runnable", *param_exprs)
    )


def get_runnable_tasks(tasks_df: DataFrame) -> list[Task]:
    """Collect all runnable tasks, sorted by id.

    Collecting is safe because tasks are manually created control data and do not grow with the logs.
    """
    cast_exprs = [f"CAST({name} AS {dtype})" for name, dtype in TASK_TYPES.items()]
    rows = parse_tasks(tasks_df).selectExpr("runnable", *cast_exprs).collect()
    tasks = [Task(*parameters) for runnable, *parameters in rows if runnable]
    return sorted(tasks, key=lambda task: task.task_id)


def get_task(tasks_df: DataFrame, task_id: int) -> Task:
    """Fetch a task by id, or raise ``TaskError`` if it does not exist or is not runnable."""
    matching_df = tasks_df.filter(col("task_id") == task_id)
    tasks = get_runnable_tasks(matching_df)
    if not tasks:
        reason = (
            "does not exist"
            if matching_df.isEmpty()
            else "has parameters that cannot be run"
        )
        raise TaskError(f"Task {task_id} {reason}.")
    return tasks[0]
