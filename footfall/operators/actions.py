"""Validation and parsing of the raw action log.

Throughout the library, ``log`` refers to raw rows as stored and ``actions`` refers to valid rows
with typed dates, timestamps and id arrays.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    nvl2,
    row_number,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions.parsing import (
    join_with_commas,
    parse_strict_date,
    parse_strict_timestamp,
    has_bad_entry,
    parse_id_list,
)
from footfall.operators.joins import find_hot_keys
from footfall.sources.schemas import ACTION_FIELDS

ID_LISTS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

# Action type predicates for parsed rows. A row may match more than one.
IS_SEARCH = "search_keyword <> ''"
IS_CATEGORY_CLICK = "click_category_id IS NOT NULL"
IS_ORDER = "size(order_category_ids) > 0"
IS_PAYMENT = "size(pay_category_ids) > 0"

_MAX_IN_LIST_VALUES = 100


def _build_validation_checks() -> dict[str, Column]:
    """Map each rejection reason to its failure condition, in reporting order."""
    return {
        "bad_date": isnull(parse_strict_date("date")),
        "no_session": expr("session_id IS NULL OR session_id = ''"),
        "bad_time": isnull(parse_strict_timestamp("action_time")),
        "bad_list": reduce(or_, map(has_bad_entry, ID_LISTS)),
    }


def first_validation_error() -> Column:
    """Return the name of the first check that a log row fails, or null if the row is valid."""
    return coalesce(
        *[
            when(condition, reason)
            for reason, condition in _build_validation_checks().items()
        ]
    )


def _is_invalid() -> Column:
    # The date nearly always matches action_time, in which case the timestamp check covers both.
    checks = _build_validation_checks()
    same_day = expr(
        "coalesce(octet_length(date) = 10 AND startswith(action_time, date), false)"
    )
    checks["bad_date"] = ~same_day & checks["bad_date"]
    return reduce(or_, checks.values())


def is_log_date_between(start_date: date, end_date: date) -> Column:
    """Return whether a log row's date is between ``start_date`` and ``end_date``, inclusive.

    Compares the raw strings so that the filter can prune partitions and row groups.
    """
    return col("date").between(start_date.isoformat(), end_date.isoformat())


def filter_valid_rows(log: DataFrame) -> DataFrame:
    """Return the valid rows with their raw values."""
    return log.filter(~_is_invalid())


def filter_rejected_rows(log: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and a rejection ``reason``."""
    return log.filter(_is_invalid()).withColumn("reason", first_validation_error())


def with_rejection_reason(log: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid rows."""
    return log.withColumn("reason", when(_is_invalid(), first_validation_error()))


def filter_invalid_date_rows(log: DataFrame) -> DataFrame:
    """Return all log rows with an invalid date, along with their rejection ``reason``.

    A format check cannot be pushed down to the scan, so the date column is read on its own first.
    If it has few invalid values, they are added to the filter to skip files and pages without them.
    """
    invalid_rows = log.filter(_build_validation_checks()["bad_date"])
    distinct_dates = (
        log.select("date")
        .distinct()
        .select("date", _build_validation_checks()["bad_date"].alias("is_bad"))
    )
    collected_dates = distinct_dates.orderBy(desc("is_bad")).take(
        _MAX_IN_LIST_VALUES + 1
    )
    invalid_dates = [value for value, is_bad in collected_dates if is_bad]
    if len(invalid_dates) <= _MAX_IN_LIST_VALUES:
        invalid_rows = invalid_rows.filter(
            reduce(or_, map(col("date").eqNullSafe, invalid_dates), lit(False))
        )
    return invalid_rows.withColumn("reason", lit("bad_date"))


def parse_actions(log: DataFrame) -> DataFrame:
    """Drop invalid rows and parse the rest into typed actions."""
    return cast_action_columns(filter_valid_rows(log))


def cast_action_columns(valid_rows: DataFrame) -> DataFrame:
    """Cast the date, timestamp and four id list columns in the output of ``filter_valid_rows``."""
    return valid_rows.withColumns(
        {
            "date": expr("try_cast(date AS date)"),
            "action_time": expr("try_cast(action_time AS timestamp)"),
            **{name: parse_id_list(name) for name in ID_LISTS},
        }
    )


def serialize_id_lists(actions: DataFrame) -> DataFrame:
    """Convert the four id arrays back to comma-separated strings."""
    return actions.withColumns({name: join_with_commas(name) for name in ID_LISTS})


def compact_actions(log: DataFrame) -> DataFrame:
    """Set each valid row's ``date`` to its event date and deduplicate, counting ``copies``.

    A single range shuffle co-locates duplicates and leaves each day sorted in as few partitions as
    its size allows. Duplicates are rare, so only hot keys are pre-aggregated before that shuffle.
    """
    with_event_date = filter_valid_rows(log).withColumn(
        "date", substring("action_time", 1, 10)
    )
    rows = with_event_date.selectExpr(*ACTION_FIELDS, "1L AS copies")
    keys = ["session_id", "action_time"]
    if hot_key_hashes := find_hot_keys(log, keys):
        is_hot_key = xxhash64(*keys).isin(hot_key_hashes)
        rows = rows.filter(~is_hot_key).union(
            rows.filter(is_hot_key).groupBy(*ACTION_FIELDS).count()
        )
    dedup_window = Window.partitionBy(*ACTION_FIELDS).orderBy("date")
    unbounded_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    copies = zeroifnull(F.sum("copies").over(unbounded_window))
    return (
        rows.repartitionByRange(*ACTION_FIELDS)
        .withColumns({"copies": copies, "_copy": row_number().over(dedup_window)})
        .filter("_copy = 1")
        .drop("_copy")
    )


def build_quality_report(
    log: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each day's invalid, duplicate, late and anonymous rows, and rows with unknown ids.

    Rows are pre-aggregated by day and user, and by day and product, before the id lookup, so a
    high-volume user or product contributes only one row per day to the join.
    """
    distinct_rows = (
        log.groupBy(*ACTION_FIELDS)
        .agg(expr("count(*) AS copies"))
        .withColumns(
            {
                "log_date": nvl2(parse_strict_date("date"), "date", lit("invalid")),
                "valid": when(_is_invalid(), 0).otherwise(col("copies")),
            }
        )
    )
    counts_by_id = (
        distinct_rows.selectExpr(
            "*", "stack(2, 'user', user_id, 'product', click_product_id) AS (kind, id)"
        )
        .filter("kind = 'user' OR id IS NOT NULL")
        .groupBy("log_date", "kind", "id")
        .agg(
            expr("sum(copies) AS copies"),
            expr("sum(copies - 1) AS repeated"),
            expr("sum(valid) AS valid"),
            expr("sum(IF(left(action_time, 10) < date, valid, 0)) AS late"),
        )
    )
    known_ids = users.selectExpr(
        "'user' AS kind", "user_id AS id", "true AS known"
    ).union(products.selectExpr("'product'", "product_id", "true"))
    metrics = {
        "row_count": ("copies", "kind = 'user'"),
        "invalid_rows": ("copies - valid", "kind = 'user'"),
        "repeated_rows": ("repeated", "kind = 'user'"),
        "late_rows": ("late", "kind = 'user'"),
        "anonymous_rows": ("valid", "kind = 'user' AND id IS NULL"),
        "unknown_user_rows": (
            "valid",
            "kind = 'user' AND id IS NOT NULL AND known IS NULL",
        ),
        "unknown_product_rows": ("valid", "kind = 'product' AND known IS NULL"),
    }
    aggregations = [
        expr(f"sum(IF({condition}, {count_expr}, 0)) AS {name}")
        for name, (count_expr, condition) in metrics.items()
    ]
    return (
        counts_by_id.join(known_ids, ["kind", "id"], "left")
        .groupBy("log_date")
        .agg(*aggregations)
    )
