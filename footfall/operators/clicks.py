"""Parse ad feed lines, ``timestamp,province,city,user_id,ad_id``, into clicks.

The functions work on both batch and streaming DataFrames. Fields are unquoted, and whitespace is
not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnull, split, when

from footfall.functions.parsing import ID_PATTERN, matches_pattern

CLICK_FIELDS = {
    "message_id": "bigint",
    "arrival_time": "timestamp",
    "click_time": "timestamp",
    "click_date": "date",
    "province": "string",
    "city": "string",
    "user_id": "bigint",
    "ad_id": "bigint",
}

_EPOCH_MILLIS_PATTERN = r"[0-9]{1,13}"
_LINE_PATTERN = rf"{_EPOCH_MILLIS_PATTERN},[^,]*,[^,]*,{ID_PATTERN},{ID_PATTERN}"


def _is_click() -> Column:
    return matches_pattern("value", _LINE_PATTERN)


def _parse_lines(messages: DataFrame, line: Column, *extra_exprs: str) -> DataFrame:
    # The one-row explode keeps Catalyst from inlining the split into later filters and join keys.
    return messages.withColumn("field", explode(array(split(line, ",")))).selectExpr(
        "message_id",
        "arrival_time",
        "timestamp_millis(try_cast(get(field, 0) AS bigint)) AS click_time",
        "to_date(click_time) AS click_date",
        "get(field, 1) AS province",
        "get(field, 2) AS city",
        "try_cast(get(field, 3) AS bigint) AS user_id",
        "try_cast(get(field, 4) AS bigint) AS ad_id",
        *extra_exprs,
    )


def parse_clicks(messages: DataFrame) -> DataFrame:
    """Parse well-formed messages into typed clicks, dropping malformed ones."""
    return _parse_lines(messages.filter(_is_click()), col("value"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Like ``parse_clicks``, but keep malformed messages, with nulls in the click columns."""
    return _parse_lines(messages, when(_is_click(), col("value")))


def parse_messages_with_rejects(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Like ``parse_messages``, plus the raw ``value`` of malformed messages and ``extra_columns``."""
    rejected_value = "IF(field IS NULL, value, NULL) AS value"
    return _parse_lines(
        messages, when(_is_click(), col("value")), rejected_value, *extra_columns
    )


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the malformed messages, with their field count and first validation error."""
    fields = "split(value, ',')"
    reason = (
        when(expr("field_count = 0"), "empty")
        .when(expr("field_count <> 5"), "field_count")
        .when(~matches_pattern(f"get({fields}, 0)", _EPOCH_MILLIS_PATTERN), "bad_time")
        .when(~matches_pattern(f"get({fields}, 3)", ID_PATTERN), "bad_user")
        .otherwise("bad_ad")
    )
    return (
        messages.filter(isnull("value") | ~_is_click())
        .withColumn("field_count", expr(f"IF(value <> '', size({fields}), 0)"))
        .select("message_id", "value", "field_count", reason.alias("reason"))
    )
