"""Strict parsers for string fields in the logs. Malformed input yields null or false.

Each function takes a column name or SQL expression and returns a column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, regexp_replace, when

# Formats used in the logs. Single-digit hours are allowed, and year zero is invalid.
ID_PATTERN = r"-?[0-9]{1,18}"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" (?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NEXT_JSON_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([-+.0-9eE]++)'


def matches_pattern(text: str, pattern: str) -> Column:
    """Return whether the entire string matches a regex, or null for null input."""
    return expr(rf"{text} RLIKE r'\A(?:{pattern})\z'")


def parse_strict_date(text: str) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``."""
    return when(matches_pattern(text, DATE_PATTERN), expr(f"try_cast({text} AS date)"))


def parse_strict_timestamp(text: str) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd H:mm:ss``."""
    return when(
        matches_pattern(text, TIMESTAMP_PATTERN), expr(f"try_cast({text} AS timestamp)")
    )


def split_comma_list(text: str) -> Column:
    """Split a comma-separated string into its non-empty entries. Null input yields null."""
    return expr(_split_comma_list_sql(text))


def parse_id_list(text: str) -> Column:
    """Parse a validated, comma-separated list of ids. Null input yields an empty array."""
    return expr(
        f"coalesce(try_cast({_split_comma_list_sql(text)} AS array<bigint>), array())"
    )


def has_bad_entry(text: str) -> Column:
    """Return whether any non-empty entry in a comma-separated list is not an id; false for null.

    The regex searches for a single invalid entry, so recursion depth does not grow with the list.
    """
    return expr(
        rf"{text} IS NOT NULL AND {text} RLIKE r'(?:\A|,)(?!(?:{ID_PATTERN})?(?:,|\z))'"
    )


def join_with_commas(array_col: str) -> Column:
    """Format an array as a comma-separated string."""
    return expr(f"array_join(CAST({array_col} AS array<string>), ',')")


def parse_json_object(text: str, schema: str, numbers_as_text: bool = False) -> Column:
    """Parse a single standard JSON object, rejecting trailing content.

    With ``numbers_as_text``, numbers are parsed as strings to preserve their original formatting.
    """
    # An unmatched bracket in the input would close both arrays early, making their lengths equal.
    is_single_value = expr(
        f"json_array_length('[' || {text} || ']') = 1"
        f" AND json_array_length('[' || {text} || ',0]') = 2"
    )
    json_col = expr(text)
    if numbers_as_text:
        json_col = regexp_replace(json_col, _NEXT_JSON_NUMBER_PATTERN, '$1"$2"')
    return when(is_single_value, from_json(json_col, schema, _STRICT_JSON_OPTIONS))


def _split_comma_list_sql(text: str) -> str:
    return f"array_remove(split({text}, ','), '')"
