"""Column expressions for epoch-aligned tumbling windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTE = 60
HOUR = 60 * MINUTE

_MICROS_PER_SECOND = 1_000_000


def window_index(time_col: str, seconds: int) -> Column:
    """Return the window index for ``time_col``. Indexes are consecutive, even before 1970."""
    return expr(
        f"{_window_start_micros_sql(time_col, seconds)} div {seconds * _MICROS_PER_SECOND}L"
    )


def window_start(time_col: str, seconds: int) -> Column:
    """Return the inclusive start of the window containing ``time_col``."""
    return expr(f"timestamp_micros({_window_start_micros_sql(time_col, seconds)})")


def window_end(time_col: str, seconds: int) -> Column:
    """Return the exclusive end of the window containing ``time_col``."""
    return expr(
        f"timestamp_micros({_window_start_micros_sql(time_col, seconds)} + {seconds * _MICROS_PER_SECOND}L)"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the difference between two timestamps in whole seconds."""
    return expr(f"unix_seconds({end}) - unix_seconds({start})")


def _window_start_micros_sql(time_col: str, seconds: int) -> str:
    return f"(unix_micros({time_col}) - pmod(unix_micros({time_col}), {seconds * _MICROS_PER_SECOND}L))"
