"""Helpers for building small test inputs and collecting results as tuples."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.schemas import INPUT_TABLES

START = datetime(2024, 1, 1, tzinfo=UTC)

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us"),
}
_message_ids = count()


def at(seconds: float, start: datetime = START) -> datetime:
    """Return the timestamp ``seconds`` after ``start``."""
    return start + timedelta(seconds=seconds)


def make_action(session: str | None, time: datetime, **columns: object) -> dict:
    """Build an action log row. ``date`` defaults to the date of ``time``."""
    time_columns = {
        "date": f"{time:%Y-%m-%d}",
        "action_time": f"{time:%Y-%m-%d %H:%M:%S}",
    }
    return {"session_id": session, **time_columns, **columns}


def make_message(value: str | None, arrival: datetime) -> dict:
    """Build an ad feed message with a unique ID."""
    return {"message_id": next(_message_ids), "arrival_time": arrival, "value": value}


def click(
    time: datetime,
    user: int,
    ad: int,
    place: str = "P1,C1",
    arrival: datetime | None = None,
) -> dict:
    """Build a well-formed click message. ``arrival`` defaults to the event time."""
    return make_message(
        f"{round(time.timestamp() * 1000)},{place},{user},{ad}", arrival or time
    )


def make_input_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Omitted columns are null."""
    schema = pa.schema(
        {column: _TYPES[dtype] for column, dtype in INPUT_TABLES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named input schema."""
    return spark.createDataFrame(make_input_table(name, rows))


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_input_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
