"""Comparing a query's result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.plans.expected import with_shared_ctes
from footfall.sources.schemas import INPUT_TABLES


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open DuckDB with a view for each input table in the folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def fetch_sql_rows(statement: str, folder: str) -> list[tuple]:
    """Run a DuckDB statement that may use the shared terms, such as ``sessions`` or ``clicks``."""
    with connect(folder) as connection:
        return connection.sql(with_shared_ctes(statement)).fetchall()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones and nullability, and sort by the exact columns before the inexact ones."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    order = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in order]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> int:
    """Require the same columns, types and rows in any order; return the number of rows."""
    with connect(folder) as connection:
        expected = _normalize_table(connection.sql(statement).to_arrow_table())
    actual = _normalize_table(result.toArrow())
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    if not actual.equals(expected):
        for got, wanted in zip(actual.to_pylist(), expected.to_pylist(), strict=True):
            assert all(
                _values_match(got[name], wanted[name]) for name in got
            ), f"{got} is not {wanted}"
    return actual.num_rows
