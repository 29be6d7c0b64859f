"""Helpers for embedding a few parameter rows in a query plan as a literal."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def literal_structs(
    fields: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> Column:
    """Return the rows as one array of structs with the given column names and types.

    Values are serialised as one JSON literal to avoid per-value JVM calls and SQL interpolation.
    """
    rows_json = json.dumps(
        [dict(zip(fields, row, strict=True)) for row in rows], default=str
    )
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in fields.items()
    )
    return from_json(
        lit(rows_json), f"array<struct<{fields_ddl}>>", {"mode": "FAILFAST"}
    )


def create_literal_df(
    spark: SparkSession, fields: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Return the rows as a DataFrame that can be evaluated without Python workers."""
    return spark.range(1, numPartitions=1).select(inline(literal_structs(fields, rows)))
