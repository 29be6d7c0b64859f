"""Top-n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in column ``rank`` if given.

    Spark applies the limit both before and after the shuffle, so each map task emits at most ``n``
    rows per group regardless of group size.
    """
    rank_col = rank or "_rank"
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    ranked = df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n:d}")
    return ranked if rank else ranked.drop(rank_col)
