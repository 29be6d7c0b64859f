"""Joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from footfall.functions.clock import window_index
from footfall.operators.bloom import BloomFilter
from footfall.runtime import materialize

BROADCAST_BYTES = 32 * 2**20

# Only the hottest keys are salted. Each remaining key then holds at most 0.2% of the rows.
HOT_KEY_ROWS = 50_000
_MAX_HOT_KEYS = 500
_NUM_SALTS = 1024


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    count: int | None = None,
    is_rare: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``lookup`` is scanned first to
    estimate its size, so it should be materialized or cached; an upper bound on its row ``count``
    skips that scan if all its columns are fixed-width. A small lookup is broadcast. For a large one,
    the hot keys for ``join_salted`` are detected in an extra pass over ``df``, or over ``keys_like``
    if that has the same hot keys and is cheaper to read.

    Set ``is_rare`` if few rows match: a Bloom filter then keeps the rest out of every shuffle. The
    keys that pass it are first used to prune the lookup, often enough to allow a broadcast.
    """
    count, size_bytes = _estimate_size(lookup, count)
    if size_bytes <= broadcast_bytes:
        return df.join(broadcast(lookup), list(keys), how)
    if not is_rare:
        hot_keys = find_hot_keys(df if keys_like is None else keys_like, keys)
        return join_salted(df, lookup, keys, how, hot_keys)

    candidates, unmatched = BloomFilter.of(lookup, keys, count, broadcast_bytes).split(
        df
    )
    pruned = materialize(
        lookup.join(candidates.select(*keys).distinct(), list(keys), "left_semi")
    )
    if fits_broadcast(pruned, broadcast_bytes):
        return df.join(broadcast(pruned), list(keys), how)
    joined = _join_bloom_filtered(candidates, pruned, keys, how)
    return (
        joined.unionByName(unmatched, True) if how in ("left", "left_anti") else joined
    )


def _join_bloom_filtered(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join the rows that passed a Bloom filter.

    Catalyst would push a semi or anti join below the filter, which would shuffle all rows. These
    are expressed as an outer join instead, which is not pushed down.
    """
    hot_keys = find_hot_keys(df, keys)
    if how in ("inner", "left"):
        return join_salted(df, lookup, keys, how, hot_keys)
    match_col = _unique_column_name("_found", df)
    flags = lookup.select(*keys).distinct().withColumn(match_col, lit(True))
    predicate = isnull(match_col) if how == "left_anti" else isnotnull(match_col)
    return (
        join_salted(df, flags, keys, "left", hot_keys).filter(predicate).drop(match_col)
    )


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    while any(name in df.columns for df in dfs):
        name += "_"
    return name


def fits_broadcast(df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    return _estimate_size(df, None)[1] <= broadcast_bytes


def _estimate_size(df: DataFrame, count: int | None) -> tuple[int, int]:
    """Return the row count and in-memory size: 8 bytes per row, field and element, plus string data."""
    size_exprs = [
        _byte_size_expr(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    if count is not None and set(size_exprs) == {"8L"}:
        return count, 8 * (1 + len(size_exprs)) * count
    return df.selectExpr(
        "count(*)", f"coalesce(sum(8L + {' + '.join(size_exprs)}), 0)"
    ).first()


def _byte_size_expr(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, ArrayType):
        element_size = _byte_size_expr("item", dtype.elementType)
        return f"8L + coalesce(aggregate({expr}, 0L, (total, item) -> total + {element_size}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            ["8L", *(_byte_size_expr(f"{expr}.`{f.name}`", f.dataType) for f in dtype)]
        )
    return "8L"


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> list[int]:
    """Return the hashes of the most frequent keys among those with about ``min_rows`` rows or more.

    The counts are estimated from a sample. They affect only partitioning, never the join result.
    """
    fraction = min(1.0, 100 / min_rows)
    hot_key_counts = (
        df.sample(fraction, seed=0)
        .groupBy(xxhash64(*keys))
        .count()
        .filter(col("count") >= 0.8 * fraction * min_rows)
        .orderBy(desc("count"))
    )
    return [key_hash for key_hash, _ in hot_key_counts.take(_MAX_HOT_KEYS)]


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: Sequence[int],
) -> DataFrame:
    """Join on ``keys``, salting the keys from ``find_hot_keys`` to spread them over many tasks.

    The salt is derived from a row's source partition id, so it spreads even exact duplicates and is
    stable across task retries. Only the hot keys of ``lookup`` are replicated, and the result does
    not depend on ``hot_keys``.
    """
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = xxhash64(*keys).isin(list(hot_keys))
    num_salts = when(is_hot, min(4 * num_partitions, _NUM_SALTS)).otherwise(1)
    salt_col = _unique_column_name("_lane", df, lookup)
    salted = df.withColumn(salt_col, spark_partition_id() % num_salts)
    replicated = lookup.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def join_nearest(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tolerance_seconds: int,
    forward: bool = False,
) -> DataFrame:
    """As-of join: add ``value_col`` from each probe's nearest event within the tolerance, or null.

    Both DataFrames have a ``time`` column and are unique on key and time. The nearest event is the
    key's latest at or before the probe or, if ``forward``, its earliest at or after it.

    Time is bucketed by ``tolerance_seconds``, and each event is replicated to the one adjacent
    bucket that can match it. A hot key is thus sorted per bucket, and no row pairs are generated.
    """
    bucket = window_index("time", tolerance_seconds)
    event_buckets = explode(array(bucket, bucket + (-1 if forward else 1)))
    replicated = events.select(
        *keys,
        "time",
        event_buckets.alias("_slice"),
        struct("time", value_col).alias("_event"),
    )
    timeline = replicated.unionByName(
        probes.withColumn("_slice", bucket), allowMissingColumns=True
    )
    asof_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(desc("time") if forward else asc("time"), isnull("_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    distance = "abs(unix_micros(time) - unix_micros(_nearest.time))"
    matched_value = F.expr(
        f"IF({distance} <= {tolerance_seconds * 1_000_000}L, _nearest.{value_col}, NULL)"
    )
    return (
        timeline.withColumn(
            "_nearest", last("_event", ignorenulls=True).over(asof_window)
        )
        .filter("_event IS NULL")
        .select(*probes.columns, matched_value.alias(value_col))
    )
