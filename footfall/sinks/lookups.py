"""Key lookups on large Parquet tables, using predicate pushdown to avoid full scans.

Files are sorted by the lookup key and written in small row groups, each with a Bloom filter on that
key. A lookup pushes its keys down to the scan. Min/max statistics then skip the pages between
distant keys, and the Bloom filters skip row groups where a key is in range but not present.

When there are too many keys to push down, a Bloom filter is built from them and broadcast. A large
table is then scanned in full, but only candidate matches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from footfall.operators.bloom import BloomFilter
from footfall.operators.joins import BROADCAST_BYTES
from footfall.sinks.store import Table

# Pushing down more keys than this would read nearly every row group.
PUSHED_KEYS = 10_000
_MAX_INSPECTED_ROWS = 20 * PUSHED_KEYS
_KEY_RANGES = 32
_BYTES_PER_KEY = 2048
_SMALL_BYTES, _LARGE_BYTES = 2**21, 2**26
_GROUP_ROWS, _PAGE_ROWS = 2**17, 2**12
_BLOOM_FILTER_FPP = 1e-6


def get_parquet_options(table: Table) -> dict[str, str]:
    """Return the Parquet options for a table's files, which must be sorted by its lookup column."""
    if table.lookup is None:
        return {}
    return {
        f"parquet.bloom.filter.enabled#{table.lookup}": "true",
        f"parquet.bloom.filter.fpp#{table.lookup}": str(_BLOOM_FILTER_FPP),
        f"parquet.bloom.filter.candidates.number#{table.lookup}": "10",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.block.row.count.limit": str(_GROUP_ROWS),
        "parquet.page.row.count.limit": str(_PAGE_ROWS),
    }


def collect_lookup_keys(
    table: Table, matching: DataFrame | None, limit: int
) -> list[int | str] | None:
    """Return the sorted distinct lookup keys in ``matching``, or None if unavailable or too big."""
    if matching is None or table.lookup not in matching.columns:
        return None
    (values,) = (
        matching.selectExpr(table.lookup).limit(_MAX_INSPECTED_ROWS + 1).toArrow()
    )
    keys = values.drop_null().unique()
    is_complete = len(values) <= _MAX_INSPECTED_ROWS
    return sorted(keys.to_pylist()) if is_complete and len(keys) <= limit else None


def filter_matching_rows(
    rows: DataFrame, table: Table, matching: DataFrame | None
) -> DataFrame:
    """Semi join a Parquet scan with ``matching``, if provided, on all columns of ``matching``."""
    if matching is None:
        return rows
    if (
        table.lookup
        and (keys := collect_lookup_keys(table, matching, _max_pushdown_keys(rows)))
        is not None
    ):
        rows = rows.filter(_build_in_predicate(table.lookup, keys))
    elif table.lookup in matching.columns and _estimate_scan_bytes(rows) > _LARGE_BYTES:
        return _screened(rows, matching)
    return rows.join(matching, matching.columns, "left_semi")


def is_small_scan(scan: DataFrame) -> bool:
    """Return whether a full scan is cheaper than collecting the keys to push down."""
    return _estimate_scan_bytes(scan) <= _SMALL_BYTES


def _screened(rows: DataFrame, matching: DataFrame) -> DataFrame:
    candidates, _ = BloomFilter.inline(
        matching, matching.columns, BROADCAST_BYTES
    ).split(rows)
    # Use an inner join because Catalyst may push a semi join and its shuffle below the filter.
    return candidates.join(matching.distinct(), matching.columns).select(*rows.columns)


def _estimate_scan_bytes(scan: DataFrame) -> int:
    return int(str(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _max_pushdown_keys(scan: DataFrame) -> int:
    """Cap the key count by scan size, as planning many keys is slower than a small full scan."""
    return min(
        max(_estimate_scan_bytes(scan) // _BYTES_PER_KEY, _KEY_RANGES), PUSHED_KEYS
    )


def _build_in_predicate(column: str, keys: Sequence[int | str]) -> Column:
    """Split sorted keys into short IN lists, since Parquet prunes pages by each list's min/max."""
    literals = [
        f"{k}L" if isinstance(k, int) else f"string(X'{k.encode().hex()}')"
        for k in keys
    ]
    batches = batched(literals, max(math.ceil(len(keys) / _KEY_RANGES), 1))
    return expr(
        " OR ".join(f"`{column}` IN ({', '.join(batch)})" for batch in batches)
        or "false"
    )
