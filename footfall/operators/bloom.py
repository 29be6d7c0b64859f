"""A Bloom filter stored as a small table, built by one aggregation and probed by a broadcast join.

A key sets one bit in each of the eight words of one block (Putze, Sanders and Singler, 2007). At 16
bits per key, the false positive rate is about 0.1%. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from footfall.runtime import materialize

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
_BLOCK_ROW_BYTES = 8 * (_WORDS_PER_BLOCK + 2)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. ``table`` holds the non-empty blocks, out of ``blocks`` in total."""

    table: DataFrame
    blocks: int
    key: str

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], count: int, max_bytes: int
    ) -> BloomFilter:
        """Materialize a filter for ``count`` rows. The ``max_bytes`` cap only adds false positives."""
        bloom = cls.inline(
            df, keys, min(count // _KEYS_PER_BLOCK * _BLOCK_ROW_BYTES, max_bytes)
        )
        return replace(bloom, table=materialize(bloom.table))

    @classmethod
    def inline(cls, df: DataFrame, keys: Sequence[str], max_bytes: int) -> BloomFilter:
        """Define a filter built lazily by the query that uses it. Empty blocks take no space."""
        blocks = max(max_bytes // _BLOCK_ROW_BYTES, 1)
        # Cast the keys, since equal numbers hash to the same value only if their types match.
        key = ", ".join(
            f"try_cast(`{name}` AS {dtype})" for name, dtype in df[list(keys)].dtypes
        )
        words = [expr(f"bit_or({mask}) AS word_{n}") for n, mask in enumerate(_bits())]
        table = (
            df.selectExpr(*_build_hash_exprs(key, blocks)).groupBy("block").agg(*words)
        )
        return cls(table, blocks, key)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        bit_checks = [f"word_{n} & {mask} <> 0" for n, mask in enumerate(_bits())]
        might_contain = expr(" AND ".join(["word_0 IS NOT NULL", *bit_checks]))
        hashed = df.selectExpr(
            "struct(*) AS row", *_build_hash_exprs(self.key, self.blocks)
        )
        probed = hashed.join(broadcast(self.table), "block", "left")
        candidates = probed.filter(might_contain)
        unmatched = probed.filter(~might_contain)
        return candidates.select("row.*"), unmatched.select("row.*")


def _build_hash_exprs(key: str, blocks: int) -> list[str]:
    return [
        f"pmod(xxhash64({key}), {blocks:d}) AS block",
        f"xxhash64({key}, 1) AS bits",
    ]


def _bits() -> list[str]:
    return [
        f"shiftleft(1L, int(shiftright(bits, {6 * word}) & 63))"
        for word in range(_WORDS_PER_BLOCK)
    ]
