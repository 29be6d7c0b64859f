"""Exact term counting without hashing or allocating a Python object per term.

Terms are bucketed by length. Terms of up to 8 or 16 bytes are packed into one or two 64-bit words
and radix-sorted. Longer terms go into buckets with power-of-two widths and are sorted bytewise.
Sorting makes equal terms adjacent, so they can be counted by run length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from footfall.llm.arrays import sizes_to_offsets
from footfall.llm.batches import map_batches, pieces
from footfall.llm.words import split_words

# A task aggregates and flushes its buffered counts once they reach this size.
MAX_BUFFER_BYTES = 48 * 2**20
_ROWS_PER_BATCH = 2**15
_RADIX_LONGS = 2

# Terms contain only ASCII letters and non-ASCII bytes, never a zero byte, so zero padding is safe.
_TERM_BYTES = bytes(value > 127 or bytes([value]).isalpha() for value in range(256))


def radix_argsort(rows: np.ndarray) -> np.ndarray:
    """Return indices that group equal rows, using a stable radix sort with 16-bit digits."""
    order = np.arange(len(rows))
    for digit in rows.view(np.uint16).T:
        if digit.any():
            order = order[np.argsort(np.ascontiguousarray(digit)[order], kind="stable")]
    return order


class TermBucket(NamedTuple):
    """Packed terms of equal width, each with an owner id, occurrence count and document count."""

    terms: np.ndarray
    owners: np.ndarray
    occurrences: np.ndarray
    documents: np.ndarray

    def take(self, indices: np.ndarray | slice) -> TermBucket:
        """Return the entries at the given indices."""
        return TermBucket(*(column[indices] for column in self))

    def run_counted(self) -> TermBucket:
        """Sum the counts by term and owner. Entries must already be ordered by owner."""
        num_longs = self.terms.shape[1]
        if num_longs <= _RADIX_LONGS:
            order = radix_argsort(self.terms)
        else:
            order = self.terms.view(f"S{8 * num_longs}").ravel().argsort(kind="stable")
        terms, owners, *counts = self.take(order)
        key_changed = (terms[1:] != terms[:-1]).any(axis=1) | (
            owners[1:] != owners[:-1]
        )
        starts = np.flatnonzero(np.append(True, key_changed))
        sums = (np.add.reduceat(column, starts, dtype=np.uint32) for column in counts)
        return TermBucket(terms[starts], owners[starts], *sums)

    def strings(self) -> pa.Array:
        """Unpack the terms into an Arrow string array."""
        padded = self.terms.view(np.uint8)
        offsets = pa.py_buffer(
            sizes_to_offsets(np.count_nonzero(padded, axis=1)).astype(np.int32)
        )
        return pa.StringArray.from_buffers(
            len(padded), offsets, pa.py_buffer(padded[padded != 0])
        )


def count_terms_by_text(texts: pa.Array) -> Iterator[TermBucket]:
    """Yield per-text term counts for each length bucket, with text indices as ``owners``."""
    words = split_words(pc.ascii_lower(texts), _TERM_BYTES)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), np.diff(words.bounds)
    )
    _, width_exponents = np.frexp((words.ends - words.starts - 1) // 8)
    for exponent in np.flatnonzero(np.bincount(width_exponents)).tolist():
        indices = np.flatnonzero(width_exponents == exponent)
        ones = np.ones(len(indices), dtype=np.uint32)
        bucket = TermBucket(
            words.packed(indices, 2**exponent), text_indices[indices], ones, ones
        ).run_counted()
        yield bucket._replace(documents=np.ones_like(bucket.documents))


class _TermCountBuffer:
    """Buffers a task's term counts until they are flushed, with group ids as ``owners``."""

    def __init__(self, columns: Sequence[str]) -> None:
        self.held_bytes = 0
        self._columns = columns
        self._groups: dict[tuple[str, ...], int] = {}
        self._buckets: defaultdict[int, list[TermBucket]] = defaultdict(list)

    def add(self, batch: pa.RecordBatch) -> None:
        keys = zip(
            *(batch[column].to_pylist() for column in self._columns), strict=True
        )
        group_ids = np.array(
            [self._groups.setdefault(key, len(self._groups)) for key in keys], np.uint32
        )
        empty_terms = np.zeros((len(group_ids), 1), dtype=np.uint64)
        self._hold(
            TermBucket(
                empty_terms,
                group_ids,
                np.zeros_like(group_ids),
                np.ones_like(group_ids),
            )
        )
        for bucket in count_terms_by_text(batch["text"]):
            self._hold(bucket._replace(owners=group_ids[bucket.owners]))

    def drain(self) -> Iterator[pa.RecordBatch]:
        keys = [
            pa.array(column, pa.string()) for column in zip(*self._groups, strict=True)
        ]
        while self._buckets:
            merged = TermBucket(
                *map(np.concatenate, zip(*self._buckets.popitem()[1], strict=True))
            )
            merged = merged.take(radix_argsort(merged.owners[:, None]))
            merged = merged.run_counted()
            for start in range(0, len(merged.owners), _ROWS_PER_BATCH):
                chunk = merged.take(slice(start, start + _ROWS_PER_BATCH))
                counts = [
                    chunk.occurrences.astype(np.int64),
                    chunk.documents.astype(np.int64),
                ]
                yield pa.record_batch(
                    [
                        *(column.take(chunk.owners) for column in keys),
                        chunk.strings(),
                        *counts,
                    ],
                    names=[*self._columns, "term", "occurrences", "documents"],
                )

    def _hold(self, bucket: TermBucket) -> None:
        self._buckets[bucket.terms.shape[1]].append(bucket)
        self.held_bytes += sum(column.nbytes for column in bucket)


def _count(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], held_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = _TermCountBuffer(columns)
    for chunk in pieces(batches):
        buffer.add(chunk)
        if buffer.held_bytes >= held_bytes:
            yield from buffer.drain()
            buffer = _TermCountBuffer(columns)
    yield from buffer.drain()


def partial_term_counts(
    documents: DataFrame, group_cols: Sequence[str], held_bytes: int = MAX_BUFFER_BYTES
) -> DataFrame:
    """Compute map-side partial ``occurrences`` and ``documents`` counts by group and ``term``.

    The caller must sum the partial counts. A term is a run of ASCII letters and non-ASCII
    characters, with only A to Z lowercased. Every document also emits the empty term with zero
    occurrences, so groups without terms still appear. Nulls in ``text`` and ``group_cols`` are
    treated as empty strings.
    """
    columns = [
        make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)
        for name in (*group_cols, "text")
    ]
    key_schema = ", ".join(f"{name} string" for name in (*group_cols, "term"))
    return map_batches(
        documents.select(*columns),
        partial(_count, columns=group_cols, held_bytes=held_bytes),
        f"{key_schema}, occurrences bigint, documents bigint",
    )
