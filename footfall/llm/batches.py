"""Utilities for chunking and regrouping the Arrow batches that a Spark task receives."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, md5, unhex
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from footfall.llm.arrays import run_starts

# Target text size per chunk. Keeps intermediate arrays small regardless of Spark's batch size.
CHUNK_BYTES = 2**19
_ROW_BYTES = 256


def iter_chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield row ranges of about ``chunk_bytes`` of text each, without splitting any text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    return pairwise([*run_starts(np.cumsum(sizes) // chunk_bytes).tolist(), len(texts)])


def pieces(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for start, end in iter_chunk_bounds(batch["text"], chunk_bytes):
            yield batch[start:end]


def release_memory() -> None:
    """Release unused allocator memory to the operating system.

    Python workers are reused across tasks. Their allocators would otherwise retain the peak memory
    of any task, on top of what later tasks need in the executor JVM.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` and call ``release_memory`` after each partition."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        gc.collect()
        release_memory()

    return df.mapInArrow(apply, schema)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text_column: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunk_bounds = iter_chunk_bounds(texts, chunk_bytes)
            results = [
                func(texts[start:end]).cast(return_type) for start, end in chunk_bounds
            ]
            yield pa.chunked_array(results, return_type).combine_chunks()
        release_memory()

    # Mark the UDF nondeterministic so the optimiser won't copy the expensive call into filters.
    return arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(
        text_column
    )


def text_digest() -> Column:
    """Return the MD5 digest of ``text``, a compact join key for per-text results."""
    return unhex(md5("text")).alias("text_digest")


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with equal values in the numeric ``keys``."""
    buffer, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        starts = np.unique(
            np.concatenate([run_starts(column) for column in columns])
        ).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            key = [column[start] for column in columns]
            if buffer and key != current_key:
                yield _concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
            current_key = key
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
