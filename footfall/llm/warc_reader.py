"""A splittable reader for WARC files with one gzip member per record.

Files are split into byte ranges, one per task. Each task scans its split for the gzip magic bytes,
validates each candidate by decoding it as a WARC record, and reads the records that start in the split.

A record may embed another archive uncompressed, whose members would also pass validation. However,
deflate limits stored blocks to 65,535 bytes. A candidate is therefore accepted as a sync point
(anchor) only if consecutive valid members span more than that or reach the end of the file.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.operators.joins import join_lookup
from footfall.runtime import materialize

SPLIT_BYTES = 16 * 2**20
GZIP_FORMAT = 16 + zlib.MAX_WBITS

# Resolves a URI to a file system and a path within it.
PathResolver = Callable[[str], tuple[FileSystem, str]]

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_STORED_BLOCK_BYTES = 65_535
_STEP_BYTES = 2**13
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**22

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


class _Record(NamedTuple):
    headers: dict[str, str]
    block: bytes
    end: int


class _Archive:
    """A random-access reader for the records of one WARC file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def owned_by(self, start: int, end: int) -> Iterator[tuple[range, _Record | None]]:
        """Yield ``(byte_range, record)`` pairs for a split, with ``None`` for a corrupt range.

        Records just before a corrupt range cannot be anchors, so the previous split reads past its
        end to cover them.
        """
        offset = self._first(self._is_anchor, start, end) if start else 0
        while offset < self._size and (offset < end or not self._is_anchor(offset)):
            record = self._record_at(offset)
            next_offset = (
                record.end
                if record
                else self._first(self._record_at, offset + 1, self._size)
            )
            yield range(offset, next_offset), record
            offset = next_offset

    def _first(self, is_valid: Callable[[int], object], start: int, end: int) -> int:
        """Return the offset of the first valid candidate in a range, or the file size if none exists."""
        for chunk_start in range(start, end, _STEP_BYTES):
            chunk = self._read(
                chunk_start, min(_STEP_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            for candidate in re.finditer(_GZIP_MAGIC, chunk):
                if is_valid(chunk_start + candidate.start()):
                    return chunk_start + candidate.start()
        return self._size

    def _is_anchor(self, offset: int) -> bool:
        target_offset = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < target_offset:
            if not (record := self._record_at(offset)):
                return False
            offset = record.end
        return True

    def _record_at(self, offset: int) -> _Record | None:
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        content = bytearray()
        while not decompressor.eof:
            compressed = self._read(offset, _STEP_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(content[:5]):
                return None
            offset += len(compressed) - len(decompressor.unused_data)
        header_bytes, _, body = bytes(content).partition(_BLANK_LINE)
        lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
            "\r\n"
        )
        fields = (line.partition(":") for line in lines[1:])
        headers = {
            name.strip().lower(): value.strip(" \t") for name, _, value in fields
        }
        block = body.removesuffix(_BLANK_LINE)
        is_complete = headers.get("content-length", "?").lstrip("0") == str(
            len(block)
        ).lstrip("0")
        return _Record(headers, block, offset) if is_complete else None

    def _read(self, offset: int, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self._size - offset)
        if not 0 <= offset - self._buffer_start <= len(self._buffer) - num_bytes:
            self._buffer, self._buffer_start = (
                self._file.read_at(_BUFFER_BYTES, offset),
                offset,
            )
        buffer_offset = offset - self._buffer_start
        return self._buffer[buffer_offset : buffer_offset + num_bytes]


def _record_to_row(record: _Record | None) -> dict:
    if record is None:
        return {"record_type": "damaged"}
    http_headers, payload = None, record.block
    if record.headers.get("content-type", "").startswith("application/http"):
        header_bytes, _, payload = record.block.partition(_BLANK_LINE)
        http_headers = header_bytes.decode("latin-1")
    return {
        "record_type": record.headers.get("warc-type"),
        "headers": list(record.headers.items()),
        "http_headers": http_headers,
        "payload": payload,
    }


def _read_ranges(
    batches: Iterator[pa.RecordBatch], locate: PathResolver
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, path = locate(split["path"])
        with fs.open_input_file(path) as file:
            for byte_range, record in _Archive(file).owned_by(
                split["start"], split["end"]
            ):
                location = {
                    "file": split["path"],
                    "offset": byte_range.start,
                    "length": len(byte_range),
                }
                rows.append(location | _record_to_row(record))
                buffered_bytes += _STEP_BYTES + (len(record.block) if record else 0)
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    locate: PathResolver = FileSystem.from_uri,
) -> DataFrame:
    """Read ``.warc.gz`` files from a file path, directory or glob pattern.

    Each row has the record's ``file``, ``offset``, compressed ``length``, ``record_type``,
    ``headers`` (keyed by lowercase name), ``http_headers`` if present, and ``payload``. A byte
    range that cannot be decoded produces one row of type ``damaged``, and reading resumes at the
    next valid member. Empty files and directories produce no rows. The result does not depend on
    ``split_bytes``.

    Tasks open files with PyArrow, which supports mounted directories, HDFS, S3, GCS and Azure. It
    does not use Spark's credentials; pass a ``locate`` that builds a file system with them.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    split_starts_sql = f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    splits = (
        files.where("length > 0")
        .select(
            col("_metadata.file_path").alias("path"), "length", expr(split_starts_sql)
        )
        .selectExpr("path", "start", f"least(start + {split_bytes}L, length) AS end")
    )
    partitioned_splits = splits.repartition(max(splits.count(), 1))
    return partitioned_splits.mapInArrow(
        partial(_read_ranges, locate=locate), from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, **columns: Column) -> DataFrame:
    """Resolve revisit records to their originals, returning ``record_type``, ``own`` and ``original``.

    The ``own`` struct holds the named ``columns``. For a revisit, ``original`` holds the same columns
    from the referenced record, or null if that record is missing. For any other record it equals
    ``own``. The files are read once.
    """
    projected = materialize(
        records.select(
            "record_type",
            col("headers")["warc-record-id"].alias("record_id"),
            col("headers")["warc-refers-to"].alias("target"),
            struct(*(column.alias(name) for name, column in columns.items())).alias(
                "own"
            ),
        )
    )
    revisits = projected.where("record_type = 'revisit'")
    non_revisits = projected.where("record_type IS DISTINCT FROM 'revisit'")
    originals = materialize(
        non_revisits.selectExpr("record_id AS target", "own AS original")
        .join(revisits.select("target").distinct(), "target", "left_semi")
        .dropDuplicates(["target"])
    )
    resolved = join_lookup(revisits, originals, ["target"], "left")
    return non_revisits.selectExpr("record_type", "own", "own AS original").union(
        resolved.select("record_type", "own", "original")
    )
