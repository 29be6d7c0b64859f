"""Tests for WARC I/O: round trips, compatibility with an independent parser, and split boundaries."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from email.parser import BytesParser

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql.functions import col

from footfall.llm.warc_reader import _Archive, read_warc, resolve_revisits
from footfall.llm.warc_writer import write_warc
from tests.llm.corpus import table
from tests.rows import collect_sorted_rows

PAGE_COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}


def _member(block: bytes, level: int = 6) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level, mtime=0)


def _read_record_blocks(content: bytes, split_bytes: int) -> list[bytes | None]:
    archive = _Archive(pa.BufferReader(content))
    split_starts = range(0, len(content), split_bytes)
    split_records = [
        archive.owned_by(start, min(start + split_bytes, len(content)))
        for start in split_starts
    ]
    return [
        record and record.block for records in split_records for _, record in records
    ]


def test_pages_round_trip_and_are_readable_by_independent_parser(spark, tmp_path):
    rng = random.Random(1)
    pages = [
        (n, f"http://example.com/{n}", rng.randbytes(9000).hex()) for n in range(10, 50)
    ]
    pages += [
        (n, "http://example.com/a\r\nWARC-Type: x", "é\r\n\r\nWARC/1.1")
        for n in (3, 2, 4)
    ]
    pages += [
        (5, None, None),
        (6, "", ""),
        (None, "", ""),
        (7, "", "x" * 3_000_000),
        pages[0],
    ]
    output_dir = tmp_path / "with space"
    assert write_warc(table(spark, PAGE_COLUMNS, pages), str(output_dir)) == len(pages)

    records_df = read_warc(spark, str(output_dir), split_bytes=50_000)
    resolved_df = resolve_revisits(
        records_df,
        page=col("headers")["page-id"].cast("long"),
        html=col("payload").cast("string"),
    )
    original_ids = {3: 2, 4: 2, 6: 5, None: 5}
    assert collect_sorted_rows(
        resolved_df, "own.page", "record_type", "original.page", "original.html"
    ) == [
        (
            n,
            "revisit" if n in original_ids else "response",
            original_ids.get(n, n),
            html or "",
        )
        for n, _, html in sorted(pages, key=lambda page: page[0] or 0)
    ]

    content = b"".join(gzip.decompress(f.read_bytes()) for f in output_dir.iterdir())
    digests = []
    while content:
        raw_headers, _, content = content.removeprefix(b"WARC/1.1\r\n").partition(
            b"\r\n\r\n"
        )
        headers = BytesParser().parsebytes(raw_headers)
        digests.append(
            base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
        )
        content = content[int(headers["Content-Length"]) + 4 :]
    assert sorted(digests) == sorted(
        hashlib.sha1((p[2] or "").encode()).digest() for p in pages
    )


def test_does_not_deduplicate_small_payloads_or_overwrite_output(spark, tmp_path):
    pages_df = table(
        spark, PAGE_COLUMNS, [(1, "", "a"), (2, "", "a"), (3, "", "é"), (4, "", "é")]
    )
    write_warc(pages_df, f"{tmp_path}/some", revisit_bytes=2)
    record_types_df = read_warc(spark, f"{tmp_path}/some").selectExpr(
        "headers['page-id']", "record_type"
    )
    assert [record_type for _, record_type in collect_sorted_rows(record_types_df)] == [
        "response"
    ] * 3 + ["revisit"]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/some")

    assert write_warc(table(spark, PAGE_COLUMNS, []), f"{tmp_path}/none") == 0
    assert read_warc(spark, f"{tmp_path}/none").isEmpty()


def test_handles_split_boundary_at_any_byte_offset():
    blocks = [b"", b"\x1f\x8b\x08", b"one\r\n\r\n", b"two"]
    content = b"".join(_member(block, level=0) for block in blocks)
    assert all(
        _read_record_blocks(content, size) == blocks
        for size in range(1, len(content) + 1)
    )


@pytest.mark.parametrize("split_bytes", [3001, 40_000, 10**9])
def test_nested_archive_is_not_parsed_as_records(split_bytes):
    rng = random.Random(2)
    nested_archive = b"".join(_member(rng.randbytes(2000)) for _ in range(100))
    blocks = [b"first", nested_archive, b"between", nested_archive]
    assert (
        _read_record_blocks(
            b"".join(_member(block, level=0) for block in blocks), split_bytes
        )
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [3001, 40_000, 10**9])
def test_reports_corrupt_records_once_without_losing_valid_records(split_bytes):
    rng = random.Random(3)
    blocks = [rng.randbytes(2000) for _ in range(120)]
    members = [_member(block) for block in blocks]
    # Simulate corruption: remove bytes from the middle of one record and truncate the file.
    members[50], members[-1] = members[50][:500] + members[50][600:], members[-1][:700]
    blocks[50] = blocks[-1] = None
    assert _read_record_blocks(b"".join(members), split_bytes) == blocks

    # A second corrupt record nearby leaves too few records between the two to act as sync points.
    members[75], blocks[75] = members[75][:900], None
    assert _read_record_blocks(b"".join(members), split_bytes) == blocks
    spans = _Archive(pa.BufferReader(b"".join(members))).owned_by(0, 10**9)
    assert [len(span) for span, _ in spans] == [len(member) for member in members]


def test_tasks_use_custom_filesystem_resolver(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def resolve_filesystem(uri: str):
        call_count.add(1)
        return LocalFileSystem(), uri.removeprefix("file:")

    pages_df = table(spark, PAGE_COLUMNS, [(1, "", "a")])
    write_warc(pages_df, f"{tmp_path}/own", locate=resolve_filesystem)
    assert collect_sorted_rows(
        read_warc(spark, f"{tmp_path}/own", locate=resolve_filesystem), "payload"
    ) == [(b"a",)]
    assert call_count.value == 2
