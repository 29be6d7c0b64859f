"""A WARC 1.1 writer that deduplicates page payloads using revisit records."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    expr,
    format_string,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    substring,
    translate,
    when,
)

from footfall.files import HadoopFileSystem
from footfall.llm.warc_reader import GZIP_FORMAT, PathResolver
from footfall.operators.joins import join_lookup
from footfall.runtime import materialize

_COMPRESSION_LEVEL = 4

# Fixed header content for response and revisit records, per the WARC standard (ISO 28500).
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_WARC_CONTENT_TYPE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets of Spark and RFC 4648, respectively.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(content: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    digest = sha1(content)
    groups = [
        lpad(conv(substring(digest, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    ]
    return translate(concat(*groups), _DIGITS, _BASE32)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    revisit_bytes: int = 0,
    locate: PathResolver = FileSystem.from_uri,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to a new directory and return the count.

    Among pages with identical payloads of at least ``revisit_bytes``, the one with the smallest ID
    is written as a response and the rest as revisits. The ``Page-ID`` header holds the page ID. Each
    task writes one temporary file and renames it on completion, so task retries are idempotent.
    Tasks resolve the directory with ``locate``, as in ``read_warc``.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and a null
    ``page_id`` sorts last. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    fs = HadoopFileSystem(pages.sparkSession, output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(output_dir)
    fs.make_folder(output_dir)

    payloads = pages.selectExpr(
        "page_id",
        r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A') AS uri",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", base32_sha1("payload"))
    originals = materialize(
        payloads.filter(length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(expr("min(page_id) AS original"), expr("count(*) AS copies"))
        .filter("copies > 1 AND original IS NOT NULL")
        .drop("copies")
    )
    records = join_lookup(payloads, originals, ["digest"], "left").select(
        _build_warc_record().alias("record")
    )
    write_partition = partial(_write_file, place=partial(locate, fs.uri(output_dir)))
    record_counts = records.mapInArrow(write_partition, "records bigint")
    return record_counts.selectExpr("coalesce(sum(records), 0)").first()[0]


def _build_warc_record() -> Column:
    run_id = uuid.uuid4().hex

    def build_record_id(page_id_col: str) -> Column:
        id_hash = md5(concat_ws(":", lit(run_id), page_id_col, "digest"))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.+)"
        return regexp_replace(id_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    is_revisit = expr("original IS NOT NULL AND page_id IS DISTINCT FROM original")
    http_headers = format_string(_HTTP_HEADER_TEMPLATE, length("payload"))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Page-ID": col("page_id"),
        "Content-Type": lit(_WARC_CONTENT_TYPE),
        "Content-Length": length(http_headers) + length(body),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    header_text = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_headers)
    return concat(header_text.cast("binary"), body, lit(b"\r\n\r\n"))


def _write_file(
    batches: Iterator[pa.RecordBatch], place: Callable[[], tuple[FileSystem, str]]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, path = place()
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(temp_path, buffer_size=2**20) as file:
        for batch in chain([first_batch], batches):
            record_count += len(batch)
            for record in batch["record"]:
                file.write(
                    zlib.compress(record.as_buffer(), _COMPRESSION_LEVEL, GZIP_FORMAT)
                )
    fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [record_count]})
