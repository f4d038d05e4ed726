"""Conversion between web pages and WARC records. Duplicate payloads are stored as short revisit records."""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    length,
    lit,
    lpad,
    sha2,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from markloom.llm.blocks import Columns, iter_blocks, map_partitions
from markloom.llm.warc import create_whole
from markloom.llm.warc_records import format_record
from markloom.operators.skew import lookup_join
from markloom.sources.filesystem import qualify_path
from markloom.workspace import stage_compact, stage_table

# WARC 1.1 profile URI for revisit records with an identical payload.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
UNKNOWN_URL = "about:blank"


def write_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, as one whole-file gzip stream per partition.

    Runs eagerly and returns each archive's ``path``. Among pages with identical payloads, the one with the smallest id
    becomes the response record and the rest become revisit records. Null html is written as an empty payload, and a
    null or empty url as `UNKNOWN_URL`. A page with a null id is a response only if no page with an id has the same
    payload. Duplicate rows produce duplicate records, other columns are ignored, and empty input produces no archive.
    """
    output_uri = qualify_path(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    # Only duplicate payloads are looked up, so the lookup table is usually small enough to avoid shuffling the pages.
    payload_counts = hashed_pages.groupBy("content").agg(
        F.min("page_id").alias("first_id"), count("*").alias("pages")
    )
    duplicate_payloads = stage_compact(
        payload_counts.filter("pages > 1").drop("pages"), "repeated-payloads"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = iter_blocks(batches, "payload")
        if (first_block := next(blocks, None)) is None:
            return
        path = f"{output_uri}/pages-{TaskContext.get().partitionId():08d}.warc.gz"
        with create_whole(path) as file, gzip.GzipFile(
            "", "wb", gzip_level, file, mtime=0
        ) as stream:
            for block in chain([first_block], blocks):
                stream.write(
                    b"".join(
                        _format_page_record(date=date, **page)
                        for page in block.to_pylist()
                    )
                )
        yield [[path]]

    pages_with_first_id = lookup_join(
        hashed_pages, duplicate_payloads, ["content"], "left"
    )
    return stage_table(
        map_partitions(pages_with_first_id, write_partition, "path string"), "archives"
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url`` per record.

    Size and digest are computed from the payload for responses. Revisits have no payload, so their headers are used.
    """
    record_stats = records.select(
        "fields", length("payload").alias("size"), F.sha1("payload").alias("sha")
    )
    fields = col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    header_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return record_stats.select(
        fields["page-id"].try_cast("bigint").alias("page_id"),
        when(is_revisit, fields["payload-length"].try_cast("bigint"))
        .otherwise(col("size"))
        .alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(_hex_to_base32(col("sha")))
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].try_cast("bigint").alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, encoding each 10 hex digits as 8 base32 digits."""
    chunks = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(
        concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _format_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    first_id: int | None,
    date: str,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, content, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or UNKNOWN_URL, safe=punctuation),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if first_id in (None, page_id):
        return format_record(fields, HTTP_HEADER % len(payload) + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": _record_id(first_id, content, date),
        "Refers-To-Page-ID": first_id,
        "Payload-Length": len(payload),
    }
    return format_record(fields | revisit_fields, HTTP_HEADER % len(payload))


def _record_id(page_id: int | None, content_hash: bytes, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{content_hash.hex()}').urn}>"
