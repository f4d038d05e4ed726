"""Normalise WARC archives for random access and read them in parallel.

An archive compressed as a single gzip stream is not splittable. Normalisation decompresses it once, writes each
record as a separate gzip member, and lists the members in a sidecar index. Any record can then be fetched by
offset, and one large archive can be read by many tasks.

Tasks stream files through Arrow filesystems, one record at a time. Output is written to a temporary file and renamed
on completion, so a failed or retried task never leaves a partial file at the final path.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, from_json, sort_array, struct

from markloom.llm.blocks import Columns, map_partitions
from markloom.llm.warc_records import (
    READ_BYTES,
    CorruptArchiveError,
    Record,
    parse_records,
)
from markloom.operators.skew import repartition_for_parallelism
from markloom.sources.filesystem import resolve_arrow_path, qualify_path
from markloom.workspace import stage_table

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "offset bigint, length bigint, record_type string, record_id string, target_uri string"
# Gzip members that start in the same byte range of this size are fetched together.
RANGE_BYTES = 4 << 20
# Flush a batch of records or index lines once it reaches this size.
BATCH_BYTES = 4 << 20
GZIP_MAGIC = b"\x1f\x8b"


def normalise_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite the archive at each ``path`` into ``folder``, with one gzip member per record and a sidecar index.

    Runs eagerly and returns one row per archive: ``source``, output ``path``, number of ``records`` and any corruption
    error in ``damage``. Input may be single-stream gzip, multi-member gzip or uncompressed; record bytes are preserved.
    A corrupt archive is rewritten up to its last complete record, and an empty input produces an empty archive.
    Paths are deduplicated, null paths and other columns are ignored, and a missing file raises an error.
    """
    output_dir = qualify_path(archives.sparkSession, folder)

    def normalise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for source in _iter_first_column(batches):
            # Append a hash of the source path, since archives in different directories may share a name.
            name = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
            path = f"{output_dir}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
            yield [
                [value]
                for value in (source, path, *_normalise_archive(source, path, level))
            ]

    sources = repartition_for_parallelism(
        archives.select("path").dropna(), ["path"]
    ).distinct()
    schema = "source string, path string, records bigint, damage string"
    return stage_table(
        map_partitions(sources, normalise_partition, schema), "normalised-archives"
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Read the sidecar indexes of normalised archives, returning ``path`` and the `INDEX_SCHEMA` columns."""

    def read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in _iter_first_column(batches):
            with _open_archive(path + INDEX_SUFFIX) as index:
                while lines := index.readlines(BATCH_BYTES):
                    yield [path] * len(lines), lines

    lines = map_partitions(
        repartition_for_parallelism(
            archives.select("path").dropna(), ["path"]
        ).distinct(),
        read_index_lines,
        "path string, line string",
    )
    return lines.select("path", from_json("line", INDEX_SCHEMA).alias("entry")).select(
        "path", "entry.*"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch records for any subset of index entries as ``path``, ``offset``, header ``fields`` and ``payload``."""
    member = struct("offset", "length")
    ranges = index.select(
        "path", expr(f"offset DIV {RANGE_BYTES} AS range"), member.alias("member")
    )
    members_by_range = (
        repartition_for_parallelism(ranges, ["path", "range"])
        .groupBy("path", "range")
        .agg(sort_array(collect_set("member")))
    )

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for path, offset, record in _fetch_members(batches):
            rows.append((path, offset, record.fields, record.payload))
            buffered_bytes += len(record.header) + len(record.block)
            if buffered_bytes >= BATCH_BYTES:
                yield list(zip(*rows))
                rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    schema = "path string, offset bigint, fields map<string, string>, payload binary"
    return map_partitions(members_by_range.drop("range"), fetch_records, schema)


@contextmanager
def create_whole(path: str) -> Iterator[BinaryIO]:
    """Open a hidden temporary file, unique to this attempt, and rename it to ``path`` once the write succeeds."""
    filesystem, location = resolve_arrow_path(path)
    folder = posixpath.dirname(location)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=READ_BYTES
        ) as stream:
            yield stream
        filesystem.move(temp_path, location)
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)


def _normalise_archive(source: str, path: str, level: int) -> tuple[int, str | None]:
    n_records = 0
    with _open_archive(source) as raw, create_whole(
        path + INDEX_SUFFIX
    ) as index, create_whole(path) as archive:
        decompressed = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2).startswith(GZIP_MAGIC)
            else raw
        )
        try:
            for n_records, record in enumerate(parse_records(decompressed), 1):
                member = gzip.compress(record.to_bytes(), level, mtime=0)
                index.write(_format_index_line(record, archive.tell(), len(member)))
                archive.write(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            return n_records, str(error)
    return n_records, None


def _format_index_line(record: Record, offset: int, length: int) -> bytes:
    entry = {
        "offset": offset,
        "length": length,
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "target_uri": record.fields.get("warc-target-uri"),
    }
    return json.dumps(entry).encode() + b"\n"


def _fetch_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, Record]]:
    for paths, member_lists in (batch.columns for batch in batches):
        for path, members in zip(paths.to_pylist(), member_lists):
            with _open_archive(path) as archive:
                for offset, length in zip(
                    *(column.to_pylist() for column in members.values.flatten())
                ):
                    archive.seek(offset)
                    yield path, offset, next(
                        parse_records(io.BytesIO(gzip.decompress(archive.read(length))))
                    )


def _iter_first_column(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (value for batch in batches for value in batch[0].to_pylist())


def _open_archive(path: str) -> io.BufferedReader:
    filesystem, location = resolve_arrow_path(path)
    return io.BufferedReader(filesystem.open_input_file(location), READ_BYTES)
