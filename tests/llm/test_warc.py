"""Tests that WARC normalisation preserves records byte for byte. All pages and deliberately corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import random
from pathlib import Path

import pytest

from markloom.llm import warc
from markloom.llm.corpus import SCHEMAS
from markloom.llm.page_archives import describe_pages, write_pages
from markloom.llm.warc import create_whole, normalise_archives, read_index, read_records
from markloom.llm.warc_records import CorruptArchiveError, format_record, parse_records
from markloom.workspace import literal_table
from tests.comparison import assert_same_rows
from tests.llm.made_up_corpus import with_conflicting_columns

BLOCKS = [b"", b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"]
BLOCKS += [random.Random(seed).randbytes(3_000) for seed in range(30)]
RECORDS = [
    format_record({"WARC-Type": "resource", "WARC-Record-ID": i}, block)
    for i, block in enumerate(BLOCKS)
]


def _read_gzip_members(path):
    """Return the decompressed gzip member for each index entry, asserting that the index covers the archive without gaps."""
    archive = Path(path.removeprefix("file:"))
    entries = map(
        json.loads, Path(f"{archive}{warc.INDEX_SUFFIX}").read_text().splitlines()
    )
    members = [
        archive.read_bytes()[entry["offset"] :][: entry["length"]] for entry in entries
    ]
    assert b"".join(members) == archive.read_bytes()
    return list(map(gzip.decompress, members))


def test_writes_one_indexed_gzip_member_per_record(spark, tmp_path, monkeypatch):
    warc_bytes = b"".join(RECORDS)
    contents = {
        "monolithic": gzip.compress(warc_bytes),
        "arbitrary members %20": gzip.compress(warc_bytes[:1_234])
        + gzip.compress(warc_bytes[1_234:]),
        "plain": warc_bytes,
        "empty": b"",
        "cut short": gzip.compress(warc_bytes)[:50_000],
        "no archive": b"plain text\n",
    }
    sources = {name: tmp_path / name / "crawl.warc.gz" for name in contents}
    for name, source in sources.items():
        source.parent.mkdir()
        source.write_bytes(contents[name])
    paths_df = literal_table(
        spark,
        zip([*map(str, sources.values()), str(sources["plain"]), None]),
        "path string",
    )
    archives_df = normalise_archives(
        with_conflicting_columns(paths_df), f"{tmp_path}/out put"
    )

    results = {Path(row.source).parent.name: row for row in archives_df.collect()}
    assert archives_df.count() == len(contents)
    assert {name for name, row in results.items() if row.damage} == {
        "cut short",
        "no archive",
    }
    assert [results[name].records for name in list(contents)[:4]] == [32, 32, 32, 0]
    assert 10 < results["cut short"].records < 32
    for row in results.values():
        assert _read_gzip_members(row.path) == RECORDS[: row.records]

    monkeypatch.setattr(warc, "RANGE_BYTES", 10_000)
    odd_entries_df = read_index(
        archives_df.filter("source LIKE '%monolithic%'")
    ).filter("int(record_id) % 2 = 1")
    fetched = sorted(
        read_records(odd_entries_df)
        .selectExpr("offset", "payload", "spark_partition_id()")
        .collect()
    )
    assert [row.payload for row in fetched] == BLOCKS[1::2] and len(
        {row[2] for row in fetched}
    ) > 1


@pytest.mark.parametrize(
    "damaged",
    [
        b"WARC/1.0\r\nContent-Length: 9",
        b"WARC/1.0\r\n\r\n",
        b"WARC/1.0\r\nContent-Length: 99999999999999\r\n\r\nshort",
    ],
)
def test_incomplete_record_raises_corrupt_archive_error(damaged):
    with pytest.raises(CorruptArchiveError):
        list(parse_records(io.BytesIO(damaged)))


def test_parses_case_insensitive_field_names_and_folded_values():
    (record,) = parse_records(
        io.BytesIO(
            b"WARC/1.0\r\nNote: one\r\n\ttwo\r\ncontent-length:2\r\n\r\nab\r\n\r\n"
        )
    )
    assert (record.fields["note"], record.payload) == ("one two", b"ab")


def test_failed_atomic_write_preserves_existing_file(tmp_path):
    (tmp_path / "archive").write_bytes(b"whole")
    with pytest.raises(InterruptedError), create_whole(
        str(tmp_path / "archive")
    ) as file:
        file.write(b"half")
        raise InterruptedError
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


def _round_trip(spark, rows, output_dir):
    pages_df = with_conflicting_columns(
        literal_table(spark, rows, SCHEMAS["pages"]).coalesce(3)
    )
    archives_df = normalise_archives(
        write_pages(pages_df, f"{output_dir}/whole"), f"{output_dir}/seekable"
    )
    return describe_pages(read_records(read_index(archives_df))).collect()


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, tmp_path):
    long_page = "<p>é\N{GRINNING FACE}\r\n\r\n" * 200_000
    cases = [
        ((7, "http://a.example/", "same"), "revisit", 0, "http://a.example/"),
        (
            (0, "u:é x\r\nPage-ID: 9", "same"),
            "response",
            None,
            "u:%C3%A9%20x%0D%0APage-ID:%209",
        ),
        ((None, "", "same"), "revisit", 0, "about:blank"),
        ((-3, None, None), "response", None, "about:blank"),
        ((4, "u:4", ""), "revisit", -3, "u:4"),
        ((5, "u:5", long_page), "response", None, "u:5"),
        *[((6, "u:6", "twice"), "response", None, "u:6")] * 2,
    ]
    expected = []
    for (page_id, _, html), *expected_fields in cases:
        payload = (html or "").encode()
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *expected_fields,
            )
        )
    assert_same_rows(
        _round_trip(spark, [case[0] for case in cases], tmp_path), expected
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert _round_trip(spark, [], tmp_path) == []
