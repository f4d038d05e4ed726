"""Test key normalisation and CSV parsing against Python reference implementations. All malformed input is synthetic."""

import itertools
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from markloom.functions import csv_text, keys
from markloom.plain_sql import load_statement
from markloom.registry import QUERIES
from markloom.uploads import records
from markloom.uploads.inspection import infer_schemas
from markloom.workspace import literal_table
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples

# State machine for parsing one CSV line: state -> character -> next state. A missing transition is a parse error.
STATE_TRANSITIONS = {
    "start": {'"': "quoted", ",": "start", "other": "bare"},
    "bare": {",": "start", "other": "bare"},
    "quoted": {'"': "closed", ",": "quoted", "other": "quoted"},
    "closed": {'"': "quoted", ",": "start"},
}


def _parse_fields(line):
    """Parse a CSV line into fields, character by character. Return None if the quoting is malformed."""
    state, fields = "start", [""]
    for character in line:
        previous_state = state
        state = STATE_TRANSITIONS[state].get(
            character if character in '",' else "other"
        )
        if state is None:
            return None
        if state == "start":
            fields.append("")
        elif state == "bare" or (state == "quoted" and previous_state != "start"):
            fields[-1] += character
    return None if state == "quoted" else fields


def _parse_records(text):
    lines = [
        (line_no, _parse_fields(line))
        for line_no, line in enumerate(text.replace("\r\n", "\n").split("\n"), 1)
        if line
    ]
    if not lines or lines[0][1] is None:
        return
    n_columns = len(lines[0][1])
    for line_no, fields in lines[1:]:
        if fields is None:
            yield line_no, "bad_quoting", None
        else:
            status = (
                "short"
                if len(fields) < n_columns
                else "long" if len(fields) > n_columns else "ok"
            )
            yield line_no, status, [
                field or None for field in (fields + [""] * n_columns)[:n_columns]
            ]


def _files(spark, texts):
    rows = [(str(index), "upload.csv", text) for index, text in enumerate(texts)]
    return literal_table(
        spark, rows, "course_folder string, file_name string, csv_text string"
    )


def _apply_to_texts(spark, function, texts):
    return dict(
        to_tuples(
            literal_table(spark, zip(texts), "text string").select(
                "text", function(col("text"))
            )
        )
    )


def test_parser_matches_reference_on_all_short_inputs(spark):
    suffixes = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product('a,"\r\n', repeat=length)
    ]
    csv_body = "\n".join("".join(chars) for chars in itertools.product('a,"', repeat=8))
    texts = [
        *suffixes,
        *(f"x,y\n{suffix}" for suffix in suffixes),
        f"x,y,z\n{csv_body}",
    ]
    expected = [
        (str(index), "upload.csv", *record)
        for index, text in enumerate(texts)
        for record in _parse_records(text)
    ]
    assert_same_rows(
        to_tuples(records.parse_all_records(_files(spark, texts))), expected
    )


def test_large_file_parsing_is_distributed_across_partitions(spark):
    parsed_df = records.parse_all_records(
        _files(spark, ["n\n" + "\n".join(map(str, range(2, 50_000)))])
    )
    rows = to_tuples(parsed_df.select("line_no", "field_values", spark_partition_id()))
    assert sorted(row[:2] for row in rows) == [
        (line_no, [str(line_no)]) for line_no in range(2, 50_000)
    ]
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 2


@pytest.mark.parametrize(
    "name", ["csv_schema_inference", "course_row_alignment", "course_grade_summary"]
)
def test_block_boundaries_do_not_affect_results(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(records, "LINES_PER_BLOCK", 2)
    assert_matches_sql(
        QUERIES[name](spark, awkward_tables), awkward_tables, load_statement(name)
    )


def test_schema_inference_picks_narrowest_compatible_type(spark):
    timestamp = "2019-09-04 21:13:02-07:00"
    cases = [
        (["-2147483648", "2147483647", "0" * 30], "int"),
        (["1", "2147483648"], "bigint"),
        (["-9223372036854775809"], "double"),
        (["1", "80.0"], "double"),
        ([timestamp, "2019-09-04 21:13:02 -0700"], "timestamp"),
        ([timestamp, "1"], "string"),
        (["1", " 2"], "string"),
        (["+1"], "string"),
        (["\N{ARABIC-INDIC DIGIT ONE}"], "string"),
        ([], "string"),
    ]
    inferred_df = infer_schemas(
        _files(spark, ["\n".join(["header", *values]) for values, _ in cases])
    )
    expected = [
        (str(index), data_type, len(values), 0)
        for index, (values, data_type) in enumerate(cases)
    ]
    assert_same_rows(
        inferred_df.select(
            "course_folder", "inferred_type", "n_values", "n_nulls"
        ).collect(),
        expected,
    )


def test_parses_only_valid_timestamps_with_utc_offset(spark):
    noon = datetime(2020, 2, 29, 12, tzinfo=UTC)
    valid = [
        "2020-02-29 05:00:00-07:00",
        "2020-02-29 05:00:00 -0700",
        "2020-03-01 06:00:00+1800",
    ]
    invalid = [
        "2019-02-29 12:00:00+00:00",
        "2020-02-29 24:00:00+00:00",
        "2020-02-29 12:00:60+00:00",
        "2020-02-29 12:00:00+18:01",
        "2020-02-29 12:00:00+00:60",
        "2020-02-29 12:00:00",
        "2020-02-29 12:00:00+00:00 ",
    ]
    assert _apply_to_texts(
        spark, csv_text.to_instant, valid + invalid
    ) == dict.fromkeys(valid, noon) | dict.fromkeys(invalid)


def test_key_normalisation_removes_only_ascii_whitespace_and_uses_full_case_mappings(
    spark,
):
    fragments = [
        "",
        "a",
        "ß",
        "İ",
        "ı",
        "ﬁ",
        "ΐ",
        "ǅ",
        "σ",
        "ς",
        " ",
        "\v\f",
        "\N{NO-BREAK SPACE}",
        "\x85",
        "\x1c",
    ]
    texts = {"".join(parts) for parts in itertools.product(fragments, repeat=3)}
    upper_keys = {
        text: text.translate(dict.fromkeys(b" \t\n\v\f\r")).upper() or None
        for text in texts
    }
    assert _apply_to_texts(spark, keys.roster_key, texts) == upper_keys
    assert _apply_to_texts(spark, keys.match_key, texts) == {
        text: key and key.lower() for text, key in upper_keys.items()
    }
