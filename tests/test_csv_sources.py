"""Tests for reading and writing CSV files. All people and malformed files are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat_ws, spark_partition_id, upper

from markloom.plans.enrolment import mailing_list_rules
from markloom.plans.quizzes import load_quiz_sheet
from markloom.sources.cohort import load_roster, load_score_sheet
from markloom.sources.csv_files import load_csv, pad_part_numbers, write_csv
from markloom.sources.filesystem import InputError
from markloom.sources.layout import ROSTER_HEADERS
from markloom.workspace import literal_table
from tests.comparison import assert_same_rows
from tests.made_up import EDGE_CASE_NAMES


@pytest.fixture
def file_of(tmp_path):
    def write_file(text, name="input.csv"):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write_file


def test_column_rules_are_applied_sequentially(spark, file_of):
    rules = {
        "name": upper("name"),
        "age": col("age") + 5,
        "label": concat_ws(" ", "name", "age"),
    }
    loaded_df = load_csv(spark, file_of("Name,Age\nAnn,25\nBo,30\n"), rules)
    assert loaded_df.dtypes == [("name", "string"), ("age", "int"), ("label", "string")]
    assert loaded_df.collect() == [("ANN", 30, "ANN 30"), ("BO", 35, "BO 35")]


@pytest.mark.parametrize("inferred", [False, True])
def test_roster_join_keys_are_normalized(spark, file_of, inferred):
    path = file_of(
        "\N{BYTE ORDER MARK}ID,Name,NetID,Email Address,Section\r\n"
        '1,"Doe \\, ""A""", a\tb1 ,Strauß@x,2\r\n2,Roe, ,,\r\n'
    )
    roster_df = load_roster(spark, path, None) if inferred else load_roster(spark, path)
    assert roster_df.collect() == [(2, "STRAUSS@X", "AB1"), (None, None, None)]


def test_score_sheet_resolves_columns_by_header_and_drops_submission_columns(
    spark, file_of
):
    path = file_of(
        "Homework 10,sid,SUBMISSION Date,Homework 2 - Max Points,Homework 2,Last Name,First Name,Note No.\n"
        "80.0,a1,2019-01-01,90,, Doe ,Ann,7\n"
    )
    assert list(load_score_sheet(spark, path).first().asDict().items()) == [
        ("first_name", "Ann"),
        ("last_name", " Doe "),
        ("sid", "a1"),
        ("homework_2", None),
        ("homework_2_max_points", 90),
        ("homework_10", 80),
        ("note_no.", "7"),
    ]


def test_fractional_points_are_never_truncated(spark, file_of):
    path = file_of("First Name,Last Name,SID,Exam 1\nAnn,Doe,a1,7.5\n")
    assert load_score_sheet(spark, path, fractional_points=True).first().exam_1 == 7.5
    with pytest.raises(PySparkException, match="exam_1 holds 7.5"):
        load_score_sheet(spark, path).collect()


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("First Name,Last Name,SID,Exam 1,EXAM_1\n", "same column name"),
        ("First Name,Last Name,Exam 1\n", r"lacks the columns \['sid'\]"),
        ("\n\n", "has no header"),
    ],
)
def test_invalid_header_raises_descriptive_error(spark, file_of, text, complaint):
    with pytest.raises(InputError, match=complaint):
        load_score_sheet(spark, file_of(text))


def test_each_quiz_file_becomes_a_column(spark, file_of, tmp_path):
    file_of(
        "Last Name,First Name,Email,Grade\nDoe,Ann,ANN@x,5\nDoe,Ann,ann@x,7\nRoe,,bo@x,1\n",
        "quiz_2_grades.csv",
    )
    file_of(
        "grade,email,first name,last name\n9,ann@x,Ann,Doe\n3,cy@x,Cy,Poe\n2,bo@x,,Roe\n",
        "quiz_10_grades.csv",
    )
    file_of("not a quiz", "quiz_03_grades.csv")
    quiz_df = load_quiz_sheet(spark, str(tmp_path))
    assert quiz_df.columns == [
        "email",
        "first_name",
        "last_name",
        "quiz_2_grades",
        "quiz_10_grades",
    ]
    assert_same_rows(
        quiz_df.collect(),
        [
            ("ann@x", "Ann", "Doe", 7, 9),
            ("cy@x", "Cy", "Poe", None, 3),
            ("bo@x", None, "Roe", 1, None),
            ("bo@x", None, "Roe", None, 2),
        ],
    )


def test_folder_without_quiz_files_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="no quiz files"):
        load_quiz_sheet(spark, str(tmp_path))


@pytest.mark.parametrize("line_breaks", [False, True])
@pytest.mark.parametrize("bytes_per_task", ["2048", "128m"])
def test_csv_round_trip_preserves_values(
    spark, tmp_path, as_on_a_cluster, settings, bytes_per_task, line_breaks
):
    texts = [
        *EDGE_CASE_NAMES,
        "\0",
        "\0a\0",
        "\N{BYTE ORDER MARK}",
        "long" * 2_000,
        '\n"\n \n,"",\r\n' * 300,
    ]
    names = [name for name in texts if line_breaks or name.splitlines() == [name]]
    rows = [(name, 0.1 * i, name) for i, name in enumerate([*names, None] * 5)]
    schema = "first string, score double, last string"
    path = str(tmp_path / "rows")
    write_csv(literal_table(spark, rows, schema), path, single_file=True)
    settings({"spark.sql.files.maxPartitionBytes": bytes_per_task})

    loaded_df = load_csv(spark, path, schema=schema)
    assert_same_rows(loaded_df.collect(), rows, tolerance=0)
    if bytes_per_task == "2048":
        assert loaded_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("note", ["plain", "two\r\nlines"])
@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
@pytest.mark.parametrize("bytes_per_task", ["16", "128m"])
def test_handles_mixed_line_endings_and_blank_lines(
    spark, file_of, settings, bytes_per_task, header_end, note
):
    settings({"spark.sql.files.maxPartitionBytes": bytes_per_task})
    text = f'\N{BYTE ORDER MARK}Note,N,SID{header_end}"{note}",1,a\r\n\r\n  \n5\'10",2,b\n\n,3,"c"\r\n\t\r\n,4,d\r,5,e'
    assert_same_rows(
        load_csv(spark, file_of(text)).collect(),
        [
            (note, 1, "a"),
            ("5'10\"", 2, "b"),
            (None, 3, "c"),
            (None, 4, "d"),
            (None, 5, "e"),
        ],
    )


def test_unclosed_quote_raises_input_error(spark, file_of):
    with pytest.raises(InputError, match="never closed"):
        load_csv(spark, file_of('Name,SID\n"Doe,a\nRoe,b\n'))


def test_multiline_part_files_require_matching_headers(spark, file_of, tmp_path):
    file_of('Name,SID\n"Doe\nJr.",a\n', "part-1.csv")
    file_of("SID,Name\nb,Roe\n", "part-2.csv")
    with pytest.raises(InputError, match="different headers"):
        load_csv(spark, str(tmp_path))


def test_mailing_list_rules_are_applied_sequentially(spark, file_of):
    path = file_of(
        'Name,NetID,Email Address\n" Strauß, Ann\t ",a 1, Strauß@X\n,, \n,, \n'
    )
    assert load_csv(
        spark, path, mailing_list_rules(), aliases=ROSTER_HEADERS
    ).collect() == [
        (
            "STRAUSS, ANN\t",
            "A1",
            " Strauß@X",
            "strauss@x",
            "STRAUSS, ANN\t <strauss@x>",
        ),
        *[(None, None, " ", "", None)] * 2,
    ]


def test_zero_padded_part_files_sort_in_numeric_order(spark, tmp_path):
    part_numbers = [
        (9, 0),
        (10_001, 999),
        (10_001, 1_000),
        (99_999, 0),
        (100_000, 0),
        (1_000_000, 0),
    ]
    for position, (task_id, file_index) in enumerate(part_numbers):
        (tmp_path / f"part-{task_id:05d}-0b1c-c123-c{file_index:03d}.csv").write_text(
            str(position)
        )
    pad_part_numbers(spark, str(tmp_path))
    assert [int(part.read_text()) for part in sorted(tmp_path.iterdir())] == list(
        range(len(part_numbers))
    )
