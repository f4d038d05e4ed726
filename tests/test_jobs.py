"""Tests for batch job outputs and idempotent reruns."""

import csv
import re
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import udf

from markloom import STANDARD_COURSE, Course, grade, load_cohort, read_cohort
from markloom.jobs import (
    course_folders,
    exports,
    final_grades,
    grade_reports,
    synthetic,
)
from markloom.jobs.final_grades import grade_cohort_files
from markloom.jobs.grade_reports import write_grade_reports
from markloom.jobs.regrade import GradeStore
from markloom.operators import skew
from markloom.plain_sql import load_statement
from markloom.sources import csv_files, layout
from markloom.sources.cohort import write_cohort
from markloom.sources.csv_files import write_csv
from markloom.sources.filesystem import InputError
from markloom.sources.tables import SCHEMAS, read_table
from markloom.workspace import literal_table, stage_table
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples, run_sql
from tests.faults import SimulatedCrash, crash_before_commit
from tests.made_up import make_valid_students, upload_row, write_tables


def _read_csv_records(folder):
    """Return the header and records of a folder's CSV part files, read in name order with the ``csv`` module."""
    headers, records = set(), []
    for part_file in sorted(Path(folder).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = map(tuple, csv.reader(file))
        headers.add(header)
        records += rows
    (header,) = headers
    return list(header), records


def _stringify_rows(rows):
    return [tuple("" if value is None else str(value) for value in row) for row in rows]


def test_grading_from_csv_preserves_values(
    spark, awkward_tables, awkward_results, tmp_path
):
    write_cohort(read_cohort(spark, awkward_tables), f"{tmp_path}/in")
    stale_file = tmp_path / "out" / "final_grades" / "part-99999.csv"
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("left by a run that was stopped")
    (tmp_path / "out" / "notes.txt").write_text("not the job's")

    graded_df = grade_cohort_files(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", single_file=True
    )
    assert graded_df.dtypes == awkward_results.dtypes
    assert_same_rows(graded_df.collect(), awkward_results.collect(), tolerance=0)
    assert (
        len(list(stale_file.parent.glob("part-*"))) == 1
        and (tmp_path / "out" / "notes.txt").exists()
    )
    ambiguous = to_tuples(run_sql(awkward_tables, load_statement("ambiguous_students")))
    assert ambiguous and sorted(
        _read_csv_records(tmp_path / "out" / "ambiguous_students")[1]
    ) == sorted(ambiguous)


@pytest.mark.parametrize(
    ("course", "complaint"),
    [
        (Course(quiz_maxima=(9,) * 6), "quiz_6_grades.csv"),
        (Course(exam_maxima=(100,) * 4), "exam_4_max_points"),
    ],
)
def test_missing_input_fails_before_writing(
    spark, cohort_of, tmp_path, course, complaint
):
    write_cohort(cohort_of(**make_valid_students([(1, 1)])), f"{tmp_path}/in")
    with pytest.raises(InputError, match=complaint):
        grade_cohort_files(spark, f"{tmp_path}/in", f"{tmp_path}/out", course)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("mark", "complaint"),
    [("absent", "quiz_2_grades.*absent"), ("7.5", "grade holds 7.5")],
)
def test_invalid_mark_fails_before_writing(spark, cohort_of, tmp_path, mark, complaint):
    write_cohort(cohort_of(**make_valid_students([(1, 1)])), f"{tmp_path}/in")
    # Synthetic part file with a non-integer mark.
    late_part = tmp_path / "in" / "quiz_2_grades.csv" / "part-late.csv"
    late_part.write_text(
        f"Last Name,First Name,Email,Grade\nDoe,Ann,ann1@campus.example,{mark}\n"
    )
    with pytest.raises(InputError, match=complaint):
        grade_cohort_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_grading_parses_roster_and_sheet_once(
    spark, cohort_of, tmp_path, monkeypatch, broadcast_keys
):
    tables = make_valid_students([(1, 1), (0.5, 1)])
    write_cohort(
        cohort_of(**{name: rows * 2 for name, rows in tables.items()}), f"{tmp_path}/in"
    )
    cohort = load_cohort(spark, f"{tmp_path}/in")
    rows_parsed = spark.sparkContext.accumulator(0)
    count_udf = udf(lambda _: rows_parsed.add(1) or True, "boolean")
    roster_df = cohort.roster.filter(count_udf("section_id"))
    sheet_df = cohort.sheet.filter(count_udf("last_name"))
    monkeypatch.setattr(
        final_grades,
        "load_cohort",
        lambda *_: cohort._replace(roster=roster_df, sheet=sheet_df),
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    assert grade_cohort_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 2
    assert rows_parsed.value == 4 + 4
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_grading_ignores_invalid_marks_on_rows_missing_join_keys(
    spark, cohort_of, tmp_path
):
    write_cohort(cohort_of(**make_valid_students([(1, 1)])), f"{tmp_path}/in")
    header, (record,) = _read_csv_records(tmp_path / "in" / layout.SHEET_FILE)
    first_name, last_name, sid, _, *rest = record
    # Synthetic rows with a missing login or name and a non-integer mark.
    incomplete_keys = [(first_name, last_name, ""), ("", last_name, sid), ("", "", "")]
    records = [
        header,
        record,
        *((*key, mark, *rest) for key in incomplete_keys for mark in ("7.5", "absent")),
    ]
    (tmp_path / "in" / layout.SHEET_FILE / "part-late.csv").write_text(
        "\n".join(map(",".join, records))
    )
    graded_df = grade_cohort_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert graded_df.select("sid", "final_grade").collect() == [(sid.lower(), "A")]


@pytest.mark.parametrize(
    ("name", "looked_through"),
    [(' "Ann", \\', False), (None, False), ("An\nn", True), ("An\rn", True)],
)
def test_output_is_scanned_for_line_breaks_only_when_multiline(
    spark, cohort_of, tmp_path, name, looked_through
):
    tables = make_valid_students([(1, 1)])
    for row in tables["hw_exam_grades"] + tables["quiz_grades"]:
        row["first_name"] = name
    write_cohort(cohort_of(**tables), f"{tmp_path}/in")
    with patch.object(
        csv_files, "_first_look", wraps=csv_files._first_look
    ) as scan_spy:
        graded_df = grade_cohort_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert [row.first_name for row in graded_df.collect()] == ([name] if name else [])
    assert (
        any(
            call.args[1] == f"{tmp_path}/out/final_grades"
            for call in scan_spy.call_args_list
        )
        == looked_through
    )


def test_grading_handles_mixed_line_endings_and_logs_unexpected_quiz_files(
    spark, cohort_of, tmp_path, caplog
):
    tables = make_valid_students([(0.9, 1)])
    del tables["quiz_grades"][2]
    write_cohort(cohort_of(**tables), f"{tmp_path}/in")
    assert (
        grade_cohort_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        .first()
        .final_grade
        == "B"
    )

    # Synthetic late-arriving file whose header ends in LF and whose record ends in CRLF.
    late_part = tmp_path / "in" / "quiz_3_grades.csv" / "part-late.csv"
    for part_file in late_part.parent.iterdir():
        part_file.unlink()
    late_part.write_bytes(
        b"Grade,Last Name,First Name,Email\n17,Doe,Ann,ann1@campus.example\r\n"
    )
    unexpected_files = [
        "quiz_01_grades.csv",
        "quiz_6_grades.csv",
        "quiz_makeup_grades.csv",
    ]
    for name in unexpected_files:
        (tmp_path / "in" / name).touch()
    result = grade_cohort_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").first()
    assert (result.quiz_3_grades, result.final_grade) == (17, "A")
    assert str(unexpected_files) in caplog.text


def test_reports_match_sql_and_overwrite_previous_output(
    spark, awkward_tables, awkward_results, tmp_path
):
    write_csv(awkward_results.repartition(3), f"{tmp_path}/results")
    catalogue_df = read_table(spark, awkward_tables, "assessments")
    sizes = write_grade_reports(
        spark, f"{tmp_path}/results", f"{tmp_path}/reports", catalogue_df
    ).collect()
    assert len(sizes) == 12
    for name, n_rows, n_columns in sizes:
        report_df = spark.read.parquet(f"{tmp_path}/reports/{name}")
        assert_matches_sql(report_df, awkward_tables, load_statement(name))
        assert (n_rows, n_columns) == (report_df.count(), len(report_df.columns))

    write_csv(awkward_results.limit(0), f"{tmp_path}/results")
    empty_input_sizes = write_grade_reports(
        spark, f"{tmp_path}/results", f"{tmp_path}/reports"
    ).collect()
    fixed_row_counts = {"component_correlations": 36, "final_on_quiz_regression": 1}
    assert empty_input_sizes == [
        (name, fixed_row_counts.get(name, 0), n_columns) for name, _, n_columns in sizes
    ]


def test_reports_share_result_sheet_scans(spark, cohort_of, tmp_path, monkeypatch):
    write_csv(
        grade(cohort_of(**make_valid_students([(1, 1), (0.5, 0.8), (0.7, 0.2)]))),
        f"{tmp_path}/results",
    )
    rows_read = spark.sparkContext.accumulator(0)
    count_udf = udf(lambda _: rows_read.add(1) or True, "boolean")
    monkeypatch.setattr(
        grade_reports,
        "stage_table",
        lambda *args: stage_table(*args).filter(count_udf("email")),
    )
    write_grade_reports(spark, f"{tmp_path}/results", f"{tmp_path}/reports")
    assert 0 < rows_read.value <= 6 * 3


def test_grades_nested_course_folders_and_quarantines_invalid_input(spark, tmp_path):
    # Synthetic course with no homework and a deliberately malformed third roster line.
    exam_header = ",".join(f"Exam {n},Exam {n} - Max Points" for n in (1, 2, 3))
    files = {
        "roster.csv": 'NetID,Email Address,Section\nA1,A@X,2\n"B2,B@X,1\n',
        "hw_exam_grades.csv": f"SID,First Name,Last Name,{exam_header}\na1,Ann,Doe,7.5,10,10,10,absent,10\n",
        **{
            layout.quiz_file(n): "Last Name,First Name,Email,Grade\nDoe,Ann,a@x,0\n"
            for n in range(1, 6)
        },
    }
    for folder, names in {
        "spring term/algebra": list(files),
        "latin": list(files)[1:],
    }.items():
        (tmp_path / "up loads" / folder).mkdir(parents=True)
        for name in names:
            (tmp_path / "up loads" / folder / name).write_text(files[name])

    grades = course_folders.grade_course_folders(
        spark, f"{tmp_path}/up loads", f"{tmp_path}/out"
    )
    assert_same_rows(
        grades.collect(),
        [("spring term/algebra", "a1", 2, 0.75, 1.0, 0.0, 0.0, 0.0, 0.1375, 14, "F")],
    )
    assert spark.read.parquet(f"{tmp_path}/out/incomplete_folders").collect() == [
        ("latin", ["roster.csv"])
    ]
    assert spark.read.parquet(f"{tmp_path}/out/badly_quoted_lines").collect() == [
        ("spring term/algebra", "roster.csv", 3, '"B2,B@X,1')
    ]


def test_directory_and_table_inputs_match_for_empty_files_and_hidden_paths(
    spark, tmp_path
):
    # Synthetic course whose last quiz file is empty.
    files = {
        "roster.csv": "NetID,Email Address,Section\nA1,A@X,2\n",
        "hw_exam_grades.csv": "SID,First Name,Last Name,Exam 1,Exam 1 - Max Points\na1,Ann,Doe,1,2\n",
        **{
            layout.quiz_file(n): "Last Name,First Name,Email,Grade\nDoe,Ann,a@x,5\n"
            for n in range(1, 5)
        },
        layout.quiz_file(5): "",
    }
    uploads = [
        upload_row(folder, *file)
        for folder in ("_archive", ".old/latin", "greek")
        for file in files.items()
    ]
    uploads.append(upload_row("_unstarted", ".keep", ""))
    for upload in uploads:
        path = tmp_path / "tree" / upload["course_folder"] / upload["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(upload["csv_text"])
    table_path = (
        write_tables(tmp_path / "tables", {"course_files": uploads})
        + "/course_files.parquet"
    )

    table_grades = course_folders.grade_course_folders(
        spark, table_path, f"{tmp_path}/out"
    ).collect()
    directory_grades = course_folders.grade_course_folders(
        spark, f"{tmp_path}/tree", f"{tmp_path}/out"
    ).collect()
    assert len(directory_grades) == 3 and sorted(directory_grades) == sorted(
        table_grades
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/incomplete_folders").first().course_folder
        == "_unstarted"
    )


def test_roster_ingestion_is_idempotent(spark, awkward_tables, tmp_path):
    files_df = read_table(spark, awkward_tables, "course_files")
    for _ in range(2):
        course_folders.ingest_rosters(files_df, str(tmp_path))
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/rosters"),
        awkward_tables,
        load_statement("course_rosters"),
    )
    malformed_lines_sql = (
        f"FROM ({load_statement('badly_quoted_lines')}) WHERE file_name = 'roster.csv'"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/rosters_badly_quoted"),
        awkward_tables,
        malformed_lines_sql,
    )


def test_roster_export_converts_valid_forms_and_rejects_invalid_ones(spark, tmp_path):
    # Synthetic registration forms.
    forms = [
        (1, 1_000_000, "Ann", "Bo", "Doe", "Jr.", None, "", 1),
        (-2, 9_999_999, "ßo", "", " Strauß", None, "", None, None),
        (3, 999_999, "Cy", None, "Poe", "", "given1", "given@x", 2),
        (4, None, "Di", None, "Roe", None, None, None, 2),
        (5, 1_234_567, "", "Bo", "Doe", None, "given2", "given@x", 3),
    ]
    expected = [
        (
            1,
            1_000_000,
            "Doe Jr., Ann Bo",
            "ABD00001",
            "ANN.DOE@CAMPUS.EXAMPLE",
            1,
            True,
        ),
        (
            -2,
            9_999_999,
            " Strauß, ßo",
            "SSX 99998",
            "SSO. STRAUSS@CAMPUS.EXAMPLE",
            None,
            True,
        ),
        (3, 999_999, "Poe, Cy", "GIVEN1", "GIVEN@X", 2, False),
        (4, None, "Roe, Di", "DXR00004", "DI.ROE@CAMPUS.EXAMPLE", 2, False),
        (5, 1_234_567, None, None, None, 3, False),
    ]
    roster_df = exports.export_roster(
        literal_table(spark, forms, SCHEMAS["registrations"]), str(tmp_path)
    )
    assert roster_df.collect() == expected
    header, records = _read_csv_records(tmp_path / "roster.csv")
    assert header == ["ID", "Name", "NetID", "Email Address", "Section"]
    assert records == _stringify_rows(entry[1:-1] for entry in expected[:2])
    rejection_reasons = {
        record[0]: record[-1]
        for record in _read_csv_records(tmp_path / "rejected_forms")[1]
    }
    assert rejection_reasons == {
        "3": "bad_student_number",
        "4": "bad_student_number",
        "5": "missing_name",
    }


def test_score_sheet_export_is_globally_sorted_and_complete(
    spark, awkward_tables, as_on_a_cluster, tmp_path
):
    sheet_df = read_table(spark, awkward_tables, "hw_exam_grades")
    numbered_rows = exports.export_score_sheet(
        sheet_df.select(sorted(sheet_df.columns)), str(tmp_path)
    ).collect()
    header, records = _read_csv_records(tmp_path / "hw_exam_grades.csv")
    assert len(list(tmp_path.glob("hw_exam_grades.csv/part-*"))) > 1
    assert header[:4] == ["First Name", "Last Name", "SID", "Homework 1"]
    assert header[30:34] == [
        "Homework 10",
        "Homework 10 - Max Points",
        "Homework 10 - Submission Time",
        "Exam 1",
    ]
    assert [record[:3] for record in records] == _stringify_rows(
        row[1:] for row in sorted(numbered_rows)
    )

    parsers = [str] * 3 + [int, int, datetime.fromisoformat] * 13
    actual = [
        tuple(parse(text) if text else None for parse, text in zip(parsers, record))
        for record in records
    ]
    expected = [
        (first or None, last or None, sid or None, *values)
        for sid, first, last, *values in to_tuples(sheet_df)
    ]
    assert Counter(actual) == Counter(expected)


def test_quiz_export_is_complete_and_deterministically_shuffled(
    spark, awkward_tables, as_on_a_cluster, tmp_path
):
    quizzes_df = read_table(spark, awkward_tables, "quiz_grades")
    (tmp_path / "quizzes" / "quiz_7_grades.csv").mkdir(parents=True)
    exported = sorted(exports.export_quiz_files(quizzes_df, str(tmp_path)).collect())
    expected = [
        (int(match[1]), row.last_name, row.first_name, row.email, row.grade)
        for row in quizzes_df.collect()
        if (match := re.fullmatch(r"quiz_([1-9]\d?\d?)_grades\.csv", row.file_name))
    ]
    assert_same_rows([(row.quiz_no, *row[2:]) for row in exported], expected)

    folders = {
        int(path.name.split("_")[1]): path for path in tmp_path.glob("quizzes/quiz_*")
    }
    assert set(folders) == {1, 2, 3, 4, 5, 6, 999}
    for quiz_no, folder in folders.items():
        rows = [row for row in exported if row.quiz_no == quiz_no]
        assert [row.row_no for row in rows] == list(range(1, len(rows) + 1))
        assert _read_csv_records(folder) == (
            ["Last Name", "First Name", "Email", "Grade"],
            _stringify_rows(row[2:] for row in rows),
        )
        input_positions = [expected.index((quiz_no, *row[2:])) for row in rows]
        assert abs(np.corrcoef(input_positions, range(len(rows)))[0, 1]) < 0.3
    assert (
        sorted(
            exports.export_quiz_files(
                quizzes_df.repartition(3), str(tmp_path)
            ).collect()
        )
        == exported
    )


def test_generated_students_are_uniform_independent_and_deterministic(
    spark, awkward_tables
):
    names_df = read_table(spark, awkward_tables, "registrations")
    students = sorted(synthetic.generate_students(names_df, 4_000).collect())
    assert [student.student_no for student in students] == list(range(1, 4_001))
    first_names = {row.first_name for row in names_df.collect() if row.first_name}
    assert {student.first_name for student in students} == first_names
    assert {student.middle_name for student in students} == first_names | {None}
    assert np.mean(
        [student.middle_name is None for student in students]
    ) == pytest.approx(0.5, abs=0.04)

    samples = np.array(
        [
            [s.section_number, *s.homework_points, *s.exam_points, *s.quiz_points]
            for s in students
        ]
    )
    min_values = np.array(
        [1, 48, 48, 48, 60, 42, 54, 30, 42, 36, 36, 60, 60, 60, 4, 6, 6, 5, 4]
    )
    max_values = np.array(
        [3, *(item.max_points for item in STANDARD_COURSE.assessments)]
    )
    np.testing.assert_equal(
        [samples.min(axis=0), samples.max(axis=0)], [min_values, max_values]
    )
    np.testing.assert_allclose(
        (samples.mean(axis=0) - min_values) / (max_values - min_values), 0.5, atol=0.03
    )
    np.testing.assert_allclose(
        np.corrcoef(samples.T), np.eye(len(min_values)), atol=0.08
    )

    assert (
        sorted(synthetic.generate_students(names_df.repartition(3), 50).collect())
        == students[:50]
    )
    assert (
        sorted(synthetic.generate_students(names_df, 50, seed=2).collect())
        != students[:50]
    )


def test_injected_faults_drop_students_and_marks_at_configured_rate(spark, tmp_path):
    synthetic.write_synthetic_cohort(
        synthetic.generate_names(spark), 1_000, str(tmp_path), faulty_percent=20
    )
    marks = [
        row.homework_1
        for row in grade(load_cohort(spark, str(tmp_path)))
        .select("homework_1")
        .collect()
    ]
    assert len(marks) == pytest.approx(800, abs=50)
    assert marks.count(0) == pytest.approx(160, abs=50)


def test_empty_names_table_generates_students_with_null_names(spark, empty_tables):
    students_df = synthetic.generate_students(
        read_table(spark, empty_tables, "registrations"), 3
    )
    assert (
        students_df.select("first_name", "middle_name", "last_name").collect()
        == [(None, None, None)] * 3
    )


def test_incremental_regrade_with_crash_recovery_matches_single_run(
    spark, awkward_tables, awkward_results, tmp_path
):
    corrections_df = read_table(spark, awkward_tables, "sheet_corrections")
    sheet_df = read_table(spark, awkward_tables, "hw_exam_grades")
    store = GradeStore(spark, str(tmp_path))
    store.create(awkward_results)
    store.apply(corrections_df.filter("correction_id >= 100"), sheet_df)
    grades_before_crash = store.grades().collect()
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        store.apply(corrections_df.filter("correction_id < 200"), sheet_df)

    reopened_store = GradeStore(spark, str(tmp_path))
    assert_same_rows(reopened_store.grades().collect(), grades_before_crash)
    reopened_store.create(awkward_results)
    reopened_store.apply(corrections_df.filter("correction_id < 200"), sheet_df)
    assert_matches_sql(
        reopened_store.grades(), awkward_tables, load_statement("regraded_students")
    )
    assert_matches_sql(
        reopened_store.rejected(),
        awkward_tables,
        load_statement("rejected_corrections"),
    )

    reopened_store.apply(corrections_df, sheet_df)
    assert spark.read.parquet(str(max((tmp_path / "grades").iterdir()))).isEmpty()
