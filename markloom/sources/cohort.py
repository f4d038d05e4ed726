"""Read the grading inputs (roster, score sheet and quizzes) from tables or CSV files, and write them as CSV."""

import logging
import re
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    get,
    lit,
    raise_error,
    transform,
    when,
)
from pyspark.sql.types import DoubleType

from markloom.course import STANDARD_COURSE, Course
from markloom.functions.keys import roster_key
from markloom.operators.columns import columns_by_name
from markloom.sources import layout
from markloom.sources.csv_files import CsvSource, load_csv, with_headers, write_csv
from markloom.sources.filesystem import InputError, list_names
from markloom.sources.tables import read_table
from markloom.trace import NO_TRACE, Trace
from markloom.workspace import run_concurrently

log = logging.getLogger(__name__)

ROSTER_KEY_SCHEMA = "netid string, email_address string, section_id bigint"


class Cohort(NamedTuple):
    """The raw records of one course."""

    roster: DataFrame
    """``netid, email_address, section_id``"""
    sheet: DataFrame
    """``sid, first_name, last_name`` and the points and maximum of each homework and exam"""
    quizzes: DataFrame
    """``file_name, email, first_name, last_name, grade``: the union of all quiz files"""


def read_cohort(spark: SparkSession, tables_dir: str) -> Cohort:
    """Read a cohort from a folder of Parquet tables."""
    return Cohort(
        *(
            read_table(spark, tables_dir, name)
            for name in ("roster", "hw_exam_grades", "quiz_grades")
        )
    )


def load_cohort(
    spark: SparkSession, folder: str, course: Course = STANDARD_COURSE
) -> Cohort:
    """Load a cohort from a folder of CSV files. Raises `InputError` if a required file or column is missing.

    Quiz files outside the course or with non-standard names such as ``quiz_01_grades.csv`` are skipped with a warning.
    """
    present = set(list_names(spark, folder))
    required = set(layout.required_files(course))
    if missing := sorted(required - present):
        raise InputError(f"{folder} lacks the required files {missing}.")
    if skipped := sorted(
        name
        for name in present - required
        if re.fullmatch(layout.LOOSE_QUIZ_FILE_PATTERN, name)
    ):
        log.warning(
            "%s holds the quiz files %s, which the course does not count.",
            folder,
            skipped,
        )

    roster_path = f"{folder}/{layout.ROSTER_FILE}"
    sheet_path = f"{folder}/{layout.SHEET_FILE}"
    mark_cols = [
        name
        for item in course.sheet_assessments
        for name in (item.name, item.max_column)
    ]
    load_tasks = [
        partial(
            load_csv,
            spark,
            roster_path,
            schema=ROSTER_KEY_SCHEMA,
            aliases=layout.ROSTER_HEADERS,
        ),
        partial(
            load_score_sheet,
            spark,
            sheet_path,
            course.fractional_points,
            required=mark_cols,
        ),
        partial(
            load_quiz_files,
            spark,
            folder,
            course.quiz_numbers,
            course.fractional_points,
        ),
    ]
    return Cohort(*run_concurrently(spark, load_tasks))


def load_roster(
    spark: SparkSession,
    path: str,
    schema: str | None = ROSTER_KEY_SCHEMA,
    trace: Trace = NO_TRACE,
) -> DataFrame:
    """Load ``section_id, email, netid`` from a roster file and normalise the keys. ``schema=None`` infers the types."""
    call = trace.call("roster", path=path, schema=schema)
    source = CsvSource(spark, path, layout.ROSTER_HEADERS)
    source.require(["netid", "email_address", "section_id"])
    records = source.read(schema)
    raw_cols = columns_by_name(records)
    cleaned_cols = raw_cols | {"netid": roster_key("netid")}
    call.select("read", records, raw_cols)
    call.select("netid_cleaned", records, cleaned_cols)
    roster = call.select(
        "email_added", records, cleaned_cols | {"email": roster_key("email_address")}
    )
    return roster.select("section_id", "email", "netid")


def load_score_sheet(
    spark: SparkSession,
    path: str,
    fractional_points: bool = False,
    required: Sequence[str] = (),
    trace: Trace = NO_TRACE,
) -> DataFrame:
    """Load a wide score sheet and drop its submission columns. Column order is names and sid, marks, then the rest."""
    call = trace.call(
        "sheet", path=path, fractional_points=fractional_points, required=required
    )
    source = CsvSource(spark, path)
    id_cols = list(layout.SHEET_IDENTITY_HEADERS.values())
    mark_cols = layout.mark_columns(source.columns)
    source.require([*required, *id_cols])
    other_cols = [
        name
        for name in source.columns
        if name not in id_cols + mark_cols and "submission" not in name
    ]
    records = source.read_as_headed(dict.fromkeys(mark_cols, DoubleType()))
    raw_cols = columns_by_name(records)
    normalised = dict(zip(source.columns, raw_cols.values()))
    call.select("read", records, raw_cols)
    call.select("headers_normalised", records, normalised)
    sheet = call.select(
        "submissions_dropped",
        records,
        {c: normalised[c] for c in id_cols + mark_cols + other_cols},
    )
    return sheet if fractional_points else _with_integer_marks(sheet, mark_cols)


def find_quiz_files(spark: SparkSession, folder: str) -> list[int]:
    """Return the quiz numbers of the ``quiz_n_grades.csv`` files in a folder, in ascending order."""
    matches = (
        re.fullmatch(layout.QUIZ_FILE_PATTERN, name)
        for name in list_names(spark, folder)
    )
    return sorted(int(match[1]) for match in matches if match)


def read_quiz_files(
    spark: SparkSession,
    folder: str,
    numbers: Sequence[int],
    fractional_points: bool = False,
) -> dict[int, DataFrame]:
    """Read ``email``, names and ``grade`` from each requested quiz file, keyed by quiz number."""
    if not numbers:
        raise InputError(f"{folder} holds no quiz files.")

    def read_quiz(number: int) -> DataFrame:
        source = CsvSource(spark, f"{folder}/{layout.quiz_file(number)}")
        df = source.read(
            "email string, first_name string, last_name string, grade double"
        )
        return (
            df
            if fractional_points
            else df.withColumn("grade", _cast_points_to_int(col("grade"), lit("grade")))
        )

    return dict(
        zip(
            numbers,
            run_concurrently(spark, [partial(read_quiz, number) for number in numbers]),
        )
    )


def load_quiz_files(
    spark: SparkSession,
    folder: str,
    numbers: Sequence[int],
    fractional_points: bool = False,
) -> DataFrame:
    """Union the DataFrames from `read_quiz_files`, adding each row's source ``file_name``."""
    quiz_dfs = read_quiz_files(spark, folder, numbers, fractional_points)
    tagged_dfs = [
        df.withColumn("file_name", lit(layout.quiz_file(number)))
        for number, df in quiz_dfs.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def _cast_points_to_int(mark: Column, column_name: Column) -> Column:
    """Cast to int, accepting ``80.0`` as spreadsheets export it, but raising on ``7.5`` rather than truncating."""
    error_message = format_string(
        "%s holds %s, but the course has no fractional points", column_name, mark
    )
    return when(mark != mark.cast("int"), raise_error(error_message)).otherwise(
        mark.cast("int")
    )


def _with_integer_marks(sheet: DataFrame, mark_cols: list[str]) -> DataFrame:
    if not mark_cols:
        return sheet
    # Validate all marks in one array transform. Per-column checks would generate code too long for the JVM to compile.
    int_marks = transform(
        array(*mark_cols),
        lambda mark, index: _cast_points_to_int(mark, lit(mark_cols)[index]),
    )
    unpacked_cols = {name: get("_marks", index) for index, name in enumerate(mark_cols)}
    return (
        sheet.withColumn("_marks", int_marks).withColumns(unpacked_cols).drop("_marks")
    )


def write_roster(roster: DataFrame, folder: str) -> None:
    write_csv(
        with_headers(roster, layout.ROSTER_HEADERS), f"{folder}/{layout.ROSTER_FILE}"
    )


def write_score_sheet(sheet: DataFrame, folder: str) -> None:
    write_csv(
        with_headers(sheet, layout.sheet_headers(sheet.columns)),
        f"{folder}/{layout.SHEET_FILE}",
    )


def write_quiz_files(
    quizzes: DataFrame, folder: str, course: Course = STANDARD_COURSE
) -> None:
    """Write one CSV for each quiz of the course, even if it has no rows."""

    def write_quiz(file_name: str) -> None:
        df = quizzes.filter(col("file_name") == file_name)
        write_csv(with_headers(df, layout.QUIZ_HEADERS), f"{folder}/{file_name}")

    run_concurrently(
        quizzes.sparkSession,
        [partial(write_quiz, layout.quiz_file(n)) for n in course.quiz_numbers],
    )


def write_cohort(cohort: Cohort, folder: str, course: Course = STANDARD_COURSE) -> None:
    """Write the files that `load_cohort` reads."""
    write_tasks = [
        partial(write_score_sheet, cohort.sheet, folder),
        partial(write_roster, cohort.roster, folder),
        partial(write_quiz_files, cohort.quizzes, folder, course),
    ]
    run_concurrently(cohort.roster.sparkSession, write_tasks)
