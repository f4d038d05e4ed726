"""Ingest and grade uploaded course folders. Invalid input is quarantined and does not fail the job."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from markloom.course import STANDARD_COURSE, Course
from markloom.sources.layout import required_files
from markloom.sources.uploaded import read_uploads
from markloom.uploads import ingest
from markloom.uploads.grading import grade_courses, find_incomplete_folders
from markloom.uploads.records import badly_quoted_lines, filter_files_by_name
from markloom.workspace import run_concurrently, save_table


def grade_course_folders(
    spark: SparkSession,
    uploads_path: str,
    output_folder: str,
    course: Course = STANDARD_COURSE,
) -> DataFrame:
    """Write ``course_grades``, ``incomplete_folders`` and ``badly_quoted_lines``. Returns the grades as stored.

    ``uploads`` is a location that `read_uploads` accepts.
    """
    files = read_uploads(spark, uploads_path)
    tables = {
        "course_grades": grade_courses(files, course),
        "incomplete_folders": find_incomplete_folders(files, course),
        "badly_quoted_lines": badly_quoted_lines(
            filter_files_by_name(files, *required_files(course))
        ),
    }
    return _save_all(tables, output_folder)["course_grades"]


def ingest_rosters(files: DataFrame, output_folder: str) -> DataFrame:
    """Write all courses' roster records as the typed table ``rosters``."""
    return _ingest(
        "rosters",
        ingest.parse_roster_rows(files),
        ingest.filter_roster_files(files),
        output_folder,
    )


def ingest_sheets(files: DataFrame, output_folder: str) -> DataFrame:
    """Write all courses' homework and exam marks as the typed, long-format table ``sheets``."""
    return _ingest(
        "sheets",
        ingest.parse_sheet_rows(files),
        ingest.filter_sheet_files(files),
        output_folder,
    )


def ingest_quizzes(files: DataFrame, output_folder: str) -> DataFrame:
    """Write all courses' quiz records as the typed table ``quizzes``."""
    return _ingest(
        "quizzes",
        ingest.parse_quiz_rows(files),
        ingest.filter_quiz_files(files),
        output_folder,
    )


def _ingest(
    table_name: str, df: DataFrame, files: DataFrame, output_folder: str
) -> DataFrame:
    return _save_all(
        {table_name: df, f"{table_name}_badly_quoted": badly_quoted_lines(files)},
        output_folder,
    )[table_name]


def _save_all(
    tables: Mapping[str, DataFrame], output_folder: str
) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(save_table, df, f"{output_folder}/{name}")
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))
