"""Streaming queries that process all available data in a folder of Parquet tables and then stop.

Rerunning a query with the same ``output`` resumes from its checkpoint. Without one, it starts in a new shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from markloom.sources.tables import read_table, stream_table
from markloom.streaming.corrections import (
    LiveDailyCorrectionCounts,
    LiveLatestCorrections,
)
from markloom.streaming.quizzes import LiveFinalGrades, LiveSectionQuizMeans
from markloom.streaming.uploads import LiveCourseGrades, LiveFolderReadiness
from markloom.workspace import resolve_output_folder


def stream_final_grades(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update final grades as quiz results arrive."""
    output = resolve_output_folder(spark, output, "live-final-grades")
    roster = read_table(spark, tables, "roster")
    sheet = read_table(spark, tables, "hw_exam_grades")
    return LiveFinalGrades(
        stream_table(spark, tables, "quiz_grades"), roster, sheet, output
    ).catch_up()


def stream_section_quiz_means(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update the grade count, mean, min and max per section and quiz as quiz results arrive."""
    output = resolve_output_folder(spark, output, "live-section-means")
    roster = read_table(spark, tables, "roster")
    return LiveSectionQuizMeans(
        stream_table(spark, tables, "quiz_grades"), roster, output
    ).catch_up()


def stream_latest_corrections(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track the latest correction for each sheet cell as log records arrive."""
    output = resolve_output_folder(spark, output, "live-corrections")
    return LiveLatestCorrections(
        stream_table(spark, tables, "sheet_corrections"), output
    ).catch_up()


def stream_daily_correction_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count corrections per day and sheet column as they arrive, to help detect grading problems."""
    output = resolve_output_folder(spark, output, "live-correction-counts")
    return LiveDailyCorrectionCounts(
        stream_table(spark, tables, "sheet_corrections"), output
    ).catch_up()


def stream_course_folder_readiness(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track uploads and report when each course has all the files required for grading."""
    output = resolve_output_folder(spark, output, "live-readiness")
    return LiveFolderReadiness(
        stream_table(spark, tables, "course_files"), output
    ).catch_up()


def stream_course_grades(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Grade each course exactly once, as soon as its last required file has arrived."""
    output = resolve_output_folder(spark, output, "live-course-grades")
    return LiveCourseGrades(
        stream_table(spark, tables, "course_files"), output
    ).catch_up()
