"""Detect files that appear to contain marks but are ignored by grading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, when

from markloom.course import STANDARD_COURSE, Course
from markloom.sources import layout
from markloom.uploads.records import FILE_KEY_COLUMNS, parse_all_records


def ignored_quiz_files(
    quizzes: DataFrame, uploads: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Return row counts for files in either input that have "quiz" in their name but are not course quiz files."""
    file_name = col("file_name")
    is_ignored = file_name.rlike("(?i)quiz") & ~file_name.isin(
        *map(layout.quiz_file, course.quiz_numbers)
    )
    name_kind = (
        when(isnotnull(layout.quiz_number(file_name)), "extra_quiz")
        .when(file_name.rlike(rf"\A{layout.LOOSE_QUIZ_FILE_PATTERN}\z"), "loose_name")
        .otherwise("other_name")
    )
    quiz_rows = quizzes.filter(is_ignored).selectExpr(
        "'quiz_grades'", "''", "file_name", "0"
    )
    # Add one row with a null line_no per upload, so empty files are still reported, with a count of 0.
    ignored_uploads = uploads.filter(is_ignored)
    upload_rows = (
        parse_all_records(ignored_uploads)
        .select(*FILE_KEY_COLUMNS, "line_no")
        .unionByName(
            ignored_uploads.select(*FILE_KEY_COLUMNS), allowMissingColumns=True
        )
    )
    ignored_rows = upload_rows.selectExpr("'course_files' AS source_table", "*").union(
        quiz_rows
    )
    row_counts = ignored_rows.groupBy("source_table", *FILE_KEY_COLUMNS).agg(
        count("line_no").alias("n_rows")
    )
    return row_counts.select(
        "source_table", *FILE_KEY_COLUMNS, name_kind.alias("name_kind"), "n_rows"
    )
