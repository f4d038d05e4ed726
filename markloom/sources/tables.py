"""Schemas and readers for the raw Parquet tables, each a ``<name>.parquet`` file or folder in the tables folder."""

from pyspark.sql import DataFrame, SparkSession

from markloom.course import STANDARD_COURSE

_SHEET_CELLS_SCHEMA = ", ".join(
    f"{assessment.name} int, {assessment.max_column} int, {assessment.time_column} timestamp"
    for assessment in STANDARD_COURSE.sheet_assessments
)

SCHEMAS = {
    "roster": "student_number bigint, full_name string, netid string, email_address string, section_id bigint",
    "hw_exam_grades": f"sid string, first_name string, last_name string, {_SHEET_CELLS_SCHEMA}",
    "quiz_grades": (
        "email string, last_name string, first_name string, grade int, file_name string, "
        "delivered_at timestamp"
    ),
    "sheet_corrections": (
        "correction_id bigint, sid string, target_column string, new_points int, new_text string, "
        "changed_at timestamp, logged_at timestamp, reason string"
    ),
    "registrations": (
        "registration_id bigint, student_number bigint, first_name string, middle_name string, "
        "last_name string, modifier string, netid string, email string, section_id bigint"
    ),
    "course_files": "course_folder string, file_name string, modified_at timestamp, csv_text string",
    "assessments": "assessment string, category string, max_points int",
    "grading_policies": (
        "policy_name string, exam_1_pct int, exam_2_pct int, exam_3_pct int, quiz_pct int, "
        "homework_pct int, a_min int, b_min int, c_min int, d_min int"
    ),
}


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables}/{name}.parquet")


def stream_table(
    spark: SparkSession, tables: str, name: str, max_files_per_trigger: int = 1_000
) -> DataFrame:
    """Read the table as a stream that picks up new Parquet files as they arrive."""
    # The file stream source accepts a single file only via a glob; the braces form one that matches just this table.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{tables}/{{{name}.parquet}}")
    )
