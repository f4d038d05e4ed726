"""Audit queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from markloom.audits import files, keys, values
from markloom.sources.cohort import read_cohort
from markloom.sources.tables import read_table


def duplicate_key_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report duplicate and missing join keys that would fan out or drop student rows."""
    return keys.find_duplicate_keys(read_cohort(spark, tables))


def ungraded_students(spark: SparkSession, tables: str) -> DataFrame:
    """List enrolled students with no grade and the step that excluded them."""
    return keys.ungraded_students(read_cohort(spark, tables))


def orphan_score_keys(spark: SparkSession, tables: str) -> DataFrame:
    """List score keys not in the roster, flagging those that match once whitespace is removed."""
    return keys.find_orphan_keys(read_cohort(spark, tables))


def name_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """List name mismatches between the score sheet and quizzes, which cause quiz marks to be dropped."""
    return keys.name_mismatches(read_cohort(spark, tables))


def mistyped_email_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Pair unmatched quiz emails with every roster email at edit distance 1."""
    return keys.find_mistyped_emails(
        read_table(spark, tables, "roster"), read_table(spark, tables, "quiz_grades")
    )


def student_identity_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster logins by shared email to find students enrolled under multiple identities."""
    return keys.find_identity_clusters(read_table(spark, tables, "roster"))


def score_range_violations(spark: SparkSession, tables: str) -> DataFrame:
    """List marks that are negative, exceed their maximum or have no valid maximum."""
    return values.find_range_violations(
        read_table(spark, tables, "hw_exam_grades"),
        read_table(spark, tables, "quiz_grades"),
    )


def max_points_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the score sheet's maximum points with the official values used by the reports."""
    return values.max_points_drift(
        read_table(spark, tables, "hw_exam_grades"),
        read_table(spark, tables, "assessments"),
    )


def roster_format_check(spark: SparkSession, tables: str) -> DataFrame:
    """List roster rows with an invalid student number, name, login, email or section."""
    return values.find_roster_format_violations(read_table(spark, tables, "roster"))


def source_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows, nulls and distinct values for every column of the three source tables."""
    table_names = ("roster", "hw_exam_grades", "quiz_grades")
    return values.profile_columns(
        {name: read_table(spark, tables, name) for name in table_names}
    )


def ignored_quiz_files(spark: SparkSession, tables: str) -> DataFrame:
    """List files that look like quizzes but are ignored by grading, with their row counts."""
    return files.ignored_quiz_files(
        read_table(spark, tables, "quiz_grades"),
        read_table(spark, tables, "course_files"),
    )
