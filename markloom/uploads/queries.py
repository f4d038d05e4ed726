"""Queries over the uploaded courses, run against a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from markloom.sources.tables import read_table
from markloom.uploads import grading, ingest, inspection, records


def csv_records(spark: SparkSession, tables: str) -> DataFrame:
    """Parse every uploaded CSV line into fields, with a status of ok, short, long or badly quoted."""
    return records.parse_all_records(read_table(spark, tables, "course_files"))


def badly_quoted_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return every uploaded CSV line, including headers, whose quoting must be fixed before it can be loaded."""
    return records.badly_quoted_lines(
        records.filter_csv_files(read_table(spark, tables, "course_files"))
    )


def csv_schema_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the column types of every uploaded CSV file, to detect marks that would not load as numbers."""
    return inspection.infer_schemas(read_table(spark, tables, "course_files"))


def sheet_header_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Classify score sheet headers by role, flagging duplicate names and unpaired points or max points columns."""
    return inspection.audit_sheet_headers(read_table(spark, tables, "course_files"))


def course_folder_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """List each course's input files and whether it is complete enough to grade."""
    return inspection.folder_inventory(read_table(spark, tables, "course_files"))


def course_row_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each course's roster and score sheet rows match by position."""
    return ingest.check_row_alignment(read_table(spark, tables, "course_files"))


def course_grade_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise letter grade counts and final scores for each uploaded course."""
    return grading.summarise_courses(
        grading.grade_courses(read_table(spark, tables, "course_files"))
    )
