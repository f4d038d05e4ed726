"""Entry points that run the jobs on a folder of Parquet tables. ``output`` defaults to a new shared folder."""

from pyspark.sql import DataFrame, SparkSession

from markloom.jobs import course_folders, exports, regrade
from markloom.jobs.grade_history import write_grade_history
from markloom.jobs.report_cards import explode_card_items, write_report_cards
from markloom.jobs.synthetic import write_synthetic_cohort
from markloom.plans.matching import build_combined_sheet
from markloom.plans.queries import result_sheet
from markloom.sources.cohort import read_cohort
from markloom.sources.tables import read_table
from markloom.workspace import resolve_output_folder


def course_folders_grading_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Grade every uploaded course from its own files and write the results."""
    output = resolve_output_folder(spark, output, "course-grades")
    return course_folders.grade_course_folders(
        spark, f"{tables}/course_files.parquet", output
    )


def course_roster_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded rosters into one typed table with normalized keys."""
    output = resolve_output_folder(spark, output, "rosters")
    return course_folders.ingest_rosters(
        read_table(spark, tables, "course_files"), output
    )


def course_sheet_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded score sheets, whose column counts may vary, into one typed long-format table."""
    output = resolve_output_folder(spark, output, "sheets")
    return course_folders.ingest_sheets(
        read_table(spark, tables, "course_files"), output
    )


def course_quiz_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded quiz files into one typed table."""
    output = resolve_output_folder(spark, output, "quizzes")
    return course_folders.ingest_quizzes(
        read_table(spark, tables, "course_files"), output
    )


def roster_export_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Convert registrations to roster entries and write the roster file."""
    output = resolve_output_folder(spark, output, "roster-export")
    return exports.export_roster(read_table(spark, tables, "registrations"), output)


def score_sheet_export_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the wide score sheet as CSV, sorted by name."""
    output = resolve_output_folder(spark, output, "sheet-export")
    return exports.export_score_sheet(
        read_table(spark, tables, "hw_exam_grades"), output
    )


def quiz_files_export_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write one CSV per quiz, each in a deterministic shuffled order."""
    output = resolve_output_folder(spark, output, "quiz-export")
    return exports.export_quiz_files(read_table(spark, tables, "quiz_grades"), output)


def synthetic_cohort_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a synthetic cohort the same size as the roster, with names sampled from the registrations."""
    output = resolve_output_folder(spark, output, "synthetic-cohort")
    size = read_table(spark, tables, "roster").count()
    return write_synthetic_cohort(
        read_table(spark, tables, "registrations"), size, output
    )


def regrade_upsert_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge the correction log into the grades table, creating the table first if needed. Idempotent."""
    store = regrade.GradeStore(spark, resolve_output_folder(spark, output, "regrade"))
    if not store.exists():
        store.create(result_sheet(spark, tables))
    store.apply(
        read_table(spark, tables, "sheet_corrections"),
        read_table(spark, tables, "hw_exam_grades"),
    )
    return store.grades()


def rejected_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Return the corrections that regrading would reject, with the reason, so markers know which to resubmit."""
    cohort = read_cohort(spark, tables)
    return regrade.rejected_corrections(
        read_table(spark, tables, "sheet_corrections"),
        build_combined_sheet(cohort),
        cohort.sheet,
    )


def grade_history_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Replay the correction log and write a versioned history of every student's grade."""
    output = resolve_output_folder(spark, output, "grade-history")
    students = build_combined_sheet(read_cohort(spark, tables))
    corrections = read_table(spark, tables, "sheet_corrections")
    return write_grade_history(students, corrections, output)


def report_cards_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write every student's marks and final score, each with the section's mean and the student's ranks."""
    output = resolve_output_folder(spark, output, "report-cards")
    return explode_card_items(write_report_cards(result_sheet(spark, tables), output))
