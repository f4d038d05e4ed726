"""Grading queries that run on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from markloom.course import STANDARD_COURSE
from markloom.plans import (
    alternatives,
    catalogue,
    corrections,
    enrolment,
    matching,
    quizzes,
    scoring,
    sheets,
)
from markloom.plans.grading import GradingRun, grade
from markloom.plans.step_traces import trace_scoring_steps
from markloom.sources.cohort import read_cohort
from markloom.sources.tables import read_table
from markloom.workspace import checkpoint, resolve_output_folder, save_table


def result_sheet(spark: SparkSession, tables: str) -> DataFrame:
    """Return each student's marks, scores and letter grade, the input to the reports and models."""
    return grade(read_cohort(spark, tables))


def combined_student_sheet(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return one row per student with numeric nulls filled, and write the excluded ambiguous sids to ``output``."""
    matched = checkpoint(
        matching.match_students(
            matching.prepare_strict_sources(read_cohort(spark, tables))
        )
    )
    _write_side_output(
        matching.find_ambiguous_sids(matched), output, "ambiguous_students"
    )
    return matching.drop_ambiguous(matched)


def ambiguous_students(spark: SparkSession, tables: str) -> DataFrame:
    """Return the sids excluded from grading because their duplicate rows conflict."""
    return matching.find_ambiguous_sids(
        matching.match_students(
            matching.prepare_strict_sources(read_cohort(spark, tables))
        )
    )


def roster_sheet_join(spark: SparkSession, tables: str) -> DataFrame:
    """Join the score sheet to the roster on login, adding the section and email of every matching roster row."""
    return matching.join_roster_and_sheet(
        read_table(spark, tables, "roster"), read_table(spark, tables, "hw_exam_grades")
    )


def exam_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sheet row's exam scores as fractions of the maximum points."""
    scored = scoring.with_exam_scores(read_table(spark, tables, "hw_exam_grades"))
    return scored.select("sid", *STANDARD_COURSE.exam_scores)


def homework_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sheet row's homework score by total points and by average, and the higher of the two."""
    sheet = read_table(spark, tables, "hw_exam_grades")
    sums = scoring.homework_sums(sheet.columns)
    scored = scoring.with_homework_scores(sheet).withColumns(sums)
    return scored.select(
        "sid", *sums, "total_homework", "average_homework", "homework_score"
    )


def quiz_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each quiz taker's score by total points and by mean ratio, and the higher of the two."""
    scored = scoring.with_quiz_scores(
        quizzes.best_grades_by_taker(read_table(spark, tables, "quiz_grades"))
    )
    return scored.select(
        *quizzes.TAKER_KEY_COLUMNS, "total_quizzes", "average_quiz_scores", "quiz_score"
    )


def letter_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Return each student's component scores, final score, rounded-up percentage and letter grade."""
    score_columns = [
        *STANDARD_COURSE.exam_scores,
        "homework_score",
        "quiz_score",
        "final_score",
    ]
    return result_sheet(spark, tables).select(
        "sid", "section_id", *score_columns, "ceiling_score", "final_grade"
    )


def grading_stage_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows at each grading stage to show where students are dropped or duplicated."""
    return GradingRun(read_cohort(spark, tables), trace=True).stage_sizes()


def scoring_step_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Return each student's intermediate scoring values to explain how the letter grade was derived."""
    return trace_scoring_steps(
        matching.build_combined_sheet(read_cohort(spark, tables))
    )


def homework_average_rule_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Show whose letter grade changes if the homework average is the mean of per-homework ratios."""
    return alternatives.homework_average_effect(result_sheet(spark, tables))


def policy_grade_transitions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the letter grade transitions under each proposed policy, and write invalid policies to ``output``."""
    policies = read_table(spark, tables, "grading_policies")
    _write_side_output(
        alternatives.find_invalid_policies(policies), output, "invalid_policies"
    )
    return alternatives.policy_transitions(result_sheet(spark, tables), policies)


def grades_matched_by_email(spark: SparkSession, tables: str) -> DataFrame:
    """Grade with uniformly normalized join keys and names ignored, showing which students this recovers."""
    return alternatives.grades_by_email(read_cohort(spark, tables))


def catalogue_category_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each student's score for every category defined in the catalogue."""
    combined = matching.build_combined_sheet(read_cohort(spark, tables))
    return catalogue.category_scores(combined, read_table(spark, tables, "assessments"))


def max_points_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the maximum points per category and overall."""
    return catalogue.max_points_totals(read_table(spark, tables, "assessments"))


def quiz_attempt_history(spark: SparkSession, tables: str) -> DataFrame:
    """Number each student's quiz attempts in order and flag the one used for grading."""
    return quizzes.attempt_history(read_table(spark, tables, "quiz_grades"))


def scores_long(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the wide score sheet to one row per sheet row and assessment."""
    return sheets.scores_long(
        read_table(spark, tables, "hw_exam_grades"),
        read_table(spark, tables, "assessments"),
    )


def blank_score_sheet(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per enrolled student and homework or exam, with its maximum points and due time."""
    return sheets.build_blank_sheet(
        read_table(spark, tables, "roster"), read_table(spark, tables, "assessments")
    )


def corrected_score_sheet(spark: SparkSession, tables: str) -> DataFrame:
    """Return the score sheet's names and points with the correction log applied."""
    return corrections.apply_corrections(
        read_table(spark, tables, "hw_exam_grades"),
        read_table(spark, tables, "sheet_corrections"),
    )


def roster_with_registrations(spark: SparkSession, tables: str) -> DataFrame:
    """Union the roster with new registrations, flagging those already enrolled."""
    return enrolment.roster_with_registrations(
        read_table(spark, tables, "roster"), read_table(spark, tables, "registrations")
    )


def _write_side_output(rows: DataFrame, output: str | None, name: str) -> None:
    save_table(rows, f"{resolve_output_folder(rows.sparkSession, output, name)}/{name}")
