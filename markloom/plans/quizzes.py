"""Aggregate quiz file rows into one row per quiz taker."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    expr,
    greatest,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from markloom.course import STANDARD_COURSE, Course, quiz_column
from markloom.functions.keys import empty_to_null
from markloom.operators.columns import (
    columns_by_name,
    pivot_max_by_label,
    filter_non_empty,
)
from markloom.operators.ranking import max_of, running_totals, sum_of
from markloom.operators.skew import repeat_rows
from markloom.sources.cohort import find_quiz_files, read_quiz_files
from markloom.sources.layout import quiz_file
from markloom.trace import NO_TRACE, Call, Trace

NAME_COLUMNS = ("first_name", "last_name")
# Quiz files have no login column, so quiz takers are keyed by email and exact names.
TAKER_KEY_COLUMNS = ("email", *NAME_COLUMNS)


def filter_quiz_rows(quizzes: DataFrame, quiz_numbers: Sequence[int]) -> DataFrame:
    """Keep only the rows from the given quizzes' files and add ``quiz_no``."""
    quiz_no_by_file = {quiz_file(quiz_no): quiz_no for quiz_no in quiz_numbers}
    when_clauses = " ".join(
        f"WHEN '{file_name}' THEN {quiz_no}"
        for file_name, quiz_no in quiz_no_by_file.items()
    )
    filtered = quizzes.filter(col("file_name").isin(*quiz_no_by_file))
    return filtered.withColumn("quiz_no", expr(f"CASE file_name {when_clauses} END"))


def filter_course_quiz_rows(
    quizzes: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Apply `filter_quiz_rows` for the course's graded quizzes."""
    return filter_quiz_rows(quizzes, course.quiz_numbers)


def quiz_attempts(quizzes: DataFrame, course: Course = STANDARD_COURSE) -> DataFrame:
    """Return the rows of `filter_course_quiz_rows` that have a complete taker key, with the email lowercased."""
    return filter_non_empty(
        filter_course_quiz_rows(quizzes, course), TAKER_KEY_COLUMNS
    ).withColumn("email", lower("email"))


def max_grade_aggregates(quiz_numbers: Sequence[int]) -> list[Column]:
    """Build aggregate expressions that pivot attempts into one maximum grade column per quiz."""
    return pivot_max_by_label(
        "quiz_no", "grade", {quiz_no: quiz_column(quiz_no) for quiz_no in quiz_numbers}
    )


def aggregate_best_grades(
    attempts: DataFrame, taker_keys: Sequence[str], course: Course = STANDARD_COURSE
) -> DataFrame:
    """Return one row per taker with the highest grade in each quiz, or 0 if missed. Supports streaming input."""
    return (
        attempts.groupBy(*taker_keys)
        .agg(*max_grade_aggregates(course.quiz_numbers))
        .fillna(0)
    )


def best_grades_by_taker(
    quizzes: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Apply `aggregate_best_grades`, grouping by email, first name and last name."""
    return aggregate_best_grades(
        quiz_attempts(quizzes, course), TAKER_KEY_COLUMNS, course
    )


def load_quiz_sheet(
    spark: SparkSession,
    folder: str,
    fractional_points: bool = False,
    trace: Trace = NO_TRACE,
) -> DataFrame:
    """Load a folder's quiz files and apply `build_quiz_sheet`, giving one grade column per ``quiz_n_grades.csv``."""
    quiz_dfs, calls = [], {}
    for quiz_no, df in read_quiz_files(
        spark, folder, find_quiz_files(spark, folder), fractional_points
    ).items():
        call = calls[quiz_no] = trace.call(
            f"quiz_{quiz_no}", folder=folder, fractional_points=fractional_points
        )
        raw_columns = columns_by_name(df)
        key_columns = {name: raw_columns[name] for name in TAKER_KEY_COLUMNS} | {
            "email": lower("email")
        }
        call.select("read", df, raw_columns)
        call.select("email_lowered", df, raw_columns | key_columns)
        quiz_dfs.append(
            call.select(
                "grade_renamed",
                df,
                key_columns | {quiz_column(quiz_no): raw_columns["grade"]},
            )
        )
    return (
        _build_traced_quiz_sheet(quiz_dfs, calls)
        if trace.enabled
        else build_quiz_sheet(quiz_dfs)
    )


def _build_traced_quiz_sheet(
    quiz_dfs: Sequence[DataFrame], calls: Mapping[int, Call]
) -> DataFrame:
    """Run `build_quiz_sheet` and record the cumulative result after each quiz as that quiz's ``merged`` step.

    The files are merged only once. Each intermediate result is derived from the full sheet by selecting the grade
    columns of the files so far and filtering to the takers who appear in any of them.
    """
    # The merge takes each column's maximum, so negating the file index preserves a taker's first file.
    sheet = build_quiz_sheet(
        [df.withColumn("_first_file", lit(-index)) for index, df in enumerate(quiz_dfs)]
    )
    columns = list(TAKER_KEY_COLUMNS)
    for index, (quiz_no, call) in enumerate(calls.items()):
        columns.append(quiz_column(quiz_no))
        call.select(
            "merged",
            sheet,
            {name: col(name) for name in columns},
            col("_first_file") >= -index,
        )
    return sheet.select(columns)


def build_quiz_sheet(quiz_dfs: Sequence[DataFrame]) -> DataFrame:
    """Merge per-quiz DataFrames (taker key and one grade column) like a full outer join, but in a single shuffle.

    Missed quizzes stay null, and repeated attempts keep the highest grade. A row with a missing email or name
    matches nothing and remains a separate row.
    """
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), quiz_dfs)
    grade_columns = [name for name in df.columns if name not in TAKER_KEY_COLUMNS]
    has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in TAKER_KEY_COLUMNS))
    fallback_key = when(has_null_key, struct(*grade_columns)).alias("_loose_row")
    copy_count = greatest(count_if(has_null_key), lit(1)).alias("_copies")
    grouped = df.withColumns(
        {name: empty_to_null(name) for name in TAKER_KEY_COLUMNS}
    ).groupBy(*TAKER_KEY_COLUMNS, fallback_key)
    merged = grouped.agg(
        *(F.max(name).alias(name) for name in grade_columns), copy_count
    )
    return repeat_rows(merged, "_copies").drop("_loose_row", "copy_no")


def attempt_history(quizzes: DataFrame, course: Course = STANDARD_COURSE) -> DataFrame:
    """Number each taker's attempts at a quiz in delivery order, and flag the first with the highest grade."""
    grade = col("grade")
    history = running_totals(
        quiz_attempts(quizzes, course).select(
            *TAKER_KEY_COLUMNS, "quiz_no", "delivered_at", "grade"
        ),
        group=[*TAKER_KEY_COLUMNS, "quiz_no"],
        order=["delivered_at", grade.asc_nulls_first()],
        measures={"attempts": sum_of(lit(1)), "best": max_of(grade)},
    )
    is_first_best = equal_null(grade, "best_overall") & ~equal_null(
        grade, "best_before"
    )
    return history.select(
        *TAKER_KEY_COLUMNS,
        "quiz_no",
        (zeroifnull("attempts_before") + 1).alias("attempt_no"),
        "delivered_at",
        "grade",
        greatest("best_before", grade).alias("best_so_far"),
        is_first_best.alias("counted"),
    )
