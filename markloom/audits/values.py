"""Validation of marks, maximum points and roster fields, plus column profiling."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    min_by,
    split,
    struct,
    when,
    zeroifnull,
)

from markloom.course import STANDARD_COURSE, Course
from markloom.functions.keys import remove_whitespace
from markloom.functions.people import is_student_number
from markloom.operators.columns import to_long
from markloom.plans.catalogue import join_catalogue
from markloom.plans.quizzes import filter_course_quiz_rows
from markloom.plans.sheets import unpivot_sheet
from markloom.workspace import literal_table


def find_range_violations(
    sheet: DataFrame, quizzes: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Return marks that have no valid maximum, are negative, or exceed their maximum."""
    quiz_marks = filter_course_quiz_rows(quizzes, course).select(
        "email",
        concat(lit("quiz_"), "quiz_no"),
        "grade",
        lit(list(course.quiz_maxima))[col("quiz_no") - 1],
    )
    marks = (
        unpivot_sheet(sheet, course)
        .withColumnRenamed("sid", "student_key")
        .union(quiz_marks)
    )
    points = col("points")
    max_points = col("max_points")
    violation = (
        when(zeroifnull(max_points) <= 0, "bad_maximum")
        .when(points < 0, "negative")
        .when(points > max_points, "above_maximum")
    )
    return marks.withColumn("problem", violation).dropna(subset="problem")


def max_points_drift(
    sheet: DataFrame, catalogue: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Compare the sheet's maximum points with the official value for each homework and exam."""
    assessments = course.sheet_assessments
    counts = (
        unpivot_sheet(sheet, course)
        .groupBy("assessment", col("max_points").alias("sheet_max"))
        .count()
    )
    # A count of 0 for each assessment keeps it in the report even if the sheet is empty.
    zero_counts = literal_table(
        sheet.sparkSession,
        [(assessment.name, None, 0) for assessment in assessments],
        "assessment string, sheet_max int, count bigint",
    )
    sheet_max = col("sheet_max")
    count = col("count")
    is_mismatch = isnotnull(sheet_max) & ~equal_null(sheet_max, "max_points")
    mode_sort_key = when(isnotnull(sheet_max), struct(-count, sheet_max))
    return (
        join_catalogue(counts.unionByName(zero_counts), catalogue, assessments)
        .groupBy("assessment", col("max_points").alias("official_max"))
        .agg(
            F.sum(when(isnull(sheet_max), count)).alias("n_missing"),
            F.sum(when(is_mismatch, count).otherwise(0)).alias("n_differing"),
            F.count(sheet_max).alias("n_distinct"),
            min_by(sheet_max, mode_sort_key).alias("usual_max"),
            F.min(sheet_max).alias("lowest_max"),
            F.max(sheet_max).alias("highest_max"),
        )
    )


def find_roster_format_violations(roster: DataFrame) -> DataFrame:
    """Return roster rows that violate the registrar's format, listing the invalid fields in ``broken_rules``."""
    rules = {
        "student_number": is_student_number(col("student_number")),
        "full_name": col("full_name").contains(", "),
        "netid": remove_whitespace("netid").rlike(r"\A[A-Za-z]{3}[0-9]{5,}\z"),
        "email_address": remove_whitespace("email_address").rlike(r"\A[^@]+@[^@]+\z"),
        "section_id": isnotnull("section_id"),
    }
    failed_rules = concat_ws(
        ",", *(when(is_valid, None).otherwise(name) for name, is_valid in rules.items())
    )
    return roster.filter(failed_rules != "").withColumn(
        "broken_rules", split(failed_rules, ",")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column of the given tables.

    Columns of the same type are unpivoted and aggregated together. Each column is scanned once, and only its
    distinct values are shuffled, as narrow rows.
    """
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    value_counts = []
    for table, df in tables.items():
        for column_type in dict.fromkeys(dtype for _, dtype in df.dtypes):
            column_names = [name for name, dtype in df.dtypes if dtype == column_type]
            entries = [
                (lit(columns.index((table, name))), name) for name in column_names
            ]
            counts = (
                to_long(df, [], ["column_no", "value"], entries)
                .groupBy("column_no", "value")
                .count()
            )
            value_counts.append(
                counts.select("column_no", isnull("value").alias("missing"), "count")
            )
    column_stats = (
        reduce(DataFrame.unionByName, value_counts)
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("missing"), col("count"))).alias("n_nulls"),
            count_if(~col("missing")).alias("n_distinct"),
        )
    )
    column_lookup = literal_table(
        column_stats.sparkSession,
        [(column_no, *column) for column_no, column in enumerate(columns)],
        "column_no int, source_table string, source_column string",
    )
    return (
        column_lookup.join(column_stats, "column_no", "left")
        .drop("column_no")
        .fillna(0)
    )
