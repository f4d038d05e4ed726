"""Per-assessment reports for homework, exams and quizzes. Missing marks in a combined sheet are included as 0."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    lower,
    try_divide,
    unix_micros,
    when,
)

from markloom.course import STANDARD_COURSE, Assessment, Course
from markloom.functions.scoring import zero_if_negligible
from markloom.operators.columns import (
    pivot_max_by_label,
    to_long,
    append_null_row,
    filter_non_empty,
)
from markloom.operators.distributions import kernel_densities, frequency_weighted_mean
from markloom.operators.lines import fit_linear_regressions
from markloom.operators.quantiles import (
    box_outliers,
    box_stats,
    exact_quantiles,
    count_frequencies,
)
from markloom.plans.catalogue import join_catalogue
from markloom.plans.quizzes import (
    TAKER_KEY_COLUMNS,
    filter_course_quiz_rows,
    quiz_attempts,
)
from markloom.plans.sheets import select_student_points
from markloom.workspace import checkpoint

# X-axis ranges of the density charts, in points.
QUIZ_AXIS_RANGE = (0, 20)
HOMEWORK_AXIS_RANGE = (0, 100)
MICROSECONDS_PER_HOUR = 3_600_000_000
# 2**16 HyperLogLog registers give a standard error of 0.4%.
SKETCH_BITS = 16


def _unpivot_points(points: DataFrame) -> DataFrame:
    return points.unpivot("sid", None, "assessment", "points")


def mark_counts(combined: DataFrame, items: Sequence[Assessment]) -> DataFrame:
    """Count mark frequencies per assessment. Pass the result to reports as ``counts`` to avoid rescanning the sheet."""
    return count_frequencies(
        _unpivot_points(select_student_points(combined, items)),
        ["assessment"],
        "points",
    )


def boxes(
    combined: DataFrame,
    catalogue: DataFrame,
    course: Course = STANDARD_COURSE,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return box plot statistics of the points for each assessment, along with its official maximum."""
    counts = mark_counts(combined, course.assessments) if counts is None else counts
    stats = box_stats(counts, ["assessment"], "points", tallied=True)
    stats = stats.withColumnRenamed("n_values", "n_students")
    return join_catalogue(stats, catalogue, course.assessments).drop("category")


def find_outliers(combined: DataFrame, course: Course = STANDARD_COURSE) -> DataFrame:
    """Return the individual marks outside their assessment's box plot fences."""
    return box_outliers(
        _unpivot_points(
            checkpoint(select_student_points(combined, course.assessments))
        ),
        ["assessment"],
        "points",
    )


def densities(
    combined: DataFrame,
    catalogue: DataFrame,
    course: Course = STANDARD_COURSE,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Estimate the kernel density of points per homework and quiz; ``in_view`` flags rows in the chart's axis range."""
    items = course.homeworks + course.quizzes
    counts = mark_counts(combined, items) if counts is None else counts
    series = counts.withColumnsRenamed({"assessment": "series", "points": "value"})
    curves = kernel_densities(series, [item.name for item in items], tallied=True)
    x = col("x")
    is_quiz = col("series").isin([quiz.name for quiz in course.quizzes])
    chart_data = curves.select(
        col("series").alias("assessment"),
        "point_no",
        "x",
        zero_if_negligible(col("density")).alias("density"),
        when(is_quiz, x.between(*QUIZ_AXIS_RANGE))
        .otherwise(x.between(*HOMEWORK_AXIS_RANGE))
        .alias("in_view"),
    )
    return join_catalogue(chart_data, catalogue, items).drop("category")


def means_vs_max(
    combined: DataFrame,
    catalogue: DataFrame,
    course: Course = STANDARD_COURSE,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return each assessment's mean, in points and as a fraction of its official maximum."""
    if counts is None:
        counts = _unpivot_points(
            select_student_points(combined, course.assessments)
        ).withColumn("frequency", lit(1))
    means = counts.groupBy("assessment").agg(
        F.sum("frequency").alias("n_students"),
        frequency_weighted_mean("points").alias("mean_points"),
    )
    means_with_max = join_catalogue(means, catalogue, course.assessments).drop(
        "category"
    )
    return means_with_max.withColumn(
        "share_of_max", try_divide("mean_points", "max_points")
    )


def late_submissions(sheet: DataFrame, course: Course = STANDARD_COURSE) -> DataFrame:
    """Return late submission rates and delays per homework and exam, using each student's earliest submission."""
    deadline_offset_exprs = [
        (unix_micros(F.min(item.time_column)) - unix_micros(lit(item.due_at))).alias(
            item.name
        )
        for item in course.sheet_assessments
    ]
    earliest = (
        filter_non_empty(sheet, ["sid"])
        .groupBy(lower("sid").alias("sid"))
        .agg(*deadline_offset_exprs)
    )
    offsets = append_null_row(earliest).unpivot("sid", None, "assessment", "offset")
    # Clamp on-time submissions to a delay of 0 so that partial aggregation combines them before the shuffle.
    delay = when(col("offset") < 0, 0).otherwise(col("offset")) / MICROSECONDS_PER_HOUR
    delays = count_frequencies(
        offsets.withColumn("hours", delay), ["assessment"], "hours"
    )

    is_late = col("hours") > 0
    frequency = col("frequency")
    medians = exact_quantiles(
        delays.filter(is_late),
        ["assessment"],
        "hours",
        {"median_hours_late": 0.5},
        "frequency",
    )
    counts = delays.groupBy("assessment").agg(
        F.sum(when(isnotnull("hours"), frequency).otherwise(0)).alias("n_submitted"),
        F.sum(when(is_late, frequency).otherwise(0)).alias("n_late"),
        F.max(when(is_late, col("hours"))).alias("max_hours_late"),
    )
    late_rate = try_divide("n_late", "n_submitted").alias("late_rate")
    return counts.join(medians, "assessment", "left").select(
        "assessment",
        "n_submitted",
        "n_late",
        late_rate,
        "median_hours_late",
        "max_hours_late",
    )


def quiz_comparisons(quizzes: DataFrame, course: Course = STANDARD_COURSE) -> DataFrame:
    """Compare each pair of course quizzes using the best grades of the students who took both."""
    best_grade_exprs = pivot_max_by_label(
        "quiz_no", "grade", {quiz.number: quiz.name for quiz in course.quizzes}
    )
    best_grades = (
        quiz_attempts(quizzes, course)
        .groupBy(*TAKER_KEY_COLUMNS)
        .agg(*best_grade_exprs)
    )
    pair_columns = ["quiz_a", "quiz_b", "max_a", "max_b"]
    entries = [
        (*map(lit, (a.number, b.number, a.max_points, b.max_points)), a.name, b.name)
        for a, b in combinations(course.quizzes, 2)
    ]
    grades = to_long(
        best_grades, [], [*pair_columns, "grade_a", "grade_b"], entries
    ).dropna()
    # Cross-multiply to compare the two ratios without rounding error from division.
    scaled_diff = expr("grade_a * bigint(max_b) - grade_b * bigint(max_a)")
    outcomes = {
        "n_better_a": scaled_diff > 0,
        "n_better_b": scaled_diff < 0,
        "n_equal": scaled_diff == 0,
    }
    counts = [count_if(condition).alias(name) for name, condition in outcomes.items()]
    return fit_linear_regressions(
        grades, pair_columns, "grade_a", "grade_b", *counts
    ).selectExpr(
        "quiz_a",
        "quiz_b",
        "n_pairs AS n_students",
        "mean_x / max_a AS mean_ratio_a",
        "mean_y / max_b AS mean_ratio_b",
        *outcomes,
        "correlation",
    )


def approx_quiz_takers(
    quizzes: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Estimate distinct email counts per quiz and overall (``quiz_no`` 0) using HyperLogLog sketches."""
    sketches = (
        filter_non_empty(filter_course_quiz_rows(quizzes, course), ["email"])
        .groupBy("quiz_no")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(lower("email"), SKETCH_BITS).alias("sketch"),
        )
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.withColumn("quiz_no", explode(array("quiz_no", lit(0))))
        .groupBy("quiz_no")
        .agg(F.sum("n_rows").alias("n_rows"), estimate.alias("approx_takers"))
    )
