"""Reports that list individual students."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    least,
    lit,
    regr_slope,
    row_number,
    try_divide,
    when,
)

from markloom.course import FAILING_GRADE, STANDARD_COURSE, Course
from markloom.functions.draws import random_rank
from markloom.functions.scoring import letter_grade, zero_if_negligible
from markloom.operators.columns import to_long
from markloom.operators.ranking import top_k_per_group
from markloom.plans.scoring import filter_graded


def find_failing_students(results: DataFrame) -> DataFrame:
    """Return students with a failing grade and their contact details. Ungraded students are excluded."""
    return results.filter(col("final_grade") == FAILING_GRADE).select(
        "sid",
        "first_name",
        "last_name",
        "email",
        "section_id",
        "final_score",
        "ceiling_score",
    )


def find_borderline_students(
    results: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Return students whose grade was raised by rounding up, or who are one percentage point below the next grade."""
    final_grade = col("final_grade")
    floor_grade = letter_grade(floor(col("final_score") * 100), course.bands)
    extra_point_grade = letter_grade(col("ceiling_score") + 1, course.bands)
    is_raised_by_rounding = floor_grade != final_grade
    return results.filter(
        is_raised_by_rounding | (extra_point_grade != final_grade)
    ).select(
        "sid",
        "section_id",
        "final_score",
        "final_grade",
        when(is_raised_by_rounding, "lifted_by_rounding")
        .otherwise("one_point_short")
        .alias("situation"),
        when(is_raised_by_rounding, floor_grade)
        .otherwise(extra_point_grade)
        .alias("neighbouring_grade"),
    )


def preview(results: DataFrame, n_rows: int = 20) -> DataFrame:
    """Return the first ``n_rows`` rows, ordered by ``sid`` for deterministic output."""
    columns = [
        "sid",
        "first_name",
        "last_name",
        "section_id",
        "final_score",
        "ceiling_score",
        "final_grade",
    ]
    first_rows = results.select(columns).orderBy("sid").limit(n_rows)
    # The unpartitioned window is safe because it runs after the limit.
    return first_rows.select(
        row_number().over(Window.orderBy("sid")).alias("row_no"), *columns
    )


def scatter_sample(
    results: DataFrame, n_per_grade: int = 200, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample per grade; ``sample_weight`` is the number of students a row represents."""
    students = filter_graded(results).select(
        "final_grade", "sid", "quiz_score", "final_score"
    )
    sample = top_k_per_group(
        students, ["final_grade"], [random_rank(seed, "sid"), "sid"], n_per_grade
    )
    weight = (col("group_size") / least("group_size", lit(n_per_grade))).alias(
        "sample_weight"
    )
    return sample.select(
        "final_grade",
        col("place").alias("draw_no"),
        "sid",
        "quiz_score",
        "final_score",
        weight,
    )


def performance_trends(
    combined: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Return the trend in each student's homework score ratios, using only homeworks with a positive maximum."""
    entries = [
        (lit(item.number), item.name, item.max_column) for item in course.homeworks
    ]
    homework_points = to_long(
        combined, ["sid"], ["number", "points", "max_points"], entries
    )
    homework_no = col("number")
    slope = col("slope")
    score_ratio = when(col("max_points") > 0, try_divide("points", "max_points"))
    is_first_half = homework_no <= len(course.homeworks) // 2
    trends = homework_points.groupBy("sid").agg(
        count(score_ratio).cast("int").alias("n_homeworks"),
        zero_if_negligible(avg(when(is_first_half, score_ratio))).alias("early_mean"),
        zero_if_negligible(avg(when(~is_first_half, score_ratio))).alias("late_mean"),
        zero_if_negligible(regr_slope(score_ratio, homework_no)).alias("slope"),
    )
    direction = (
        when(slope > 0, "rising").when(slope < 0, "falling").when(slope == 0, "flat")
    )
    return trends.withColumn("trend", direction)
