"""What-if analysis of grades under alternative grading rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    equal_null,
    greatest,
    isnull,
    struct,
    when,
)

from markloom.course import STANDARD_COURSE, Course
from markloom.functions.scoring import (
    letter_grade,
    ceil_percent,
    total_points,
    weighted_score,
)
from markloom.operators.scenarios import cross_join_settings
from markloom.plans.grading import grade, grade_matches
from markloom.plans.matching import prepare_lenient_sources, drop_ambiguous
from markloom.plans.scoring import filter_graded, mean_homework_share, with_final_grade
from markloom.sources.cohort import Cohort


def homework_average_effect(
    results: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Compare each student's grade with the one they would get if the homework average were a mean of ratios."""
    with_mean = results.withColumns(
        {
            "current": struct("homework_score", "final_grade"),
            "mean_of_ratios": mean_homework_share(results.columns),
        }
    )
    best_score = greatest("mean_of_ratios", "total_homework")
    return with_final_grade(
        with_mean.withColumn("homework_score", best_score), course
    ).select(
        "sid",
        "current.homework_score",
        "mean_of_ratios",
        col("homework_score").alias("alt_homework_score"),
        "current.final_grade",
        col("final_score").alias("alt_final_score"),
        col("final_grade").alias("alt_final_grade"),
        (~equal_null("current.final_grade", "final_grade")).alias("grade_changed"),
    )


def find_invalid_policies(
    policies: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Return the policies that fail validation, with the reason in ``problem``."""
    return policies.select(
        "policy_name", _policy_validation_error(course).alias("problem")
    ).dropna()


def policy_transitions(
    results: DataFrame, policies: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Regrade all graded students under each valid policy and count the letter grade transitions.

    A policy has a ``<component>_pct`` column for each weight and a ``<letter>_min`` column for each band.
    """
    weights = [
        (component, col(f"{component}_pct") / 100) for component, _ in course.weights
    ]
    bands = [(letter, col(f"{letter.lower()}_min")) for letter, _ in course.bands]
    students = filter_graded(results).select(
        "sid", col("final_grade").alias("current_grade"), *course.component_scores
    )
    return (
        cross_join_settings(
            students, policies.filter(isnull(_policy_validation_error(course))), "sid"
        )
        .withColumn("policy_score", weighted_score(weights))
        .withColumn(
            "policy_grade", letter_grade(ceil_percent(col("policy_score")), bands)
        )
        .groupBy("policy_name", "current_grade", "policy_grade")
        .agg(
            count("*").alias("n_students"),
            avg("policy_score").alias("mean_policy_score"),
        )
    )


def _policy_validation_error(course: Course) -> Column:
    weight_columns = [f"{component}_pct" for component, _ in course.weights]
    return when(array_min(array(*weight_columns)) < 0, "negative_weight").when(
        total_points(weight_columns) != 100, "weights_not_100"
    )


def grades_by_email(cohort: Cohort, course: Course = STANDARD_COURSE) -> DataFrame:
    """Grade using uniformly normalized join keys and ignoring names; ``recovered`` flags newly matched students."""
    lenient_df = drop_ambiguous(
        grade_matches(prepare_lenient_sources(cohort, course), course)
    )
    strict_df = (
        grade(cohort, course)
        .select("sid", "final_grade")
        .toDF("strict_sid", "strict_grade")
    )
    return lenient_df.join(strict_df, col("sid") == col("strict_sid"), "left").select(
        "sid",
        "quiz_score",
        "final_score",
        "final_grade",
        "strict_grade",
        isnull("strict_sid").alias("recovered"),
    )
