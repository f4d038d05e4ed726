"""Operations on the assessment catalogue (``assessment, category, max_points``; one row per assessment)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    greatest,
    map_from_entries,
    sort_array,
    struct,
)

from markloom.course import STANDARD_COURSE, Assessment, Course
from markloom.functions.scoring import sum_columns, ratio_or_zero, zero_if_negligible
from markloom.operators.columns import pivot_max_by_label
from markloom.operators.scenarios import cross_join_settings


def join_catalogue(
    df: DataFrame, catalogue: DataFrame, assessments: Sequence[Assessment]
) -> DataFrame:
    """Left join the catalogue on ``assessment``; its columns are null for unmatched assessments."""
    # Filtering limits the broadcast to one row per requested assessment, regardless of catalogue size.
    entries = catalogue.filter(
        col("assessment").isin([assessment.name for assessment in assessments])
    )
    return df.join(broadcast(entries), "assessment", "left")


def max_points_totals(catalogue: DataFrame) -> DataFrame:
    """Return the maximum points per category and overall, with a map from each assessment to its maximum."""
    entries = collect_list(struct("assessment", "max_points"))
    categories = catalogue.groupBy("category").agg(
        count("*").alias("n_assessments"),
        F.sum("max_points").alias("total_max_points"),
        map_from_entries(sort_array(entries)).alias("max_by_assessment"),
    )
    return categories.withColumn(
        "course_max_points", catalogue.agg(F.sum("max_points")).scalar()
    )


def category_scores(
    combined_df: DataFrame, catalogue: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Score each student per catalogue category as the greater of the total points ratio and the mean ratio.

    Maximum points come from the catalogue, not the score sheet. Entries without a positive maximum are excluded,
    and entries with no matching score sheet column earn 0 points.
    """
    max_columns = {
        assessment.name: f"{assessment.name}_listed_max"
        for assessment in course.assessments
    }
    categories = (
        catalogue.filter("max_points > 0")
        .groupBy("category")
        .agg(
            count("*").alias("n_assessments"),
            F.sum("max_points").alias("attainable"),
            *pivot_max_by_label("assessment", "double(max_points)", max_columns),
        )
    )
    students = combined_df.selectExpr(
        "sid", *(f"double({a.points_column}) AS {a.name}" for a in course.assessments)
    )
    earned_points = sum_columns(
        expr(f"nvl2({maximum}, {points}, 0)") for points, maximum in max_columns.items()
    )
    ratio_sum = sum_columns(
        ratio_or_zero(points, maximum) for points, maximum in max_columns.items()
    )
    return (
        cross_join_settings(students, categories, "sid")
        .select(
            "sid",
            "category",
            "n_assessments",
            (earned_points / col("attainable")).alias("total_share"),
            (ratio_sum / col("n_assessments")).alias("mean_share"),
        )
        .withColumn("mean_share", zero_if_negligible(col("mean_share")))
        .withColumn("category_score", greatest("total_share", "mean_share"))
    )
