"""Score sheets in long format: one row per student and assessment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_divide

from markloom.course import STANDARD_COURSE, Assessment, Course
from markloom.operators.columns import to_long
from markloom.plans.catalogue import join_catalogue
from markloom.plans.matching import select_roster_keys


def unpivot_sheet(sheet: DataFrame, course: Course = STANDARD_COURSE) -> DataFrame:
    """Unpivot each row's homework and exam columns to ``sid, assessment, points, max_points``, keeping nulls."""
    column_groups = [
        (lit(a.name), a.name, a.max_column) for a in course.sheet_assessments
    ]
    return to_long(
        sheet, ["sid"], ["assessment", "points", "max_points"], column_groups
    )


def select_student_points(
    combined: DataFrame, assessments: Sequence[Assessment]
) -> DataFrame:
    """Select ``sid`` and the points columns from a combined sheet, renamed to their assessment names."""
    columns = [a.points_column for a in assessments]
    return combined.select("sid", *columns).toDF("sid", *(a.name for a in assessments))


def scores_long(
    sheet: DataFrame, catalogue: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Unpivot points, maximum points and submission time, and add the ratio of points to the official maximum."""
    assessments = course.sheet_assessments
    column_groups = [
        (lit(a.name), a.name, a.max_column, a.time_column) for a in assessments
    ]
    long_df = to_long(
        sheet,
        ["sid"],
        ["assessment", "points", "max_points", "submitted_at"],
        column_groups,
    )
    return (
        join_catalogue(
            long_df,
            catalogue.withColumnRenamed("max_points", "official_max"),
            assessments,
        )
        .select(
            "sid",
            "assessment",
            "category",
            "points",
            "max_points",
            "submitted_at",
            "official_max",
        )
        .withColumn("ratio", try_divide("points", "official_max"))
    )


def build_blank_sheet(
    roster: DataFrame, catalogue: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Build a blank sheet: one row per enrolled login and homework or exam, with its maximum points and due time."""
    assessments = course.sheet_assessments
    students = select_roster_keys(roster).select("sid").dropna().distinct()
    long_df = to_long(
        students,
        ["sid"],
        ["assessment", "due_at"],
        [(lit(a.name), lit(a.due_at)) for a in assessments],
    )
    return join_catalogue(long_df, catalogue, assessments).select(
        "sid", "assessment", "max_points", "due_at"
    )
