"""Write the source table for each chart in the grade analysis."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from markloom.course import STANDARD_COURSE, Course
from markloom.jobs.final_grades import read_results
from markloom.reports import assessments, scores, sections
from markloom.sources.tables import SCHEMAS
from markloom.workspace import (
    checkpoint,
    literal_table,
    run_concurrently,
    save_table,
    stage_table,
)


def write_grade_reports(
    spark: SparkSession,
    result_folder: str,
    report_folder: str,
    catalogue: DataFrame | None = None,
    course: Course = STANDARD_COURSE,
) -> DataFrame:
    """Write each report as a Parquet table. Returns ``report_name, n_rows, n_columns`` for each saved table.

    Official maximum points come from ``catalogue``, falling back to the course. The result sheet is parsed once
    into a columnar staging table, so all reports use the same snapshot and benefit from column pruning.
    Aggregates shared by several reports are computed once.
    """
    results = stage_table(read_results(spark, result_folder, course), "results")
    if catalogue is None:
        catalogue_rows = [
            (item.name, item.category, item.max_points) for item in course.assessments
        ]
        catalogue = literal_table(spark, catalogue_rows, SCHEMAS["assessments"])
    aggregate_tasks = [
        partial(assessments.mark_counts, results, course.assessments),
        partial(scores.score_counts, results),
        partial(checkpoint, sections.letter_grade_stats(results)),
        partial(checkpoint, scores.regress_final_on_quiz(results)),
    ]
    mark_counts, score_counts, grade_stats, regression_fit = run_concurrently(
        spark, aggregate_tasks
    )
    assessment_kwargs = {
        "catalogue": catalogue,
        "course": course,
        "counts": mark_counts,
    }
    reports = {
        "final_score_histogram": partial(scores.histogram, counts=score_counts),
        "final_score_density_overlay": partial(
            scores.density_overlay, counts=score_counts
        ),
        "grade_counts_by_section": partial(sections.grade_counts, figures=grade_stats),
        "final_score_box_by_grade": partial(scores.box_by_grade, counts=score_counts),
        "mean_score_by_grade_and_section": partial(
            sections.mean_scores, figures=grade_stats
        ),
        "weighted_components": partial(scores.weighted_components, course=course),
        "component_correlations": partial(scores.correlations, course=course),
        "final_on_quiz_regression": partial(scores.regression, line=regression_fit),
        "regression_confidence_band": partial(
            scores.regression_band, line=regression_fit
        ),
        "assessment_box_stats": partial(assessments.boxes, **assessment_kwargs),
        "assessment_densities": partial(assessments.densities, **assessment_kwargs),
        "assessment_means_vs_max": partial(
            assessments.means_vs_max, **assessment_kwargs
        ),
    }

    def write_report(
        name: str, build_report: Callable[[DataFrame], DataFrame]
    ) -> tuple[str, int, int]:
        saved_table = save_table(build_report(results), f"{report_folder}/{name}")
        return name, saved_table.count(), len(saved_table.columns)

    report_shapes = run_concurrently(
        spark, [partial(write_report, name, report) for name, report in reports.items()]
    )
    return literal_table(
        spark, report_shapes, "report_name string, n_rows bigint, n_columns int"
    )
