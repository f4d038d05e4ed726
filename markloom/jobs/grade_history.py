"""Replay the correction log into a per-student grade history (SCD Type 2) for point-in-time lookups in appeals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc_nulls_last,
    lit,
    nvl2,
    when,
    zeroifnull,
)

from markloom.course import STANDARD_COURSE, Course
from markloom.operators.ranking import max_of, min_of, running_totals, sum_of
from markloom.operators.skew import lookup_join
from markloom.plans.corrections import change_column, get_latest_changes
from markloom.plans.scoring import score_students
from markloom.sources.layout import points_columns
from markloom.workspace import save_table, stage_table, temporary_tables

HISTORY_TABLE = "grade_history"


def write_grade_history(
    combined_sheet: DataFrame,
    corrections: DataFrame,
    output_folder: str,
    course: Course = STANDARD_COURSE,
) -> DataFrame:
    """Overwrite the history table with one row per student and version of their points. Returns the saved table.

    Version 0 is the combined sheet. Each timestamp at which corrections change a value starts a new version, valid
    from ``valid_from`` until ``valid_to``.
    """
    with temporary_tables():
        students = stage_table(combined_sheet, "students")
        baseline_exprs = (
            "timestamp(NULL) AS valid_from",
            "CAST(array() AS array<string>) AS changed_cells",
        )
        points = students.selectExpr("*", *baseline_exprs).unionByName(
            _build_corrected_versions(students, corrections)
        )
        version_columns = [
            "sid",
            "valid_from",
            "changed_cells",
            "final_score",
            "final_grade",
        ]
        versions = stage_table(
            score_students(points, course).select(version_columns), "versions"
        )

        # Versions are sorted newest first, so the *_before columns aggregate over later versions.
        measures = {"versions": sum_of(lit(1)), "start": min_of(col("valid_from"))}
        history = running_totals(
            versions, ["sid"], [desc_nulls_last("valid_from")], measures
        ).selectExpr(
            "sid",
            "versions_overall - zeroifnull(versions_before) - 1 AS version_no",
            "valid_from",
            "start_before AS valid_to",
            *versions.columns[2:],
        )
        return save_table(history, f"{output_folder}/{HISTORY_TABLE}")


def _build_corrected_versions(students: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return a snapshot of each student's row for every timestamp at which their points changed."""
    targets = sorted(points_columns(students.columns))
    change_events = get_latest_changes(
        corrections, targets, col("change.changed_at").alias("valid_from")
    )
    latest_change_measures = {
        change_column(target): max_of(col(change_column(target))) for target in targets
    }
    replayed = running_totals(
        stage_table(change_events, "instants"),
        ["sid"],
        ["valid_from"],
        latest_change_measures,
    )

    new_points, changed_cells = {}, []
    for target in targets:
        change = change_column(target)
        previous_points = nvl2(
            f"{change}_before", zeroifnull(f"{change}_before.new_points"), target
        )
        new_points[target] = nvl2(
            change, zeroifnull(f"{change}.new_points"), previous_points
        )
        changed_cells.append(when(new_points[target] != previous_points, target))
    versions = lookup_join(replayed, students, ["sid"]).withColumns(
        {**new_points, "changed_cells": array_compact(array(*changed_cells))}
    )
    return versions.filter("size(changed_cells) > 0").select(
        *students.columns, "valid_from", "changed_cells"
    )
