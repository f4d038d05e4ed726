"""Apply the cell-level correction log to score sheet rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    lower,
    nvl2,
    struct,
)

from markloom.operators.columns import pivot_max_by_label, filter_non_empty
from markloom.operators.skew import lookup_join
from markloom.plans.quizzes import NAME_COLUMNS
from markloom.sources.layout import points_columns


def change_column(target: str) -> str:
    """Return the name of the column holding the latest change to ``target``."""
    return f"{target}_change"


def extract_cell_changes(corrections: DataFrame) -> DataFrame:
    """Return ``sid`` (lowercased), ``target_column`` and ``change`` for each correction with a non-empty ``sid``.

    ``change`` structs sort by ``changed_at``, then ``correction_id``, so the maximum is the latest change.
    """
    change = struct("changed_at", "correction_id", "new_points", "new_text").alias(
        "change"
    )
    return filter_non_empty(corrections, ["sid"]).select(
        lower("sid").alias("sid"), "target_column", change
    )


def get_latest_changes(
    corrections: DataFrame, targets: Sequence[str], *extra_keys: Column
) -> DataFrame:
    """Return one row per corrected ``sid`` and ``extra_keys``, with each target column's latest change or null."""
    latest_aggs = pivot_max_by_label(
        "target_column", "change", {target: change_column(target) for target in targets}
    )
    changes = extract_cell_changes(corrections).filter(
        col("target_column").isin(*targets)
    )
    return changes.groupBy("sid", *extra_keys).agg(*latest_aggs)


def apply_changes(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Overwrite or clear each target column that has a change in the same row, and set ``n_corrected_cells``."""
    updates = {}
    for target in targets:
        latest_change = change_column(target)
        field = "new_text" if target in NAME_COLUMNS else "new_points"
        updates[target] = nvl2(latest_change, f"{latest_change}.{field}", target)
    n_changes = array_size(array_compact(array(*map(change_column, targets))))
    return df.withColumns({**updates, "n_corrected_cells": n_changes})


def apply_corrections(sheet: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the corrected names and points of every sheet row. Log order and duplicate entries have no effect."""
    targets = [*NAME_COLUMNS, *points_columns(sheet.columns)]
    changes = get_latest_changes(corrections, targets).withColumnRenamed("sid", "login")
    joined_df = lookup_join(
        sheet.withColumn("login", lower("sid")), changes, ["login"], "left"
    )
    return apply_changes(joined_df, targets).select(
        "sid", *targets, "n_corrected_cells"
    )
