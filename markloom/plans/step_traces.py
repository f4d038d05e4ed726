"""Step-level traces of loading and scoring, returned as DataFrames."""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from markloom.course import STANDARD_COURSE, Course
from markloom.functions.scoring import sum_columns
from markloom.operators.columns import to_long
from markloom.plans.quizzes import load_quiz_sheet
from markloom.plans.scoring import point_sums, score_students
from markloom.sources import layout
from markloom.sources.cohort import load_roster, load_score_sheet
from markloom.sources.tables import SCHEMAS
from markloom.trace import Selection, Trace
from markloom.workspace import run_concurrently

# Join key for each source. Quiz sources default to email.
_JOIN_KEYS = {"roster": "netid", "sheet": "sid"}


def trace_loader_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Load a cohort's CSV files and count the rows, columns, null values and distinct join keys after each step."""
    trace = Trace()
    loaders = [
        partial(
            load_roster,
            spark,
            f"{folder}/{layout.ROSTER_FILE}",
            SCHEMAS["roster"],
            trace=trace,
        ),
        partial(load_score_sheet, spark, f"{folder}/{layout.SHEET_FILE}", trace=trace),
        partial(load_quiz_sheet, spark, folder, trace=trace),
    ]
    run_concurrently(spark, loaders)
    scans = defaultdict(dict)
    for source, call in sorted(trace.calls.items()):
        for step_no, step in enumerate(call.steps, 1):
            selection = call.selections[step]
            # Logins are short, so a task gets too many keys to keep per-key counts for several distinct steps in memory.
            scan_key = selection.formula if source in _JOIN_KEYS else None
            scans[selection.base, scan_key][source, step_no, step] = selection
    return reduce(
        DataFrame.unionByName,
        (_compute_step_metrics(base, steps) for (base, _), steps in scans.items()),
    )


def trace_scoring_steps(
    combined: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Return one row per student and scoring step, with numbers in ``step_value`` and letter grades in ``step_text``."""
    trace = Trace()
    scored = score_students(combined, course, trace).withColumns(
        point_sums(combined.columns)
    )
    steps = [name for call in trace.calls.values() for name in call.steps]
    null_value = lit(None).cast("double")
    null_text = lit(None).cast("string")
    column_groups = [
        (
            lit(step_no),
            lit(name),
            *(
                (null_value, name)
                if name == "final_grade"
                else (col(name) * 1.0, null_text)
            ),
        )
        for step_no, name in enumerate(steps, 1)
    ]
    return to_long(
        scored,
        ["sid"],
        ["step_no", "step_name", "step_value", "step_text"],
        column_groups,
    )


def _compute_step_metrics(
    base: DataFrame, steps: Mapping[tuple[str, int, str], Selection]
) -> DataFrame:
    """Compute metrics for ``steps``, keyed by source, step number and name, in a single scan of their base table.

    Each key is shuffled once with the counts for all steps, regardless of how many steps contain it. A step that
    only renames columns reuses the previous step's counts.
    """
    formulas = [selection.formula for selection in steps.values()]
    column_groups = {}
    metrics = []
    has_single_formula = len(set(formulas)) == 1
    for (source, step_no, step), selection in steps.items():
        index, columns = formulas.index(selection.formula), selection.columns
        (join_key,) = (
            column
            for name, column in columns.items()
            if name.lower() == _JOIN_KEYS.get(source, "email")
        )
        nulls_per_row = sum_columns(
            isnull(column).cast("int") for column in columns.values()
        )
        if has_single_formula:
            n_rows = count("*")
            n_nulls = zeroifnull(F.sum(nulls_per_row))
            n_keys = count_distinct(join_key)
        else:
            column_groups[index] = (
                when(selection.condition, index),
                join_key,
                nulls_per_row,
            )
            n_rows, n_nulls = (
                zeroifnull(F.sum(f"{name}_{index}")) for name in ("rows", "nulls")
            )
            n_keys = expr(f"count_if(key IS NOT NULL AND rows_{index} > 0)")
        metrics.append(
            (
                lit(source),
                lit(step_no),
                lit(step),
                n_rows,
                lit(len(columns)),
                n_nulls,
                n_keys,
            )
        )
    output_columns = [
        "source_name",
        "step_no",
        "step_name",
        "n_rows",
        "n_columns",
        "n_nulls",
        "n_keys",
    ]
    if has_single_formula:
        return to_long(base.filter(selection.condition), [], output_columns, metrics)
    long_df = to_long(base, [], ["place", "key", "nulls"], list(column_groups.values()))
    counts_by_key = long_df.groupBy("key").agg(
        *(
            expr(f"count_if(place = {index}) AS rows_{index}")
            for index in column_groups
        ),
        *(
            expr(f"sum(if(place = {index}, nulls, 0)) AS nulls_{index}")
            for index in column_groups
        ),
    )
    return to_long(counts_by_key, [], output_columns, metrics)
