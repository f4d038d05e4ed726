"""Grade a cohort from its CSV files and write the result sheet."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from markloom.course import STANDARD_COURSE, Course
from markloom.operators.columns import filter_non_empty
from markloom.plans.matching import (
    find_ambiguous_sids,
    match_students,
    prepare_strict_sources,
    drop_ambiguous,
)
from markloom.plans.scoring import score_students
from markloom.sources.cohort import load_cohort
from markloom.sources.csv_files import (
    CsvSource,
    contains_line_break,
    reporting_unreadable_input,
    write_csv,
)
from markloom.sources.layout import mark_columns
from markloom.workspace import checkpoint, kept_on_disk, run_concurrently

RESULT_FOLDER = "final_grades"
AMBIGUOUS_FOLDER = "ambiguous_students"


def grade_cohort_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    course: Course = STANDARD_COURSE,
    single_file: bool = False,
) -> DataFrame:
    """Write the result sheet and the excluded ambiguous sids as CSV. Returns the results read back from storage.

    Raises `InputError` before anything is written if a file or column is missing or a mark cannot be parsed.
    """
    line_break_metrics = Observation()
    with reporting_unreadable_input():
        sources = prepare_strict_sources(
            load_cohort(spark, input_folder, course), course
        )
        # A sheet row missing its login or a name cannot match a student, so drop it without validating its marks.
        matchable_entries = filter_non_empty(sources.entries, ["sid", *sources.names])
        # Persist both sides: matching counts their logins before the join and would otherwise reparse the files.
        with kept_on_disk(sources.links) as links, kept_on_disk(
            matchable_entries
        ) as entries:
            matched = match_students(replace(sources, links=links, entries=entries))
            matched = checkpoint(
                matched.observe(
                    line_break_metrics,
                    count_if(contains_line_break(matched)).alias("n_rows"),
                )
            )
    results = score_students(drop_ambiguous(matched), course)
    outputs = {
        f"{output_folder}/{RESULT_FOLDER}": results,
        f"{output_folder}/{AMBIGUOUS_FOLDER}": find_ambiguous_sids(matched),
    }
    run_concurrently(
        spark,
        [partial(write_csv, df, path, single_file) for path, df in outputs.items()],
    )
    plain_header = (
        None if line_break_metrics.get["n_rows"] else ",".join(results.columns)
    )
    return read_results(spark, f"{output_folder}/{RESULT_FOLDER}", course, plain_header)


def read_results(
    spark: SparkSession,
    result_folder: str,
    course: Course = STANDARD_COURSE,
    plain_header: str | None = None,
) -> DataFrame:
    """Read all part files of a result sheet with a typed schema. ``plain_header`` is passed to `CsvSource`."""
    source = CsvSource(spark, result_folder, plain_header=plain_header)
    source.require(
        ["sid", "section_id", *course.component_scores, "final_score", "final_grade"]
    )
    all_mark_columns = [
        *mark_columns(source.columns),
        *(quiz.points_column for quiz in course.quizzes),
    ]
    column_types = {
        **dict.fromkeys(
            ["sid", "first_name", "last_name", "email", "final_grade"], "string"
        ),
        **dict.fromkeys(["section_id", "ceiling_score"], "bigint"),
        **dict.fromkeys(
            all_mark_columns, "double" if course.fractional_points else "int"
        ),
    }
    return source.read(
        ", ".join(
            f"{name} {column_types.get(name, 'double')}" for name in source.columns
        )
    )
