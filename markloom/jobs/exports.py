"""Export the roster, score sheet and quiz files as CSV in the grading job's input format."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, isnull, when

from markloom.functions.draws import random_rank
from markloom.functions.keys import empty_to_null
from markloom.operators.ranking import RangePartitionedRows
from markloom.operators.skew import repeat_rows
from markloom.plans.enrolment import with_roster_columns
from markloom.sources import layout
from markloom.sources.cohort import write_roster, write_score_sheet
from markloom.sources.csv_files import (
    csv_writer,
    pad_part_numbers,
    with_headers,
    write_csv,
)
from markloom.sources.filesystem import list_names, rename
from markloom.workspace import run_concurrently

REJECTED_FORMS_FOLDER = "rejected_forms"
QUIZ_FOLDER = "quizzes"


def export_roster(registrations: DataFrame, output_folder: str) -> DataFrame:
    """Write accepted registrations to ``roster.csv``, and rejected ones to a separate folder with their ``problem``.

    Returns a roster entry for every registration, with an ``accepted`` flag.
    """
    entries = with_roster_columns(registrations)
    reason = when(isnull("full_name"), "missing_name").otherwise("bad_student_number")
    rejected = entries.filter("NOT accepted").select(
        "registration_id",
        "student_number",
        "first_name",
        "last_name",
        reason.alias("problem"),
    )
    write_tasks = [
        partial(write_roster, entries.filter("accepted"), output_folder),
        partial(write_csv, rejected, f"{output_folder}/{REJECTED_FORMS_FOLDER}"),
    ]
    run_concurrently(registrations.sparkSession, write_tasks)
    return entries.select(
        "registration_id", *layout.ROSTER_HEADERS.values(), "accepted"
    )


def export_score_sheet(sheet: DataFrame, output_folder: str) -> DataFrame:
    """Write ``hw_exam_grades.csv`` sorted by first name, last name and sid across its part files.

    Returns the ``row_no``, names and sid of every written record.
    """
    id_columns = list(layout.SHEET_IDENTITY_HEADERS.values())
    normalized = sheet.withColumns({name: empty_to_null(name) for name in id_columns})
    records = RangePartitionedRows(
        normalized, group=[], order=[asc_nulls_last(name) for name in id_columns]
    )
    write_score_sheet(records.in_order(), output_folder)
    pad_part_numbers(sheet.sparkSession, f"{output_folder}/{layout.SHEET_FILE}")
    return records.numbered("row_no").select("row_no", *id_columns)


def export_quiz_files(quizzes: DataFrame, output_folder: str) -> DataFrame:
    """Write one shuffled ``quiz_n_grades.csv`` per quiz into ``quizzes``. Returns the rows with their ``row_no``.

    All quizzes are saved in a single partitioned write, which also overwrites any previous export.
    """
    spark = quizzes.sparkSession
    folder = f"{output_folder}/{QUIZ_FOLDER}"
    records = _shuffle_quiz_rows(quizzes)
    csv_rows = with_headers(
        records.in_order(), {"quiz_no": "quiz_no", **layout.QUIZ_HEADERS}
    )
    csv_writer(csv_rows).partitionBy("quiz_no").save(folder)
    for name in list_names(spark, folder):
        partition_column, _, quiz_no = name.partition("=")
        if partition_column == "quiz_no":
            pad_part_numbers(spark, f"{folder}/{name}")
            rename(
                spark, f"{folder}/{name}", f"{folder}/{layout.quiz_file(int(quiz_no))}"
            )
    return records.numbered("row_no").select(
        "quiz_no", "row_no", *layout.QUIZ_HEADERS.values()
    )


def _shuffle_quiz_rows(quizzes: DataFrame) -> RangePartitionedRows:
    """Return the rows of each quiz file in a pseudorandom order seeded by its ``quiz_no``.

    The sort key is a hash of the row's values and its index among duplicates. The result is therefore
    independent of input order, and duplicates are scattered like any other rows.
    """
    value_columns = list(layout.QUIZ_HEADERS.values())
    row_counts = quizzes.groupBy(
        layout.quiz_number("file_name").alias("quiz_no"), *value_columns
    ).agg(count(layout.quiz_number("file_name")).alias("copies"))
    rows = repeat_rows(row_counts.filter("copies > 0"), "copies")
    ranked = rows.select(
        "quiz_no",
        *value_columns,
        random_rank(col("quiz_no"), *value_columns, "copy_no").alias("rank"),
    )
    return RangePartitionedRows(
        ranked, group=["quiz_no"], order=["rank", *value_columns]
    )
