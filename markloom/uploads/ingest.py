"""Parse uploaded rosters, score sheets and quizzes into typed rows. Columns are matched by header, in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from markloom.functions.csv_text import to_code, to_instant, to_mark
from markloom.functions.generators import posexplode_unfiltered
from markloom.functions.keys import normalise_join_key, roster_key, remove_whitespace
from markloom.operators.ranking import running_totals, sum_of
from markloom.sources.layout import (
    ASSESSMENT_NUMBER,
    ROSTER_FILE,
    SHEET_FILE,
    quiz_number,
)
from markloom.uploads.records import (
    FILE_KEY_COLUMNS,
    filter_files_by_name,
    split_into_line_blocks,
    parse_named_records,
)
from markloom.workspace import checkpoint

ROSTER_COLUMNS = {
    "ID": "id",
    "NAME": "full_name",
    "NETID": "netid",
    "EMAIL_ADDRESS": "email",
    "SECTION": "section",
}
SHEET_COLUMNS = {"SID": "sid", "FIRST_NAME": "first_name", "LAST_NAME": "last_name"}
QUIZ_COLUMNS = {
    "EMAIL": "email",
    "FIRST_NAME": "first_name",
    "LAST_NAME": "last_name",
    "GRADE": "grade",
}


def filter_roster_files(files: DataFrame) -> DataFrame:
    return filter_files_by_name(files, ROSTER_FILE)


def filter_sheet_files(files: DataFrame) -> DataFrame:
    return filter_files_by_name(files, SHEET_FILE)


def filter_quiz_files(files: DataFrame) -> DataFrame:
    return files.filter(
        col("file_name").startswith("quiz_") & isnotnull(quiz_number("file_name"))
    )


def parse_roster_rows(files: DataFrame) -> DataFrame:
    """Return one row per roster record, with normalised keys. Numeric fields that are not all digits become null."""
    return parse_named_records(
        split_into_line_blocks(filter_roster_files(files)), ROSTER_COLUMNS
    ).select(
        "course_folder",
        "line_no",
        to_code(col("id")).cast("bigint").alias("student_number"),
        "full_name",
        roster_key("netid").alias("netid"),
        roster_key("email").alias("email"),
        to_code(col("section")).alias("section_number"),
    )


def parse_quiz_rows(files: DataFrame) -> DataFrame:
    """Return one row per quiz record. Non-numeric grades, such as ``absent``, are kept in ``unreadable_grade``."""
    blocks = split_into_line_blocks(filter_quiz_files(files)).withColumn(
        "quiz_no", quiz_number("file_name")
    )
    grade = to_mark(col("grade"))
    return parse_named_records(blocks, QUIZ_COLUMNS).select(
        "course_folder",
        "quiz_no",
        "line_no",
        lower("email").alias("email"),
        "first_name",
        "last_name",
        grade.alias("grade"),
        when(isnull(grade), col("grade")).alias("unreadable_grade"),
    )


def parse_sheet_records(files: DataFrame) -> DataFrame:
    """Return one row per score sheet record, with its ``fields`` and the sheet's ``assessments``.

    ``assessments`` lists ``category, assessment_no`` in ascending order with the indexes of their fields:
    ``points_at``, ``max_at`` and ``time_at``, each -1 if the sheet has no such column.
    """
    header_names = col("names")

    def build_assessment_struct(name: Column) -> Column:
        suffixes = {
            "points_at": "",
            "max_at": "_-_MAX_POINTS",
            "time_at": "_-_SUBMISSION_TIME",
        }
        return struct(
            lower(substring_index(name, "_", 1)).alias("category"),
            substring_index(name, "_", -1).cast("int").alias("assessment_no"),
            *(
                (
                    array_position(header_names, concat(name, lit(suffix))).cast("int")
                    - 1
                ).alias(index_field)
                for index_field, suffix in suffixes.items()
            ),
        )

    assessment_headers = F.filter(
        array_distinct(header_names),
        lambda name: name.rlike(rf"\A(HOMEWORK|EXAM)_{ASSESSMENT_NUMBER}\z"),
    )
    blocks = split_into_line_blocks(filter_sheet_files(files)).withColumn(
        "assessments",
        sort_array(transform(assessment_headers, build_assessment_struct)),
    )
    return parse_named_records(blocks, SHEET_COLUMNS)


def parse_sheet_rows(files: DataFrame) -> DataFrame:
    """Unpivot score sheets of any width to one row per record and assessment (homework or exam)."""
    exploded = parse_sheet_records(files).select(
        "*", posexplode_unfiltered("assessments").alias("place", "cell")
    )
    assessment = col("cell")
    return exploded.select(
        "course_folder",
        "line_no",
        "cell.category",
        "cell.assessment_no",
        *SHEET_COLUMNS.values(),
        to_mark(get("fields", assessment.points_at)).alias("points"),
        to_mark(get("fields", assessment.max_at)).alias("max_points"),
        to_instant(get("fields", assessment.time_at)).alias("submitted_at"),
    )


def check_row_alignment(files: DataFrame) -> DataFrame:
    """Pair each folder's roster and score sheet rows by position, and flag whether their logins match."""
    is_roster = col("file_name") == ROSTER_FILE
    login = col("login")
    blocks = split_into_line_blocks(
        filter_files_by_name(files, ROSTER_FILE, SHEET_FILE)
    )
    normalised_login = normalise_join_key(
        when(is_roster, remove_whitespace("netid")).otherwise(col("sid"))
    ).alias("login")
    logins = checkpoint(
        parse_named_records(blocks, {"NETID": "netid", "SID": "sid"}).select(
            *FILE_KEY_COLUMNS, "line_no", normalised_login
        )
    )
    row_no = (zeroifnull("records_before") + 1).cast("int").alias("row_no")
    return (
        running_totals(
            logins, FILE_KEY_COLUMNS, ["line_no"], {"records": sum_of(lit(1))}
        )
        .groupBy("course_folder", row_no)
        .agg(
            F.max(when(is_roster, login)).alias("roster_netid"),
            F.max(when(~is_roster, login)).alias("sheet_sid"),
        )
        .withColumn("same_student", expr("(roster_netid = sheet_sid) IS TRUE"))
    )
