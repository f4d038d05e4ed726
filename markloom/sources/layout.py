"""File names, headers and score sheet column patterns for a course's input files."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from markloom.course import Course
from markloom.functions.keys import empty_to_null
from markloom.operators.columns import match_column_names

ROSTER_FILE = "roster.csv"
SHEET_FILE = "hw_exam_grades.csv"
# Assessments are numbered 1..999, without leading zeros.
ASSESSMENT_NUMBER = "([1-9][0-9]{0,2})"
QUIZ_FILE_PATTERN = rf"quiz_{ASSESSMENT_NUMBER}_grades\.csv"
# Matches any name that was probably intended as a quiz file.
LOOSE_QUIZ_FILE_PATTERN = r"quiz_(?s:.*)_grades\.csv"

# Header-to-column mappings for each file, in header order.
ROSTER_HEADERS = {
    "ID": "student_number",
    "Name": "full_name",
    "NetID": "netid",
    "Email Address": "email_address",
    "Section": "section_id",
}
SHEET_IDENTITY_HEADERS = {
    "First Name": "first_name",
    "Last Name": "last_name",
    "SID": "sid",
}
QUIZ_HEADERS = {
    "Last Name": "last_name",
    "First Name": "first_name",
    "Email": "email",
    "Grade": "grade",
}
# Maps an assessment's three header suffixes (after "Homework n" or "Exam n") to their column suffixes.
SHEET_CELL_SUFFIXES = {
    "": "",
    " - Max Points": "_max_points",
    " - Submission Time": "_submission_time",
}


def quiz_file(number: int) -> str:
    return f"quiz_{number}_grades.csv"


def quiz_number(file_name: Column | str) -> Column:
    """Extract n from a file name of the exact form ``quiz_n_grades.csv``; return null for any other name."""
    return empty_to_null(
        regexp_extract(file_name, rf"\A{QUIZ_FILE_PATTERN}\z", 1)
    ).cast("int")


def required_files(course: Course) -> list[str]:
    """Return the names of the files required to grade a course."""
    return [ROSTER_FILE, SHEET_FILE, *map(quiz_file, course.quiz_numbers)]


def homework_columns(columns: list[str]) -> list[str]:
    return match_column_names(columns, r"homework_\d+")


def exam_columns(columns: list[str]) -> list[str]:
    return match_column_names(columns, r"exam_\d+")


def points_columns(columns: list[str]) -> list[str]:
    """Return a sheet's homework and exam points columns, for any number of assessments."""
    return homework_columns(columns) + exam_columns(columns)


def mark_columns(columns: list[str]) -> list[str]:
    """Return a sheet's points columns, each followed by its max points column."""
    return [
        name
        for category in ("homework", "exam")
        for name in match_column_names(columns, rf"{category}_\d+(_max_points)?")
    ]


def sheet_headers(columns: list[str]) -> dict[str, str]:
    """Map sheet headers to columns: identity first, then each assessment's points, max points and submission time."""
    headers = dict(SHEET_IDENTITY_HEADERS)
    for assessment in points_columns(columns):
        title = assessment.replace("_", " ").capitalize()
        for header_suffix, column_suffix in SHEET_CELL_SUFFIXES.items():
            if assessment + column_suffix in columns:
                headers[title + header_suffix] = assessment + column_suffix
    return headers
