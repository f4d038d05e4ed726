"""Grade all uploaded courses in one query plan. Every key includes the course folder, which keeps courses isolated."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    try_divide,
    zeroifnull,
)

from markloom.course import STANDARD_COURSE, Course, HomeworkAverage
from markloom.functions.csv_text import to_mark
from markloom.functions.scoring import ratio_or_zero
from markloom.operators.columns import filter_non_empty
from markloom.operators.quantiles import exact_quantiles
from markloom.operators.skew import filter_by_keys
from markloom.plans.matching import Sources, match_students, drop_ambiguous
from markloom.plans.quizzes import (
    NAME_COLUMNS,
    TAKER_KEY_COLUMNS,
    aggregate_best_grades,
)
from markloom.plans.scoring import with_final_grade, with_quiz_scores
from markloom.sources.layout import quiz_file
from markloom.uploads.ingest import (
    parse_quiz_rows,
    parse_roster_rows,
    parse_sheet_records,
)
from markloom.uploads.inspection import folder_readiness
from markloom.uploads.records import filter_files_by_name
from markloom.workspace import checkpoint


def find_complete_folders(
    files: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Return the course folders that contain all required files."""
    return (
        folder_readiness(files, course)
        .filter(isnotnull("ready_at"))
        .select("course_folder")
    )


def find_incomplete_folders(
    files: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Return the course folders that lack required files, with their ``missing_files``."""
    return (
        folder_readiness(files, course)
        .filter(isnull("ready_at"))
        .select("course_folder", "missing_files")
    )


def grade_courses(files: DataFrame, course: Course = STANDARD_COURSE) -> DataFrame:
    """Compute student scores and letter grades for each complete folder, for any number of homework assignments.

    Matches with the same section and scores are deduplicated; logins with conflicting matches are dropped.
    A sheet with no homework or exam columns has no marks, so it produces no student rows.
    """
    roster = parse_roster_rows(files).select(
        "course_folder",
        lower("netid").alias("sid"),
        lower("email").alias("email"),
        zeroifnull("section_number").alias("section_number"),
    )
    attempts = filter_non_empty(
        parse_quiz_rows(
            filter_files_by_name(files, *map(quiz_file, course.quiz_numbers))
        ),
        TAKER_KEY_COLUMNS,
    )
    takers = with_quiz_scores(
        aggregate_best_grades(attempts, ["course_folder", *TAKER_KEY_COLUMNS], course),
        course,
    )
    sources = Sources(
        roster, _score_sheet_records(files, course), takers, scope=["course_folder"]
    ).stored()

    comparison_columns = [
        "section_number",
        *course.exam_scores,
        "homework_score",
        "quiz_score",
    ]
    students = drop_ambiguous(match_students(sources, comparison_columns)).select(
        *sources.login, *comparison_columns
    )
    return with_final_grade(
        filter_by_keys(students, find_complete_folders(files, course)), course
    )


def _score_sheet_records(files: DataFrame, course: Course) -> DataFrame:
    """Score each sheet record from its own fields, so that sheets of any width need no reshaping."""
    total_score = ratio_or_zero(_homework_sum(_points), _homework_sum(_max_points))
    if course.homework_average == HomeworkAverage.MEAN_OF_RATIOS:
        numerator = _homework_sum(
            lambda homework: ratio_or_zero(_points(homework), _max_points(homework))
        )
    else:
        numerator = col("total_homework")
    average_score = ratio_or_zero(numerator, array_size("homeworks"))
    return (
        parse_sheet_records(files)
        .filter("size(assessments) > 0")
        .withColumn(
            "homeworks",
            F.filter("assessments", lambda item: item.category == "homework"),
        )
        .withColumn("total_homework", total_score)
        .select(
            "course_folder",
            lower("sid").alias("sid"),
            *NAME_COLUMNS,
            *(
                _exam_score(exam.number).alias(f"{exam.name}_score")
                for exam in course.exams
            ),
            greatest("total_homework", average_score).alias("homework_score"),
        )
    )


def _points(assessment: Column) -> Column:
    return zeroifnull(to_mark(get("fields", assessment.points_at)))


def _max_points(assessment: Column) -> Column:
    return zeroifnull(to_mark(get("fields", assessment.max_at)))


def _homework_sum(value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(
        "homeworks", lit(0.0), lambda acc, homework: acc + value_fn(homework)
    )


def _exam_score(number: int) -> Column:
    exam = get(
        F.filter(
            "assessments",
            lambda item: (item.category == "exam") & (item.assessment_no == number),
        ),
        0,
    )
    return try_divide(_points(exam), _max_points(exam))


def summarise_courses(grades: DataFrame, course: Course = STANDARD_COURSE) -> DataFrame:
    """Aggregate `grade_courses` per folder: student, section and letter grade counts, mean and median final score."""
    students = checkpoint(
        grades.select("course_folder", "section_number", "final_score", "final_grade")
    )
    course_stats = students.groupBy("course_folder").agg(
        count("*").alias("n_students"),
        count_distinct("section_number").alias("n_sections"),
        *(
            count_if(col("final_grade") == letter).alias(f"n_{letter.lower()}")
            for letter in course.letters
        ),
        count_if(isnull("final_grade")).alias("n_ungraded"),
        avg("final_score").alias("mean_score"),
    )
    medians = exact_quantiles(
        students, ["course_folder"], "final_score", {"median_score": 0.5}
    )
    return course_stats.join(medians.drop("n_values"), "course_folder", "left")
