"""Generate a deterministic synthetic cohort of any size and write it as input files for the grading job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    get,
    initcap,
    lit,
    raise_error,
    substr,
    substring,
    when,
)

from markloom.course import STANDARD_COURSE, Assessment, Course
from markloom.functions.draws import random_integer
from markloom.functions.keys import match_key
from markloom.functions.people import STUDENT_NUMBER_RANGE, is_student_number
from markloom.operators.columns import to_long, filter_non_empty
from markloom.operators.ranking import RangePartitionedRows
from markloom.plans.enrolment import with_roster_columns
from markloom.plans.quizzes import NAME_COLUMNS
from markloom.sources.cohort import Cohort, write_cohort
from markloom.sources.layout import points_columns, quiz_file
from markloom.workspace import checkpoint, stage_table

# Seed and inclusive section range of the standard test cohort.
DEFAULT_SEED = 11111
SECTION_RANGE = (1, 3)
# Lower bound for generated marks, as a percentage of the maximum points.
MIN_SCORE_PERCENT = {"homework": 60, "exam": 60, "quiz": 40}
# Maps each generated name column to the input column it is sampled from.
NAME_POOLS = {
    "first_name": "first_name",
    "middle_name": "first_name",
    "last_name": "last_name",
}
# A generated syllable is one of these consonants followed by one of these vowels.
SYLLABLE_LETTERS = ("bdfghjklmnprstvz", "aeiou")


def write_synthetic_cohort(
    names: DataFrame,
    size: int,
    output_folder: str,
    seed: int = DEFAULT_SEED,
    course: Course = STANDARD_COURSE,
    faulty_percent: int = 0,
) -> DataFrame:
    """Generate ``size`` students and write their roster, score sheet and quiz files. Returns the generated students.

    To test the audits, each fault in `inject_faults` is applied to ``faulty_percent`` percent of the sheet's rows.
    Logins have five digits, so above 100,000 students a few collide, and grading reports those as ambiguous.
    """
    students = checkpoint(
        _validate_student_numbers(generate_students(names, size, seed, course))
    )
    cohort = build_cohort(students, course)
    if faulty_percent:
        cohort = cohort._replace(
            sheet=inject_faults(cohort.sheet, faulty_percent, seed)
        )
    write_cohort(cohort, output_folder, course)
    return students


def generate_names(spark: SparkSession, count: int = 20_000) -> DataFrame:
    """Generate ``first_name`` and ``last_name`` values from random syllables, for when no real names are available."""

    def random_name(column: str, n_syllables: int) -> Column:
        letters = [
            substr(
                lit(alphabet),
                random_integer(0, f"{column} {position}", "id", 1, len(alphabet)),
                lit(1),
            )
            for position, alphabet in enumerate(SYLLABLE_LETTERS * n_syllables)
        ]
        return initcap(concat(*letters)).alias(column)

    return spark.range(count).select(
        random_name("first_name", 2), random_name("last_name", 3)
    )


def generate_students(
    names: DataFrame,
    size: int,
    seed: int = DEFAULT_SEED,
    course: Course = STANDARD_COURSE,
) -> DataFrame:
    """Generate students 1..size, sampling from the distinct ``first_name`` and ``last_name`` values of ``names``.

    Every random value is a hash of the seed and ``student_no``, so the cohort is reproducible on any cluster.
    """
    if size < 0:
        raise ValueError(f"A cohort cannot have {size} students.")

    def sample_int(salt: str, low: int, high: int) -> Column:
        return random_integer(seed, salt, "student_no", low, high)

    def sample_marks(assessments: list[Assessment]) -> Column:
        marks = (
            sample_int(
                a.name,
                a.max_points * MIN_SCORE_PERCENT[a.category] // 100,
                a.max_points,
            )
            for a in assessments
        )
        return array(*marks).cast("array<int>")

    students = _with_random_names(
        names.sparkSession.range(1, size + 1).toDF("student_no"), names, seed
    )
    return students.select(
        "student_no",
        sample_int("student_number", *STUDENT_NUMBER_RANGE).alias("student_number"),
        "first_name",
        when(sample_int("has_middle_name", 0, 1) == 1, col("middle_name")).alias(
            "middle_name"
        ),
        "last_name",
        sample_int("section", *SECTION_RANGE).cast("int").alias("section_number"),
        sample_marks(course.homeworks).alias("homework_points"),
        sample_marks(course.exams).alias("exam_points"),
        sample_marks(course.quizzes).alias("quiz_points"),
    )


def _with_random_names(students: DataFrame, names: DataFrame, seed: int) -> DataFrame:
    """Index the distinct first and last names, then assign each student three names by joining on random indexes."""
    distinct_names = filter_non_empty(
        names.unpivot([], list(NAME_COLUMNS), "pool", "name"), ["name"]
    ).distinct()
    pools = stage_table(
        RangePartitionedRows(distinct_names, ["pool"], ["name"]).numbered("name_no"),
        "names",
    )
    pool_sizes = pools.agg(
        *(count_if(col("pool") == pool).alias(pool) for pool in NAME_COLUMNS)
    ).first()
    for column, pool in NAME_POOLS.items():
        name_lookup = pools.filter(col("pool") == pool).select(
            "name_no", col("name").alias(column)
        )
        random_index = random_integer(
            seed, column, "student_no", 1, max(pool_sizes[pool], 1)
        )
        students = students.withColumn("name_no", random_index).join(
            name_lookup, "name_no", "left"
        )
    return students.drop("name_no")


def build_cohort(students: DataFrame, course: Course = STANDARD_COURSE) -> Cohort:
    """Build a cohort in which every generated student enrolled, took every quiz and submitted at the deadline."""
    null_columns = dict.fromkeys(
        ["modifier", "netid", "email"], lit(None).cast("string")
    )
    registrations = students.withColumnsRenamed(
        {"student_no": "registration_id", "section_number": "section_id"}
    )
    roster = with_roster_columns(registrations.withColumns(null_columns))

    def get_points(assessment: Assessment) -> Column:
        return get(f"{assessment.category}_points", assessment.number - 1)

    sheet_columns = {"sid": match_key("netid")}
    for assessment in course.sheet_assessments:
        sheet_columns[assessment.name] = get_points(assessment)
        sheet_columns[assessment.max_column] = lit(assessment.max_points)
        sheet_columns[assessment.time_column] = lit(assessment.due_at)
    quiz_entries = [
        (lit(quiz_file(quiz.number)), get_points(quiz)) for quiz in course.quizzes
    ]
    quiz_students = roster.withColumn("email", match_key("email_address"))
    quizzes = to_long(
        quiz_students, ["email", *NAME_COLUMNS], ["file_name", "grade"], quiz_entries
    )
    return Cohort(roster, roster.withColumns(sheet_columns), quizzes)


def inject_faults(
    sheet: DataFrame, percent: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject two common faults: a first name that does not match the quizzes, and a null first assessment mark."""

    def should_inject(fault: str) -> Column:
        return random_integer(seed, fault, "sid", 1, 100) <= percent

    mismatched_name = coalesce("middle_name", substring("first_name", 1, 1))
    overrides = {
        "first_name": when(should_inject("other_name"), mismatched_name).otherwise(
            col("first_name")
        )
    }
    for column in points_columns(sheet.columns)[:1]:
        overrides[column] = when(~should_inject("unmarked"), col(column))
    return sheet.withColumns(overrides)


def _validate_student_numbers(students: DataFrame) -> DataFrame:
    number = col("student_number")
    error = raise_error(concat(lit("No seven-digit number for student "), "student_no"))
    return students.withColumn(
        "student_number", when(is_student_number(number), number).otherwise(error)
    )
