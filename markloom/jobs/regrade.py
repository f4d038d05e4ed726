"""Incrementally update a stored grades table from the correction log, regrading only the affected students."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, greatest, isnull, lower, when

from markloom.course import STANDARD_COURSE, Course
from markloom.operators.columns import filter_non_empty
from markloom.operators.skew import lookup_join
from markloom.plans.corrections import apply_changes, change_column, get_latest_changes
from markloom.plans.quizzes import NAME_COLUMNS
from markloom.plans.scoring import score_students
from markloom.sources.keyed_table import KeyedTable
from markloom.sources.layout import mark_columns, points_columns
from markloom.workspace import run_concurrently

_GRADE_COLUMNS = ("final_score", "ceiling_score", "final_grade")
_CHANGE_TYPE = "struct<changed_at timestamp, correction_id bigint, new_points int, new_text string>"


class GradeStore:
    """Manages the ``grades`` and ``rejected_corrections`` tables in one folder.

    Each student's row stores the latest change to each cell (last write wins). Older or duplicate corrections
    are no-ops, so applying the log is idempotent and independent of order and batching.
    """

    def __init__(
        self, spark: SparkSession, folder: str, course: Course = STANDARD_COURSE
    ) -> None:
        self._course = course
        self._grades = KeyedTable(spark, f"{folder}/grades", ["sid"])
        self._rejected = KeyedTable(
            spark,
            f"{folder}/rejected_corrections",
            ["correction_id"],
            "correction_id bigint, sid string, target_column string, problem string",
        )

    def exists(self) -> bool:
        return self._grades.version() >= 0

    def create(self, results: DataFrame) -> None:
        """Initialize the grades table from an uncorrected result sheet. No-op if the table already exists."""
        quiz_columns = [quiz.points_column for quiz in self._course.quizzes]
        null_changes = [
            f"CAST(NULL AS {_CHANGE_TYPE}) AS {change_column(t)}"
            for t in points_columns(results.columns)
        ]
        columns = [
            "sid",
            "section_id",
            *mark_columns(results.columns),
            *quiz_columns,
            *_GRADE_COLUMNS,
        ]
        initial = results.selectExpr(
            *columns,
            "final_grade AS previous_grade",
            "0 AS n_corrected_cells",
            *null_changes,
        )
        self._grades.merge(initial, version=0)

    def apply(self, corrections: DataFrame, sheet: DataFrame) -> None:
        """Merge points corrections for stored students. Reject the rest, using ``sheet`` to determine the reason."""
        current_grades = self._grades.read()
        merge_tasks = [
            partial(self._grades.merge, self._regraded(current_grades, corrections)),
            partial(
                self._rejected.merge,
                rejected_corrections(corrections, current_grades, sheet),
            ),
        ]
        run_concurrently(current_grades.sparkSession, merge_tasks)

    def grades(self) -> DataFrame:
        """Return the current grades, with the original letter grade and the number of corrected cells."""
        return self._grades.read().select(
            "sid", "section_id", *_GRADE_COLUMNS, "previous_grade", "n_corrected_cells"
        )

    def rejected(self) -> DataFrame:
        return self._rejected.read()

    def _regraded(self, current_grades: DataFrame, corrections: DataFrame) -> DataFrame:
        targets = points_columns(current_grades.columns)
        change_columns = [change_column(target) for target in targets]
        incoming = get_latest_changes(corrections, targets).toDF(
            "sid", *(f"new_{name}" for name in change_columns)
        )
        has_newer_change = " OR ".join(
            f"NOT ({name} <=> greatest({name}, new_{name}))" for name in change_columns
        )
        latest_changes = {
            name: greatest(name, f"new_{name}") for name in change_columns
        }
        affected_students = (
            current_grades.join(incoming, "sid")
            .filter(has_newer_change)
            .withColumns(latest_changes)
        )
        corrected = apply_changes(affected_students, targets).fillna(0, targets)
        return score_students(corrected, self._course).select(current_grades.columns)


def rejected_corrections(
    corrections: DataFrame, students: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Return the distinct corrections that cannot change a grade, each with the first ``problem`` that applies.

    - ``unknown_student``: the sid is not on the score sheet. Resubmit with the correct sid.
    - ``name_change``: valid for the sheet, but does not affect points.
    - ``ungraded_student``: the student is unmatched or ambiguous, which a correction cannot fix.
    - ``unknown_target``: the points column does not exist. Resubmit with the correct column.
    """
    target = col("target_column")
    sheet_logins = filter_non_empty(sheet, ["sid"]).selectExpr(
        "lower(sid) AS login", "false AS is_graded"
    )
    known_logins = sheet_logins.union(students.selectExpr("sid", "true")).groupBy(
        "login"
    )
    known_logins = known_logins.agg(bool_or("is_graded").alias("is_graded"))
    reason = (
        when(isnull("is_graded"), "unknown_student")
        .when(target.isin(*NAME_COLUMNS), "name_change")
        .when(~col("is_graded"), "ungraded_student")
        .when(~target.isin(points_columns(students.columns)), "unknown_target")
    )
    return (
        lookup_join(
            corrections.withColumn("login", lower("sid")),
            known_logins,
            ["login"],
            "left",
        )
        .select("correction_id", "sid", "target_column", reason.alias("problem"))
        .dropna(subset="problem")
        .distinct()
    )
