"""Tables that follow the quiz deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from markloom.course import STANDARD_COURSE, Course
from markloom.operators.skew import lookup_join
from markloom.plans.grading import grade_matches
from markloom.plans.matching import (
    AMBIGUOUS,
    Sources,
    select_roster_keys,
    select_sheet_marks,
    drop_ambiguous,
)
from markloom.plans.quizzes import (
    TAKER_KEY_COLUMNS,
    filter_course_quiz_rows,
    best_grades_by_taker,
)
from markloom.sources.buckets import read_buckets
from markloom.streaming.live_table import LiveTable


class LiveFinalGrades(LiveTable):
    """Final grades for a fixed roster and score sheet. A quiz that a student has not yet taken counts 0.

    The stream's state is each taker's best grade per quiz, and a batch regrades only the takers in it. A login
    that comes to match a second taker is ambiguous for good: its row stays as a marker, but is not shown.
    """

    keys = ["sid"]
    schema = (
        "sid string, taker struct<email string, first_name string, last_name string>, section_id bigint, "
        f"quiz_score double, final_score double, ceiling_score bigint, final_grade string, {AMBIGUOUS} boolean"
    )

    def __init__(
        self,
        quizzes: DataFrame,
        roster: DataFrame,
        sheet: DataFrame,
        folder: str,
        course: Course = STANDARD_COURSE,
    ) -> None:
        super().__init__(quizzes, folder)
        self._links = select_roster_keys(roster).fillna(0)
        self._entries = select_sheet_marks(sheet).fillna(0)
        self._course = course

    def prepare(self) -> None:
        self._links, self._entries = self.stage_fixed(
            self._links, "email"
        ), self.stage_fixed(self._entries, "sid")

    def updates(self) -> DataFrame:
        return best_grades_by_taker(self.source, self._course)

    def rows_to_merge(self, batch: DataFrame, batch_no: int) -> DataFrame:
        takers = self.stage(batch, "takers")
        # Once stored, the few keys of a small batch are broadcast, and the buckets that hold them are only scanned.
        links = self.stage(read_buckets(self._links, takers.select("email")), "links")
        entries = self.stage(
            read_buckets(self._entries, links.select("sid")), "entries"
        )
        regraded = grade_matches(
            Sources(links, entries, takers), self._course
        ).withColumn("taker", struct(*TAKER_KEY_COLUMNS))

        stored = self.table.read(keys=links)
        earlier = stored.select("sid", "taker", AMBIGUOUS).toDF(
            "sid", "earlier_taker", "was_ambiguous"
        )
        ambiguous = expr(
            f"({AMBIGUOUS} OR was_ambiguous OR taker <> earlier_taker) IS TRUE"
        )
        return (
            regraded.join(earlier, "sid", "left")
            .withColumn(AMBIGUOUS, ambiguous)
            .select(self.columns)
        )

    def read(self) -> DataFrame:
        return drop_ambiguous(self.table.read()).drop("taker")


class LiveSectionQuizMeans(LiveTable):
    """Each section's running count, mean and extremes of the grades in each quiz. Retakes count too."""

    keys = ["section_id", "quiz_no"]
    schema = (
        "section_id bigint, quiz_no int, n_grades bigint, sum_grades bigint, min_grade int, max_grade int, "
        "last_delivered_at timestamp"
    )

    def __init__(
        self,
        quizzes: DataFrame,
        roster: DataFrame,
        folder: str,
        course: Course = STANDARD_COURSE,
    ) -> None:
        super().__init__(quizzes, folder)
        self._sections = (
            select_roster_keys(roster)
            .select("email", "section_id")
            .fillna(0)
            .dropna()
            .distinct()
        )
        self._course = course

    def prepare(self) -> None:
        self._sections = self.stage_fixed(self._sections, "email")

    def updates(self) -> DataFrame:
        return (
            filter_course_quiz_rows(self.source, self._course)
            .dropna(subset="grade")
            .selectExpr(
                "lower(email) AS email",
                "quiz_no",
                "1 AS n_grades",
                "grade AS sum_grades",
                "grade AS min_grade",
                "grade AS max_grade",
                "delivered_at AS last_delivered_at",
            )
        )

    def rows_to_merge(self, batch: DataFrame, batch_no: int) -> DataFrame:
        # Adding up per email first keeps a shared login from being copied, row by row, into all its sections.
        by_email = self.stage(
            _merge_partial_aggregates(batch, ["email", "quiz_no"]), "emails"
        )
        sections = read_buckets(self._sections, by_email.select("email"))
        arrived = self.stage(
            _merge_partial_aggregates(
                lookup_join(sections, by_email, ["email"]), self.keys
            ),
            "figures",
        )
        return _merge_partial_aggregates(
            self.table.read(keys=arrived).unionByName(arrived), self.keys
        )

    def read(self) -> DataFrame:
        mean = col("sum_grades") / col("n_grades")
        return (
            self.table.read()
            .withColumn("sum_grades", mean)
            .withColumnRenamed("sum_grades", "mean_grade")
        )


def _merge_partial_aggregates(figures: DataFrame, keys: list[str]) -> DataFrame:
    return figures.groupBy(*keys).agg(
        F.sum("n_grades").alias("n_grades"),
        F.sum("sum_grades").alias("sum_grades"),
        F.min("min_grade").alias("min_grade"),
        F.max("max_grade").alias("max_grade"),
        F.max("last_delivered_at").alias("last_delivered_at"),
    )
