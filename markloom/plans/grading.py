"""End-to-end grading pipeline with optional stage tracing."""

from dataclasses import replace
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, isnotnull, lit, lower, zeroifnull

from markloom.course import STANDARD_COURSE, Course
from markloom.operators.columns import to_long, filter_non_empty
from markloom.operators.consensus import count_variants
from markloom.plans import matching, scoring
from markloom.plans.quizzes import (
    NAME_COLUMNS,
    TAKER_KEY_COLUMNS,
    filter_course_quiz_rows,
)
from markloom.sources.cohort import Cohort
from markloom.workspace import run_concurrently, stage_table

STAGES = (
    "roster_read",
    "sheet_read",
    "quizzes_read",
    "quizzes_merged",
    "roster_joined",
    "quizzes_joined",
    "repeats_removed",
    "combined",
    "graded",
)


def grade(cohort: Cohort, course: Course = STANDARD_COURSE) -> DataFrame:
    """Return the result sheet with each matched student's marks, scores and letter grade."""
    return GradingRun(cohort, course).results


def grade_matches(
    sources: matching.Sources, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Run `match_students` and add scores and letter grades. Ambiguous logins are kept and flagged.

    Each source is scored before the joins, so a report that selects only scores avoids shuffling individual marks.
    """
    scored_sources = replace(
        sources,
        entries=scoring.with_homework_scores(
            scoring.with_exam_scores(sources.entries), course
        ),
        takers=scoring.with_quiz_scores(sources.takers, course),
    )
    matched = matching.match_students(scored_sources, compared=sources.columns)
    ordered_columns = dict.fromkeys([*sources.columns, *matched.columns])
    return scoring.with_final_grade(matched.selectExpr(*ordered_columns), course)


class GradingRun:
    """Grading pipeline for one cohort. With ``trace``, it also shows where students are dropped or duplicated."""

    def __init__(
        self, cohort: Cohort, course: Course = STANDARD_COURSE, trace: bool = False
    ) -> None:
        self._cohort = cohort
        self._course = course
        self._trace = trace
        self._sources = matching.prepare_strict_sources(cohort, course)

    @cached_property
    def results(self) -> DataFrame:
        """One row per unambiguously matched student."""
        return matching.drop_ambiguous(grade_matches(self._sources, self._course))

    @cached_property
    def stages(self) -> dict[str, DataFrame]:
        """Intermediate DataFrames keyed by stage name; empty unless tracing is enabled."""
        if not self._trace:
            return {}
        columns = self._sources.columns
        roster_joined = matching.join_roster_and_sheet(
            self._cohort.roster, self._cohort.sheet
        )
        quizzes_joined = (
            roster_joined.join(self._sources.takers, list(TAKER_KEY_COLUMNS))
            .fillna(0)
            .select(columns)
        )
        return {
            "roster_read": self._cohort.roster,
            "sheet_read": self._cohort.sheet,
            "quizzes_read": filter_course_quiz_rows(self._cohort.quizzes, self._course),
            "quizzes_merged": self._sources.takers,
            "roster_joined": roster_joined,
            "quizzes_joined": quizzes_joined,
            "repeats_removed": quizzes_joined.distinct(),
            "combined": self.results.select(columns),
            "graded": scoring.filter_graded(self.results),
        }

    def stage_sizes(self) -> DataFrame:
        """Return the row count of each stage as ``stage_no, stage_name, n_rows``.

        Each source is scanned once and aggregated into counts per key. Join cardinalities are computed by multiplying
        those counts, so a key that would cause a row explosion is reported without materializing the joined rows.
        """
        if not self._trace:
            raise ValueError("Stage sizes need a run with trace=True.")
        roster_counts, sheet_counts, quiz_counts = self._tallies()
        valid_takers = filter_non_empty(quiz_counts, TAKER_KEY_COLUMNS)
        pairs = reduce(
            DataFrame.union,
            filter(
                None,
                matching.pair_students(
                    matching.Sources(roster_counts, sheet_counts, valid_takers)
                ),
            ),
        )
        count_dfs = [
            roster_counts.selectExpr("sid", "roster_rows AS roster_read"),
            sheet_counts.selectExpr("sid", "sheet_rows AS sheet_read"),
            quiz_counts.selectExpr("quiz_rows AS quizzes_read"),
            valid_takers.selectExpr("1L AS quizzes_merged"),
            pairs.selectExpr(
                "sid",
                "roster_rows * sheet_rows AS quizzes_joined",
                "roster_variants * sheet_variants AS repeats_removed",
                "int(has_score) AS scored",
            ),
        ]
        counts = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
        )
        login_counts = (
            counts.groupBy("sid")
            .agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
            .selectExpr(
                "*",
                "if(sid IS NULL, 0, roster_read * sheet_read) AS roster_joined",
                "int(repeats_removed = 1) AS combined",
                "if(repeats_removed = 1, scored, 0) AS graded",
            )
        )
        totals = login_counts.agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in STAGES)
        )
        stages = [
            (lit(stage_no), lit(name), name) for stage_no, name in enumerate(STAGES, 1)
        ]
        return to_long(totals, [], ["stage_no", "stage_name", "n_rows"], stages)

    def _tallies(self) -> list[DataFrame]:
        """Count total and distinct rows per key in each source, flagging sheet keys whose maxima allow a final score."""
        roster_df = matching.select_roster_keys(self._cohort.roster).fillna(0)
        sheet_df = self._sources.entries
        course = self._course
        component_scores = scoring.with_homework_scores(
            scoring.with_exam_scores(sheet_df), course
        )
        scored = scoring.with_final_grade(
            component_scores.withColumn("quiz_score", lit(0.0)), course
        )
        sheet_df = scored.select(
            *sheet_df.columns, isnotnull("final_score").alias("has_score")
        )
        quiz_df = filter_course_quiz_rows(self._cohort.quizzes, course).withColumn(
            "email", lower("email")
        )
        count_dfs = [
            _count_duplicates(roster_df, ["sid", "email"], "roster"),
            _count_duplicates(
                sheet_df,
                ["sid", *NAME_COLUMNS],
                "sheet",
                bool_or("has_score").alias("has_score"),
            ),
            quiz_df.groupBy(*TAKER_KEY_COLUMNS).agg(count("*").alias("quiz_rows")),
        ]
        return run_concurrently(
            roster_df.sparkSession,
            [partial(stage_table, df, "tally") for df in count_dfs],
        )


def _count_duplicates(
    df: DataFrame, keys: list[str], prefix: str, *extra_aggs: Column
) -> DataFrame:
    renames = {"n_rows": f"{prefix}_rows", "n_variants": f"{prefix}_variants"}
    return count_variants(df, keys, *extra_aggs).withColumnsRenamed(renames)
