"""Reports by teaching section. Students with a missing section are grouped under section 0."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    regr_slope,
    stddev_samp,
    when,
)

from markloom.course import STANDARD_COURSE, Course
from markloom.operators.columns import to_long
from markloom.operators.quantiles import QUARTILES, exact_quantiles
from markloom.operators.ranking import top_k_per_group
from markloom.operators.skew import lookup_join
from markloom.plans.matching import select_roster_keys
from markloom.plans.scoring import filter_graded
from markloom.reports.scores import pass_rate
from markloom.workspace import checkpoint

# A quiz score range below this threshold is only rounding error, so the regression slope is null.
MIN_QUIZ_SCORE_RANGE = 1e-9


def letter_grade_stats(results: DataFrame) -> DataFrame:
    """Return student counts and mean final scores by grade and section. Reports can reuse this as ``figures``."""
    grouped = filter_graded(results).groupBy("final_grade", "section_id")
    return grouped.agg(
        count("*").alias("n_students"), avg("final_score").alias("mean_final_score")
    )


def grade_counts(results: DataFrame, figures: DataFrame | None = None) -> DataFrame:
    """Count students by letter grade and section."""
    return (letter_grade_stats(results) if figures is None else figures).drop(
        "mean_final_score"
    )


def mean_scores(results: DataFrame, figures: DataFrame | None = None) -> DataFrame:
    """Return the mean final score by letter grade and section."""
    return (letter_grade_stats(results) if figures is None else figures).drop(
        "n_students"
    )


def score_profiles(results: DataFrame) -> DataFrame:
    """Return each section's final score statistics, pass rate and final-on-quiz slope, along with the cohort mean."""
    students = filter_graded(
        checkpoint(
            results.select("section_id", "quiz_score", "final_score", "final_grade")
        )
    )
    has_quiz_variance = (
        F.max("quiz_score") - F.min("quiz_score") >= MIN_QUIZ_SCORE_RANGE
    )
    section_stats = students.groupBy("section_id").agg(
        count("*").alias("n_students"),
        avg("final_score").alias("mean_score"),
        stddev_samp("final_score").alias("stddev_score"),
        pass_rate().alias("pass_rate"),
        when(has_quiz_variance, regr_slope("final_score", "quiz_score")).alias(
            "quiz_slope"
        ),
    )
    medians = exact_quantiles(
        students, ["section_id"], "final_score", {"median_score": 0.5}
    )
    return (
        section_stats.join(medians, "section_id")
        .select(
            "section_id",
            "n_students",
            "mean_score",
            "stddev_score",
            "median_score",
            "pass_rate",
            "quiz_slope",
        )
        .withColumn("cohort_mean_score", students.agg(avg("final_score")).scalar())
    )


def approx_quartiles(results: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate each section's final score quartiles from a mergeable sketch, with a rank error of 1 / ``accuracy``."""
    percentiles = percentile_approx("final_score", list(QUARTILES.values()), accuracy)
    quartiles = [percentiles[index].alias(name) for index, name in enumerate(QUARTILES)]
    return (
        filter_graded(results)
        .groupBy("section_id")
        .agg(count("*").alias("n_students"), *quartiles)
    )


def top_students(results: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` students in each section by final score, breaking ties by ``sid``."""
    students = filter_graded(results).select(
        "section_id", "sid", "final_score", "final_grade"
    )
    return top_k_per_group(
        students, ["section_id"], [desc("final_score"), "sid"], k
    ).select(
        "section_id",
        "place",
        "sid",
        "final_score",
        "final_grade",
        col("group_size").alias("section_size"),
    )


def homework_completion(
    roster: DataFrame, sheet: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Return the fraction of each section's enrolled students with points or a submission time for each homework."""
    homeworks = course.homeworks
    enrolled = (
        select_roster_keys(roster)
        .select("sid", "section_id")
        .fillna(0)
        .dropna()
        .distinct()
    )
    submission_flags = sheet.groupBy(lower("sid").alias("sid")).agg(
        *(
            bool_or(isnotnull(item.name) | isnotnull(item.time_column)).alias(item.name)
            for item in homeworks
        )
    )
    section_counts = (
        lookup_join(enrolled, submission_flags, ["sid"], "left")
        .groupBy("section_id")
        .agg(
            count("*").alias("size"),
            *(count_if(item.name).alias(item.name) for item in homeworks),
        )
    )
    entries = [(lit(item.number), "size", item.name) for item in homeworks]
    homework_counts = to_long(
        section_counts,
        ["section_id"],
        ["homework_no", "n_students", "n_completed"],
        entries,
    )
    return homework_counts.withColumn(
        "completion_rate", col("n_completed") / col("n_students")
    )
