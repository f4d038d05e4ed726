"""Estimate the difficulty of each homework and exam, adjusted for the ability of the students who submitted it."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, isnotnull, lower, zeroifnull

from markloom.course import STANDARD_COURSE, Course
from markloom.operators.columns import filter_non_empty
from markloom.workspace import literal_table

_SCHEMA = "assessment string, n_students bigint, raw_mean double, adjusted_mean double"


def fit_difficulty(grades: DataFrame, course: Course = STANDARD_COURSE) -> DataFrame:
    """Fit ``score ratio = mean + student effect + assessment effect`` with a unit ridge penalty on all effects.

    At the optimum, the effect of a student with k scores is the sum of their partial residuals divided by k + 1.
    Substituting this leaves one linear equation per assessment, whose coefficients are sums over students.
    A single pass therefore gives the exact solution, and only one row per assessment is collected.
    """
    assessments = course.sheet_assessments
    score_ratios = (
        filter_non_empty(grades, ["sid"])
        .groupBy(lower("sid"))
        .agg(
            *(
                expr(
                    f"max(if({a.max_column} > 0, {a.name} / {a.max_column}, NULL)) AS {a.name}"
                )
                for a in assessments
            )
        )
    )
    equations = sorted(
        _build_normal_equations(score_ratios, [a.name for a in assessments]).collect(),
        key=lambda row: row.position,
    )
    if not equations:
        return literal_table(grades.sparkSession, [], _SCHEMA)

    positions, counts, sums, student_terms, overlaps = map(np.array, zip(*equations))
    overlaps = overlaps[:, positions]
    mean = sums.sum() / counts.sum()
    rhs = sums - mean * counts - (student_terms - mean * overlaps.sum(axis=1))
    effects = np.linalg.solve(np.diag(counts + 1) - overlaps, rhs)
    names = [assessments[position].name for position in positions]
    return literal_table(
        grades.sparkSession, zip(names, counts, sums / counts, mean + effects), _SCHEMA
    )


def _build_normal_equations(score_ratios: DataFrame, names: list[str]) -> DataFrame:
    """Aggregate the normal equation terms for each scored assessment, over the students who have a score for it.

    ``student_part`` sums each student's total score ratio divided by k + 1, and ``overlaps[j]`` sums 1 / (k + 1) over
    students who also have a score for assessment j. Students with the same missingness pattern are pre-aggregated.
    """
    score_mask = array(*(isnotnull(name).cast("int") for name in names)).alias("marked")
    patterns = score_ratios.groupBy(score_mask).agg(
        count("*").alias("n"),
        array(*(zeroifnull(F.sum(name)) for name in names)).alias("sums"),
    )
    exploded = patterns.selectExpr(
        "n",
        "marked",
        "aggregate(marked, 1, (k, flag) -> k + flag) AS divisor",
        "aggregate(sums, 0D, (total, part) -> total + part) AS total",
        "posexplode(sums) AS (position, share_sum)",
    ).filter("marked[position] = 1")
    return exploded.groupBy("position").agg(
        expr("sum(n) AS n_students"),
        expr("sum(share_sum) AS share_sum"),
        expr("sum(total / divisor) AS student_part"),
        array(
            *(expr(f"sum(n * marked[{j}] / divisor)") for j in range(len(names)))
        ).alias("overlaps"),
    )
