"""Row-wise expressions for computing scores and grades.

Sums are evaluated left to right, because floating-point rounding can change a grade.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from markloom.course import FAILING_GRADE

EPSILON = 1e-12


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns: null if any is null, 0 if there are none."""
    columns = list(columns)
    return reduce(operator.add, columns) if columns else lit(0)


def total_points(columns: Iterable[str]) -> Column:
    """Sum the named columns, treating nulls as 0. Integers are summed as 64-bit longs."""
    return expr(" + ".join(["0L", *(f"coalesce(`{name}`, 0)" for name in columns)]))


def ratio_or_zero(points: Column | str, max_points: Column | str) -> Column:
    """Return ``points / max_points``, or 0 if either is null or ``max_points`` is 0."""
    return coalesce(try_divide(points, max_points), lit(0.0))


def mean_ratio(marks: Sequence[tuple[Column | str, Column | str]]) -> Column:
    """Return the mean of `ratio_or_zero` over ``(points, max_points)`` pairs, or 0 if there are none."""
    return ratio_or_zero(
        sum_columns(ratio_or_zero(*mark) for mark in marks), lit(len(marks))
    )


def weighted_score(weights: Iterable[tuple[str, Column | float]]) -> Column:
    """Return the weighted sum of the ``<component>_score`` columns."""
    return sum_columns(
        col(f"{component}_score") * weight for component, weight in weights
    )


def ceil_percent(score: Column) -> Column:
    return ceil(score * 100)


def letter_grade(percent: Column, bands: Iterable[tuple[str, Column | int]]) -> Column:
    """Return the first letter whose threshold ``percent`` meets. Null input returns null, not a failing grade."""
    grade_expr = when(isnull(percent), None)
    for letter, threshold in bands:
        grade_expr = grade_expr.when(percent >= threshold, letter)
    return grade_expr.otherwise(FAILING_GRADE)


def clip_to_unit(score: Column | str) -> Column:
    return least(greatest(score, lit(0.0)), lit(1.0))


def zero_if_negligible(value: Column) -> Column:
    """Replace values with magnitude below `EPSILON` with 0 to suppress floating-point noise."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)
