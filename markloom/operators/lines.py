"""Linear regressions, correlations and confidence bands computed from a single mergeable aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    reverse,
    signum,
    sqrt,
    try_divide,
    when,
)

from markloom.operators.columns import to_long, append_null_row
from markloom.operators.distributions import generate_grid_indices, grid_position

BAND_POINTS = 100
# The 97.5th percentile of the standard normal distribution.
Z_95 = 1.959964


def fit_linear_regressions(
    df: DataFrame, group: Sequence[str], x: str, y: str, *extra_aggs: Column
) -> DataFrame:
    """Fit a least-squares regression of y on x per group, ignoring rows where either is null.

    Returns ``n_pairs, slope, intercept, correlation``, the underlying statistics
    (``mean_x, mean_y, min_x, max_x, sxx, sxy, syy``) and any ``extra_aggs``. Slope and intercept are null if x is
    constant, and the correlation is null if either variable is. Constant values are detected by comparing min
    and max, since floating-point error can make a zero variance come out non-zero.
    """
    paired_x = when(isnotnull(y), col(x))
    paired_y = when(isnotnull(x), col(y))
    moments = df.groupBy(*group).agg(
        regr_count(y, x).alias("n_pairs"),
        avg(paired_x).alias("mean_x"),
        avg(paired_y).alias("mean_y"),
        F.min(paired_x).alias("min_x"),
        F.max(paired_x).alias("max_x"),
        (F.min(paired_y) < F.max(paired_y)).alias("y_varies"),
        regr_sxx(y, x).alias("sxx"),
        regr_sxy(y, x).alias("sxy"),
        regr_syy(y, x).alias("syy"),
        *extra_aggs,
    )
    x_varies = col("min_x") < col("max_x")
    slope = when(x_varies, try_divide("sxy", "sxx"))
    correlation = try_divide("sxy", sqrt(col("sxx") * col("syy")))
    return moments.withColumns(
        {
            "slope": slope,
            "intercept": col("mean_y") - slope * col("mean_x"),
            "correlation": when(
                x_varies & col("y_varies"), _clamp_correlation(correlation)
            ),
        }
    )


def _clamp_correlation(correlation: Column) -> Column:
    return when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a, column_b, n_pairs, correlation`` for each ordered column pair, excluding nulls pairwise."""
    column_pairs = [list(pair) for pair in combinations_with_replacement(columns, 2)]
    entries = [(lit(pair_no), *pair) for pair_no, pair in enumerate(column_pairs)]
    long_df = to_long(
        append_null_row(df.select(*columns)), [], ["pair_no", "a", "b"], entries
    )
    fits = fit_linear_regressions(long_df, ["pair_no"], "a", "b").withColumn(
        "names", get(lit(column_pairs), "pair_no")
    )
    symmetric_df = fits.withColumn(
        "names", explode(array_distinct(array("names", reverse("names"))))
    )
    return symmetric_df.selectExpr(
        "names[0] AS column_a",
        "names[1] AS column_b",
        "n_pairs",
        "if(names[0] = names[1], round(correlation), correlation) AS correlation",
    )


def generate_fitted_points(fits: DataFrame, points: int = BAND_POINTS) -> DataFrame:
    """Generate ``point_no, x, fitted`` evenly over the x range of each `fit_linear_regressions` row with a slope."""
    return (
        fits.filter(isnotnull("slope"))
        .select("*", generate_grid_indices(points))
        .withColumn("x", grid_position(col("min_x"), col("max_x"), points))
        .withColumn("fitted", col("intercept") + col("slope") * col("x"))
    )


def confidence_band(fits: DataFrame, points: int = BAND_POINTS) -> DataFrame:
    """Return fitted points with 95% confidence bounds ``band_low`` and ``band_high``, null if ``n_pairs`` < 3."""
    n = col("n_pairs")
    x_deviation = col("x") - col("mean_x")
    fitted = col("fitted")
    residual_sum_squares = greatest(col("syy") - col("slope") * col("sxy"), lit(0.0))
    residual_std_error = when(n > 2, sqrt(try_divide(residual_sum_squares, n - 2)))
    half_width = (
        Z_95 * residual_std_error * sqrt(1 / n + x_deviation * x_deviation / col("sxx"))
    )
    return generate_fitted_points(fits, points).withColumns(
        {"band_low": fitted - half_width, "band_high": fitted + half_width}
    )
