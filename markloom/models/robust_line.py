"""Linear regression with Huber loss, robust to outliers such as dropouts and mistyped scores."""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, least, lit, posexplode, signum, when

from markloom.operators.lines import fit_linear_regressions
from markloom.workspace import checkpoint, literal_table

# Residuals above this magnitude are penalised linearly instead of quadratically.
HUBER_THRESHOLD = 0.05
# Weights of the outlier term in the approximate Hessian. 1 gives reweighted least squares, which always descends but
# slowly; values near 0 approach Newton's method, which is fast but may overshoot. Each iteration tries them all.
DAMPINGS = (1.0, 1e-1, 1e-2, 1e-3, 1e-4, 1e-5)
# Convergence tolerance on the relative improvement in mean loss.
TOLERANCE = 1e-9


def fit_huber_line(
    df: DataFrame, x: str, y: str, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Fit a Huber regression of y on x.

    Returns one row: ``n_pairs, slope, intercept, mean_loss``. The last three are null if x is constant.
    """
    pairs = checkpoint(df.select(x, y)).dropna()
    ols_fit = fit_linear_regressions(pairs, [], x, y).first()
    result = (ols_fit.n_pairs, None, None, None)
    if ols_fit.slope is not None:
        centred = pairs.select((col(x) - ols_fit.mean_x).alias("x"), col(y).alias("y"))
        best = _minimise_huber_loss(
            centred, np.array([ols_fit.mean_y, ols_fit.slope]), threshold
        )
        centred_intercept, slope = best.line
        result = (
            ols_fit.n_pairs,
            slope,
            centred_intercept - slope * ols_fit.mean_x,
            best.loss,
        )
    schema = "n_pairs bigint, slope double, intercept double, mean_loss double"
    return literal_table(df.sparkSession, [result], schema)


def _minimise_huber_loss(points: DataFrame, line: np.ndarray, threshold: float) -> Row:
    """Optimise ``line``, given as (intercept, slope), until an iteration no longer reduces the loss."""
    best = _select_best_line(points, [line], threshold)
    while True:
        neg_gradient = np.array(best.pull)
        inlier_hessian, outlier_hessian = np.reshape(best.inner, (2, 2)), np.reshape(
            best.outer, (2, 2)
        )
        steps = [
            np.linalg.lstsq(inlier_hessian + damping * outlier_hessian, neg_gradient)[0]
            for damping in DAMPINGS
        ]
        if max(neg_gradient @ step for step in steps) <= TOLERANCE * best.loss:
            return best
        candidate = _select_best_line(
            points, [best.line + step for step in steps], threshold
        )
        if candidate.loss >= best.loss * (1 - TOLERANCE):
            return best
        best = candidate


def _select_best_line(
    points: DataFrame, lines: list[np.ndarray], threshold: float
) -> Row:
    """Evaluate all candidates in one pass and return the ``line`` with the lowest ``loss``.

    The row includes the negative gradient (``pull``) and the inlier and outlier terms of the approximate
    Hessian (``inner`` and ``outer``).
    """
    x, line = col("x"), col("line")
    residual = col("y") - line[0] - line[1] * x
    abs_residual = F.abs(residual)
    clipped_abs = least(abs_residual, lit(threshold))
    clipped_residual = signum(residual) * clipped_abs
    weights = {
        "inner": (abs_residual <= threshold).cast("double"),
        "outer": when(abs_residual > threshold, threshold / abs_residual).otherwise(
            0.0
        ),
    }
    candidates = lit([candidate.tolist() for candidate in lines])
    candidate_stats = (
        points.select("*", posexplode(candidates).alias("candidate", "line"))
        .groupBy("candidate")
        .agg(
            avg(clipped_abs * (abs_residual - clipped_abs / 2)).alias("loss"),
            array(avg(clipped_residual), avg(clipped_residual * x)).alias("pull"),
            *(
                array(
                    avg(weight), avg(weight * x), avg(weight * x), avg(weight * x * x)
                ).alias(name)
                for name, weight in weights.items()
            ),
        )
        .withColumn("line", candidates[col("candidate")])
    )
    return min(candidate_stats.collect(), key=lambda row: (row.loss, row.candidate))
