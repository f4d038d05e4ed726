"""Poisson bootstrap confidence bands for least-squares regression.

Each resample weights each row by a Poisson(1) draw. This needs no coordination between tasks, and resamples
are never materialised: each task only accumulates the weighted sums needed to fit the regressions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile, when

from markloom.functions.draws import random_rank
from markloom.operators.distributions import generate_grid_indices, grid_position
from markloom.operators.lines import BAND_POINTS, fit_linear_regressions
from markloom.workspace import checkpoint, literal_table

RESAMPLES = 1_000
BAND_QUANTILES = (0.025, 0.975)
# If a resample's variance in x is below this fraction of its mean square, x is constant and the slope is undefined.
SPREAD_EPSILON = 1e-12
ROWS_PER_BLOCK = 128
# The increment and the (shift, multiplier) steps of the SplitMix64 generator (Steele et al., 2014).
SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

_BAND_SCHEMA = (
    "point_no int, x double, fitted double, band_low double, band_high double"
)
_SUM_COLUMNS = ("n", "sum_x", "sum_y", "sum_xx", "sum_xy")


def bootstrap_band(
    df: DataFrame, key: str, x: str, y: str, n_resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Regress y on x and return fitted values with a pointwise 95% bootstrap band across the range of x.

    A row's weights depend only on ``seed`` and its unique ``key``. The result is empty if x is constant.
    """
    pairs = checkpoint(df.select(key, x, y)).dropna()
    ols_fit = fit_linear_regressions(pairs, [], x, y).first()
    if ols_fit.slope is None:
        return literal_table(df.sparkSession, [], _BAND_SCHEMA)

    centred = pairs.select(
        random_rank(seed, key).alias("seed"),
        (col(x) - ols_fit.mean_x).alias("x"),
        (col(y) - ols_fit.mean_y).alias("y"),
    )
    sums = (
        _resample_sums(centred, n_resamples)
        .groupBy("resample")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )

    # Fit each resample from its five sufficient statistics and predict at every grid point.
    n, sum_x, sum_y, sum_xx, sum_xy = map(col, _SUM_COLUMNS)
    scaled_variance = n * sum_xx - sum_x * sum_x
    grid_x = grid_position(lit(ols_fit.min_x), lit(ols_fit.max_x), BAND_POINTS)
    slope = (n * sum_xy - sum_x * sum_y) / scaled_variance
    prediction = (
        ols_fit.mean_y + sum_y / n + slope * (grid_x - ols_fit.mean_x - sum_x / n)
    )
    # Each percentile is computed over one value per resample.
    band = percentile(
        when(scaled_variance > SPREAD_EPSILON * n * sum_xx, prediction),
        list(BAND_QUANTILES),
    )
    return (
        sums.select("*", generate_grid_indices(BAND_POINTS))
        .groupBy("point_no")
        .agg(
            grid_x.alias("x"),
            (ols_fit.intercept + ols_fit.slope * grid_x).alias("fitted"),
            band[0].alias("band_low"),
            band[1].alias("band_high"),
        )
    )


def _resample_sums(centred: DataFrame, n_resamples: int) -> DataFrame:
    """Compute weighted sums per partition and resample. The input columns are a 64-bit seed, x and y."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each 64-bit value yields four uniform 16-bit draws, which a lookup table maps to Poisson(1) counts.
        cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
        poisson_lookup = np.searchsorted(
            cdf, (np.arange(2**16) + 0.5) / 2**16
        ).astype(np.float64)
        offsets = np.arange(
            1, math.ceil(n_resamples / 4) + 1, dtype=np.uint64
        ) * np.uint64(SPLITMIX_INCREMENT)
        totals = np.zeros((len(_SUM_COLUMNS), n_resamples))
        for batch in batches:
            seeds, xs, ys = (column.to_numpy() for column in batch.columns)
            terms = np.stack([np.ones_like(xs), xs, ys, xs * xs, xs * ys])
            for start in range(0, len(seeds), ROWS_PER_BLOCK):
                block = slice(start, start + ROWS_PER_BLOCK)
                random_bits = seeds[block].view(np.uint64)[:, None] + offsets
                for shift, multiplier in SPLITMIX_STEPS:
                    random_bits = (
                        random_bits ^ (random_bits >> np.uint64(shift))
                    ) * np.uint64(multiplier)
                totals += terms[:, block] @ poisson_lookup.take(
                    random_bits.view(np.uint16)[:, :n_resamples]
                )
        yield pa.record_batch(
            [np.arange(n_resamples), *totals], names=["resample", *_SUM_COLUMNS]
        )

    return centred.mapInArrow(
        aggregate_partition,
        ", ".join(["resample bigint", *(f"{name} double" for name in _SUM_COLUMNS)]),
    )
