"""Histograms and Gaussian kernel density estimates."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from markloom.workspace import checkpoint

CURVE_POINTS = 200
# Beyond this many bandwidths a kernel is below 1e-31 of its peak, which is negligible at double precision.
KERNEL_CUTOFF = 12


def generate_grid_indices(points: int) -> Column:
    """Generate one row for each ``point_no`` in 0 .. points - 1."""
    return explode(sequence(lit(0), lit(points - 1))).alias("point_no")


def grid_position(low: Column, high: Column, points: int) -> Column:
    """Return the coordinate of ``point_no`` on an evenly spaced grid from ``low`` to ``high``."""
    return low + col("point_no") * (high - low) / (points - 1)


def frequency_weighted_mean(column: str) -> Column:
    """Build an aggregate for the mean of the non-null values, weighted by the ``frequency`` column."""
    frequency = when(isnotnull(column), col("frequency"))
    return F.sum(col(column).cast("double") * frequency) / F.sum(frequency)


def histogram(
    df: DataFrame, column: str, bins: int, tallied: bool = False
) -> DataFrame:
    """Count the non-null values in ``bins`` equal-width bins, returning ``bin_no, bin_low, bin_high, n_values``.

    Empty bins are included, and the last bin includes the maximum. If all values are equal, the range
    is widened by 0.5 on either side. If there are no values, the result is empty.
    Set ``tallied`` if ``df`` is the output of `count_frequencies`.
    """
    source_df, frequency = (
        (df, col("frequency")) if tallied else (checkpoint(df.select(column)), lit(1))
    )
    values = source_df.dropna(subset=column)
    low, high = values.agg(F.min(column), F.max(column)).first()
    n_output_bins = 0 if low is None else bins
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    width = (high - low) / bins

    assigned_bin = least(floor((col(column) - low) / width) + 1, lit(bins))
    binned_df = values.select(assigned_bin.alias("bin_no"), frequency.alias("n_values"))
    all_bins = df.sparkSession.range(1, n_output_bins + 1, numPartitions=1).select(
        "id", lit(0)
    )
    bin_no = col("bin_no")
    return (
        binned_df.union(all_bins)
        .groupBy(bin_no.cast("int").alias("bin_no"))
        .agg(F.sum("n_values").alias("n_values"))
        .select(
            bin_no,
            (low + (bin_no - 1) * width).alias("bin_low"),
            (low + bin_no * width).alias("bin_high"),
            "n_values",
        )
    )


def kernel_densities(
    df: DataFrame,
    columns: Sequence[str],
    margin: float = 3.0,
    bins_per_bandwidth: int | None = None,
    points: int = CURVE_POINTS,
    tallied: bool = False,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each column, using Scott's rule for the bandwidth.

    Returns ``series, point_no, x, density`` and the curve's ``n_values, bandwidth, x_low, x_high``. The grid
    extends ``margin`` bandwidths beyond the min and max. Columns with fewer than two distinct values are
    omitted. Equal values are aggregated before the kernels are evaluated, which is exact. ``bins_per_bandwidth``
    also bins nearby values and uses their mean, so the cost no longer grows with the number of values.

    Set ``tallied`` if ``df`` is the output of `count_frequencies` for ``value`` by ``series`` (the source column name).
    """
    if tallied:
        values_df = df.filter(col("series").isin(*columns)).dropna()
    else:
        long_df = checkpoint(df.select(*columns)).unpivot(
            [], list(columns), "series", "value"
        )
        values_df = long_df.dropna().withColumn("frequency", lit(1))
    # One row per column, so every broadcast here is bounded by the number of requested columns.
    kde_params = checkpoint(_compute_kde_parameters(values_df, margin, tallied))
    value, bandwidth, low, high = (
        col(name) for name in ("value", "bandwidth", "x_low", "x_high")
    )

    if bins_per_bandwidth is not None:
        weighted_df = (
            values_df.join(broadcast(kde_params), "series")
            .groupBy("series", floor((value - low) / bandwidth * bins_per_bandwidth))
            .agg(
                frequency_weighted_mean("value").alias("value"),
                F.sum("frequency").alias("mass"),
            )
        )
    elif tallied:
        weighted_df = values_df.withColumnRenamed("frequency", "mass")
    else:
        weighted_df = values_df.groupBy("series", "value").agg(count("*").alias("mass"))

    step = (high - low) / (points - 1)
    radius = bandwidth * KERNEL_CUTOFF
    first_point = greatest(floor((value - radius - low) / step), lit(0)).cast("int")
    last_point = least(ceil((value + radius - low) / step), lit(points - 1)).cast("int")
    x = grid_position(low, high, points)
    distance = (x - value) / bandwidth
    kernel_sums = (
        weighted_df.join(broadcast(kde_params), "series")
        .withColumn("point_no", explode(sequence(first_point, last_point)))
        .groupBy("series", "point_no")
        .agg(F.sum(col("mass") * exp(distance * distance / -2)).alias("height"))
    )
    density = zeroifnull("height") / (
        col("n_values") * bandwidth * math.sqrt(2 * math.pi)
    )
    grid = kde_params.select("*", generate_grid_indices(points))
    return grid.join(kernel_sums, ["series", "point_no"], "left").withColumns(
        {"x": x, "density": density}
    )


def _compute_kde_parameters(
    values_df: DataFrame, margin: float, tallied: bool
) -> DataFrame:
    n_values = F.sum("frequency")
    stddev = stddev_samp("value")
    if tallied:
        # Spark's stddev does not support weights. Centring on the mean before squaring avoids precision loss.
        means = values_df.groupBy("series").agg(
            frequency_weighted_mean("value").alias("mean")
        )
        values_df = values_df.join(broadcast(means), "series")
        deviation = col("value") - col("mean")
        stddev = sqrt(
            try_divide(F.sum(col("frequency") * deviation * deviation), n_values - 1)
        )
    bandwidth = stddev * F.pow(n_values, -1 / 5)
    return (
        values_df.groupBy("series")
        .agg(
            n_values.alias("n_values"),
            bandwidth.alias("bandwidth"),
            (F.min("value") - bandwidth * margin).alias("x_low"),
            (F.max("value") + bandwidth * margin).alias("x_high"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .filter("varies")
        .drop("varies")
    )
