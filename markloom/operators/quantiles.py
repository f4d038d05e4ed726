"""Exact quantiles and box plot statistics.

Spark's ``percentile`` collects all values of a group in one buffer. These operators rank the values instead,
which scales to groups of any size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from markloom.operators.ranking import running_totals, sum_of
from markloom.operators.skew import lookup_join
from markloom.workspace import checkpoint, stage_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Distance from p25 and p75 to the outlier fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def count_frequencies(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Count the ``frequency`` of each value per group, including null, and checkpoint the result for reuse."""
    return checkpoint(df.groupBy(*group, value).agg(count("*").alias("frequency")))


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    frequency: str | None = None,
) -> DataFrame:
    """Return ``n_values`` and one quantile column per entry in ``probabilities``, omitting all-null groups.

    Quantile p is at position p * (n - 1) of the sorted values, with linear interpolation. ``frequency`` names
    an optional column of frequency weights. ``df`` is read twice.
    """
    weight = col(frequency) if frequency else lit(1)
    ranked_df = running_totals(
        df.filter(isnotnull(value)), group, [value], {"n": sum_of(weight)}
    )
    numeric_value = col(value).cast("double")
    # Ranks are zero-based. The value at rank r is the largest value whose first rank is at most r.
    first_rank = zeroifnull("n_before")
    last_rank = col("n_overall") - 1
    quantiles = []
    for name, probability in probabilities.items():
        position = last_rank * probability
        lower = F.max(when(first_rank <= floor(position), numeric_value))
        upper = F.max(when(first_rank <= ceil(position), numeric_value))
        quantiles.append(
            (lower + (upper - lower) * (position - floor(position))).alias(name)
        )
    return (
        ranked_df.groupBy(*group, "n_overall")
        .agg(*quantiles)
        .withColumnRenamed("n_overall", "n_values")
    )


def box_fences(counts: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Compute ``n_values``, quartiles, ``fence_low`` and ``fence_high`` per group from `count_frequencies` output."""
    p25, p75 = col("p25"), col("p75")
    fence_offset = (p75 - p25) * IQR_MULTIPLIER
    quartiles = exact_quantiles(counts, group, value, QUARTILES, "frequency")
    return quartiles.withColumns(
        {"fence_low": p25 - fence_offset, "fence_high": p75 + fence_offset}
    )


def box_stats(
    df: DataFrame, group: Sequence[str], value: str, tallied: bool = False
) -> DataFrame:
    """Compute ``n_values``, quartiles, whiskers (min and max within the fences) and ``n_outliers`` per group.

    Set ``tallied`` if ``df`` is the output of `count_frequencies`.
    """
    counts = df if tallied else count_frequencies(df, group, value)
    numeric_value = col(value).cast("double")
    is_inlier = numeric_value.between(col("fence_low"), col("fence_high"))
    return (
        lookup_join(counts, box_fences(counts, group, value), group)
        .groupBy(*group, "n_values", *QUARTILES)
        .agg(
            F.min(when(is_inlier, numeric_value)).alias("whisker_low"),
            F.max(when(is_inlier, numeric_value)).alias("whisker_high"),
            F.sum(when(~is_inlier, col("frequency")).otherwise(0)).alias("n_outliers"),
        )
    )


def box_outliers(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Return the rows outside their group's fences, adding ``side`` and ``fence``. ``df`` is read twice."""
    # Staging gives Spark the size of the fences table, so with few groups the join avoids shuffling the input.
    fences = stage_table(
        box_fences(count_frequencies(df, group, value), group, value), "fences"
    )
    too_low = col(value) < col("fence_low")
    too_high = col(value) > col("fence_high")
    side = when(too_low, "low").otherwise("high").alias("side")
    fence = when(too_low, col("fence_low")).otherwise(col("fence_high")).alias("fence")
    return (
        lookup_join(df, fences, group)
        .filter(too_low | too_high)
        .select(*df.columns, side, fence)
    )
