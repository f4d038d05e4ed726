"""Running totals, row numbers and top-k rows for groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from markloom.operators.skew import crowded_keys, lookup_join, split_by_keys
from markloom.workspace import checkpoint, stage_table

# Maximum group size that a single task may sort for a window function.
MAX_WINDOW_ROWS = 500_000

SortOrder = Sequence[Column | str]


class Measure(NamedTuple):
    """A value expression, its aggregate function, and a null-safe function for merging two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_of(value: Column) -> Measure:
    return Measure(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def max_of(value: Column) -> Measure:
    return Measure(value, F.max, greatest)


def min_of(value: Column) -> Measure:
    return Measure(value, F.min, least)


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add ``<measure>_before``, over a group's preceding rows, and ``<measure>_overall``, over the whole group.

    Each is null if its frame has no non-null value. Ties in ``order`` are broken arbitrarily.
    A window processes a whole group in one task, so ``rows`` are counted first, and groups larger than
    `MAX_WINDOW_ROWS` are range-partitioned instead.
    """
    hot_keys = crowded_keys(rows, group, MAX_WINDOW_ROWS)
    if hot_keys is None:
        return _aggregate_over_windows(rows, group, order, measures)
    regular_df, skewed_df = split_by_keys(rows, hot_keys)
    skewed_totals = RangePartitionedRows(skewed_df, group, order).running_totals(
        measures
    )
    return _aggregate_over_windows(regular_df, group, order, measures).unionByName(
        skewed_totals
    )


class RangePartitionedRows:
    """Rows sorted by group and order into evenly sized range partitions, so a group can span multiple tasks."""

    def __init__(self, rows: DataFrame, group: Sequence[str], order: SortOrder) -> None:
        self._columns = rows.columns
        self._group = group
        self._slice_key = [*group, "_slice"]
        # The input partition ID breaks ties, so even identical rows can be split. Range boundaries are sampled;
        # the checkpoint ensures that downstream readers and retried tasks all see the same partitions.
        sorted_df = rows.withColumn("_origin", spark_partition_id()).orderBy(
            *group, *order, "_origin"
        )
        position_columns = {
            "_slice": spark_partition_id(),
            "_position": monotonically_increasing_id(),
        }
        self._slices = checkpoint(
            sorted_df.drop("_origin").withColumns(position_columns)
        )

    def in_order(self) -> DataFrame:
        """Return the rows sorted so that written part files are globally ordered by file name."""
        return self._slices.sortWithinPartitions(*self._group, "_position").select(
            self._columns
        )

    def numbered(self, name: str) -> DataFrame:
        """Add the column ``name`` with the one-based, 64-bit row number within each group."""
        offsets = self._carried({"rows": sum_of(lit(1))})
        row_number = (
            zeroifnull("_rows_before") + (col("_position") - col("_first_position")) + 1
        )
        return lookup_join(self._slices, offsets, self._slice_key).select(
            *self._columns, row_number.alias(name)
        )

    def running_totals(self, measures: Mapping[str, Measure]) -> DataFrame:
        """Compute running totals within each partition, then merge in totals from the group's other partitions."""
        merged_columns = {}
        for name, measure in measures.items():
            merged_columns[f"{name}_before"] = measure.merge(
                col(f"_{name}_before"), col(f"{name}_before")
            )
            merged_columns[f"{name}_overall"] = col(f"_{name}_overall")
        local_totals = _aggregate_over_windows(
            self._slices, self._slice_key, ["_position"], measures
        )
        joined_df = lookup_join(local_totals, self._carried(measures), self._slice_key)
        return joined_df.withColumns(merged_columns).select(
            *self._columns, *merged_columns
        )

    def _carried(self, measures: Mapping[str, Measure]) -> DataFrame:
        """Return ``_<measure>_before`` and ``_<measure>_overall`` over partition totals, per group and partition."""
        totals = self._slices.groupBy(self._slice_key).agg(
            F.min("_position").alias("_first_position"),
            *(
                measure.aggregate(measure.value).alias(f"_{name}")
                for name, measure in measures.items()
            ),
        )
        total_measures = {
            f"_{name}": measure._replace(value=col(f"_{name}"))
            for name, measure in measures.items()
        }
        return stage_table(
            _aggregate_over_windows(totals, self._group, ["_slice"], total_measures),
            "slice-totals",
        )


def _aggregate_over_windows(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, Measure],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "overall": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            f"{name}_{suffix}": measure.aggregate(measure.value).over(frame)
            for name, measure in measures.items()
            for suffix, frame in frames.items()
        }
    )


def top_k_per_group(
    rows: DataFrame, group: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number (``place``) and ``group_size``.

    For ``k`` below 1,000 Spark also applies the limit map-side, so even a large group shuffles few rows.
    """
    rows = checkpoint(rows)
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    top_rows = rows.withColumn("place", row_number).filter(col("place") <= k)
    return lookup_join(
        top_rows, rows.groupBy(*group).agg(count("*").alias("group_size")), group
    )
