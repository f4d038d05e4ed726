"""Deduplication by key with conflict detection. Rows are compared value by value."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr


def build_variant_column(df: DataFrame, compare_columns: Collection[str]) -> Column:
    """Build a non-null struct of the ``compare_columns`` present in ``df``."""
    return expr(
        f"struct({', '.join(f'`{name}`' for name in df.columns if name in compare_columns) or 0})"
    )


def deduplicate_by_consensus(
    df: DataFrame, keys: Sequence[str], variant: str
) -> DataFrame:
    """Return one row per key, with ``variant`` set to null unless all rows for that key agree on it.

    When ``variant`` is null, the other non-key columns are not meaningful. Duplicates are combined before the shuffle.
    """
    value_aggs = [
        expr(f"min(`{name}`) AS `{name}`")
        for name in df.columns
        if name not in (*keys, variant)
    ]
    all_agree = f"min({variant}) = max({variant}) AND count({variant}) = count(*)"
    return df.groupBy(*keys).agg(
        *value_aggs, expr(f"if({all_agree}, min({variant}), NULL) AS {variant}")
    )


def count_variants(
    df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Return ``n_rows``, ``n_variants`` (the distinct row count) and ``extra_aggs`` over the distinct rows, per key."""
    variants = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return variants.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"), count("*").alias("n_variants"), *extra_aggs
    )
