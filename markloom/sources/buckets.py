"""Parquet tables hash-partitioned by key, so that small key lookups avoid a full table scan."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from markloom.operators.skew import filter_by_keys
from markloom.workspace import stage_table, temporary_tables

ROWS_PER_BUCKET = 1_000_000
# The partition column name encodes the bucket count.
_BUCKET_COLUMN = re.compile(r"bucket_of_(\d+)")


def write_buckets(rows: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows``, deriving the bucket count from the row count, and return the written table."""
    with temporary_tables():
        staged = stage_table(rows, "unbucketed")
        n_buckets = -(-staged.count() // ROWS_PER_BUCKET)
        if n_buckets <= 1:
            staged.write.parquet(path, mode="overwrite")
        else:
            column = f"bucket_of_{n_buckets}"
            bucketed = staged.withColumn(column, _bucket_id(keys, n_buckets)).hint(
                "rebalance", column
            )
            bucketed.write.option("partitionOverwriteMode", "static").parquet(
                path, mode="overwrite", partitionBy=column
            )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_buckets(table: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Read a bucketed table. If ``keys`` supplies its key columns, prune partitions and return only matching rows."""
    for match in filter(None, map(_BUCKET_COLUMN.fullmatch, table.columns)):
        if keys is not None:
            bucket_ids = keys.agg(
                collect_set(_bucket_id(keys.columns, int(match[1])))
            ).first()[0]
            table = table.filter(col(match[0]).isin(bucket_ids))
        table = table.drop(match[0])
    return table if keys is None else filter_by_keys(table, keys)


def _bucket_id(keys: Sequence[str], n_buckets: int) -> Column:
    """Compute the bucket ID. Keys are cast to strings so that the hash does not depend on numeric type width."""
    return pmod(
        xxhash64(*(col(key).cast("string") for key in keys)), lit(n_buckets)
    ).cast("int")
