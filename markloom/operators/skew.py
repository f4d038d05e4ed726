"""Utilities for handling data skew, where one key may account for a large fraction of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from markloom.workspace import literal_table, stage_table

# Maximum number of copies of a row to generate in one batch.
COPIES_PER_TASK = 100_000
# Keys with more left-side rows than this are salted in a many-to-many join.
MAX_UNSALTED_ROWS = 1_000
# Maximum number of hot keys to inline in a query plan as literals.
MAX_INLINE_KEYS = 1_000
# Maximum number of keys, each with a few numeric values, to collect and broadcast.
MAX_BROADCAST_KEYS = 50_000
# Number of sampled rows per key needed to identify a hot key.
SIZE_ESTIMATE_SAMPLE_ROWS = 1_000


def crowded_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int, counted: str = "*"
) -> DataFrame | None:
    """Return hot keys with more than about ``threshold`` rows (or non-null ``counted`` values), or None if none exist.

    Runs eagerly. The result only selects between two exact plans, so large counts are estimated by sampling.
    Small results are returned as literals and large ones as a staged table. Either way Spark knows the size and
    broadcasts the result only if it is small.
    """
    if threshold > SIZE_ESTIMATE_SAMPLE_ROWS:
        rows = rows.sample(SIZE_ESTIMATE_SAMPLE_ROWS / threshold, seed=0)
        threshold = SIZE_ESTIMATE_SAMPLE_ROWS
    hot_keys = (
        rows.groupBy(*keys)
        .agg(count(counted).alias("_size"))
        .filter(f"_size > {threshold}")
        .drop("_size")
    )
    collected_keys = hot_keys.take(MAX_INLINE_KEYS + 1)
    if len(collected_keys) > MAX_INLINE_KEYS:
        return stage_table(hot_keys, "crowded-keys")
    return (
        literal_table(rows.sparkSession, collected_keys, hot_keys.schema)
        if collected_keys
        else None
    )


def materialize_lookup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow lookup table: broadcast it if it has at most `MAX_BROADCAST_KEYS` rows, else stage it."""
    arrow_table = rows.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if len(arrow_table) > MAX_BROADCAST_KEYS:
        return stage_table(rows, label)
    return broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``."""
    return lookup_join(rows, keys, keys.columns, "left_semi")


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (unmatched, matched) by whether their key is in ``keys``."""
    return lookup_join(rows, keys, keys.columns, "left_anti"), filter_by_keys(
        rows, keys
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` with ``lookup`` using null-safe equality on ``keys``.

    A plain join with an aggregate reuses its partitioning, which prevents adaptive query execution (AQE) from
    splitting a skewed partition. Null-safe keys force a separate shuffle on each side: Spark measures the
    materialized lookup, broadcasts it if it is small, and otherwise splits the hot keys across tasks.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join with salting, for keys that may be hot on both sides and produce far more output than input.

    AQE only sees input sizes. Left rows with a hot key are salted across tasks, and the matching right rows
    are replicated for every salt. A right row never has more replicas than matching left rows.
    """
    hot_keys = crowded_keys(left, [key], MAX_UNSALTED_ROWS, counted=key)
    if hot_keys is None:
        return left.join(right, key)
    hot_keys = hot_keys.withColumn(
        "_salts", lit(min(4 * get_parallelism(left.sparkSession), MAX_UNSALTED_ROWS))
    )
    n_salts = coalesce("_salts", lit(1))
    row_salt = pmod(F.hash(*left.columns, spark_partition_id()), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_left = left.join(hot_keys, key, "left").select(
        *left.columns, row_salt.alias("_salt")
    )
    salted_right = right.join(hot_keys, key, "left").select(
        *right.columns, all_salts.alias("_salt")
    )
    return (
        repartition_for_parallelism(salted_left, [key, "_salt"])
        .join(salted_right.hint("merge"), [key, "_salt"])
        .drop("_salt")
    )


def repeat_rows(
    rows: DataFrame, count_column: str, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row ``count_column`` times (at least once), numbering the copies in ``copy_no``.

    Rows with a large count are expanded in batches distributed across the cluster.
    """
    n_copies = col(count_column)
    start = col("_start")
    unbatched_df = rows.filter(n_copies <= copies_per_task).withColumn(
        "_start", lit(1).cast("bigint")
    )
    batch_starts = explode(sequence(lit(1), n_copies, lit(copies_per_task)))
    batched_df = repartition_for_parallelism(
        rows.filter(n_copies > copies_per_task).withColumn("_start", batch_starts),
        [*rows.columns, "_start"],
    )
    copy_numbers = sequence(start, least(start + (copies_per_task - 1), n_copies))
    return (
        unbatched_df.unionByName(batched_df)
        .withColumn("copy_no", explode(copy_numbers))
        .drop("_start", count_column)
    )


def repartition_for_parallelism(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition across all cores before an operation that is expensive relative to its input size.

    An explicit partition count prevents AQE from coalescing the partitions.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks in a fully parallel stage."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
