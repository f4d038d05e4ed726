"""Corpus table schemas and shared helpers for reading, selecting and sampling documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, crc32, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Row limit for broadcasting a narrow table (a few numeric columns) to every executor.
MAX_BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet``, including any columns beyond those in `SCHEMAS`."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols``, to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_cols
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, one of ``num_folds`` deterministic, evenly sized folds."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Count a materialised id table and add a broadcast hint if it is small, to avoid shuffling the texts."""
    return (
        broadcast(staged_df) if staged_df.count() <= MAX_BROADCAST_ROWS else staged_df
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, columns: Sequence[str], max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``marks`` (one boolean per label column) for at most ``max_examples`` ids.

    Ids are sampled by hash, so the sample is deterministic. Label rows containing a null are ignored. If an id has
    conflicting labels, 1 takes precedence over 0.
    """
    non_null_labels = labels.select("doc_id", *columns).dropna()
    flags = array(*(F.max(col(column).cast("int")) > 0 for column in columns))
    doc_labels = non_null_labels.groupBy(
        col("doc_id").cast("bigint").alias("doc_id")
    ).agg(flags.alias("marks"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return select_texts(docs).join(broadcast(sampled_labels), "doc_id")
