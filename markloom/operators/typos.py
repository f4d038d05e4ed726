"""Fuzzy matching of strings at edit distance 1, without a cross join.

Both joins use a sort-merge hint. Spark's size estimates ignore rows added by generators, so it would
otherwise broadcast a key table that is far larger than estimated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    left,
    levenshtein,
    lit,
    reverse,
    right,
    sequence,
    substr,
    when,
    xxhash64,
)

from markloom.operators.skew import filter_by_keys

# Stride, in characters, of the segment masked out of each blocking key during candidate filtering.
STRETCH = 8


def one_edit_pairs(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return all distinct pairs at edit distance 1 from two single-column DataFrames, keeping their column names.

    An edit inserts, deletes or substitutes a code point, or transposes two adjacent ones. Each reference string
    is indexed in full and with each character masked in turn. Each query string probes the index with every
    possible edit reversed. The mask position is part of the key, so strings that share a key are true matches and
    the join is no larger than its result, however many strings share a prefix or domain. ``query_df`` is read twice.
    """
    output_columns = [*query_df.columns, *reference_df.columns]
    query_df = query_df.toDF("text")
    reference_df = reference_df.toDF("text")
    text, position = col("text"), col("at")
    prefix = left(text, position - 1)
    suffix = substr(text, position + 1)

    index_key = when(position == 0, xxhash64(text)).otherwise(xxhash64(prefix, suffix))
    positions_df = _filter_candidates(reference_df, query_df).withColumn(
        "at", explode(sequence(lit(0), F.length(text)))
    )
    index = positions_df.select(text.alias("known"), index_key.alias("key"))

    transposed = concat(
        prefix, reverse(substr(text, position, lit(2))), substr(text, position + 2)
    )
    probe_keys = array(
        xxhash64(prefix, suffix),  # substitution
        xxhash64(prefix, substr(text, position)),  # deletion
        xxhash64(concat(prefix, suffix)),  # insertion
        xxhash64(transposed),
    )
    probes = query_df.withColumn("at", explode(sequence(lit(1), F.length(text) + 1)))
    candidates = probes.withColumn("key", explode(probe_keys)).join(
        index.hint("merge"), "key"
    )

    # Hash keys can collide, so verify each candidate pair against the original strings.
    is_match = (levenshtein(text, "known", 1) == 1) | (transposed == col("known"))
    return (
        candidates.filter(is_match)
        .filter("text <> known")
        .select(text, "known")
        .distinct()
        .toDF(*output_columns)
    )


def _filter_candidates(reference_df: DataFrame, query_df: DataFrame) -> DataFrame:
    """Keep reference strings that equal a query string outside one short segment. No true match is dropped."""
    length = F.length("text")
    query_keys = (
        _add_blocking_keys(query_df, explode(sequence(length - 1, length + 1)))
        .select("key")
        .distinct()
    )
    return (
        filter_by_keys(
            _add_blocking_keys(reference_df, length), query_keys.hint("merge")
        )
        .select("text")
        .distinct()
    )


def _add_blocking_keys(df: DataFrame, reference_length: Column) -> DataFrame:
    start = col("start")
    length = col("known_length")
    # Segments overlap by one character, so a transposition across a boundary still falls within one segment.
    unmasked_parts = left("text", start), right("text", length - start - (STRETCH + 1))
    return (
        df.withColumn("known_length", reference_length)
        .withColumn("start", explode(sequence(lit(0), F.length("text"), lit(STRETCH))))
        .withColumn("key", xxhash64(length, *unmasked_parts))
    )
