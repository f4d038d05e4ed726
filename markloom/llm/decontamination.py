"""Detects benchmark items in documents, even when their numbers, names or units have been changed.

Items and documents are split into sliding windows, once as plain words and once as templates, and joined on the window
hash. Matches with the same offset between a document and an item form an alignment. An alignment counts only if its
slots are consistent: values in the item must map one-to-one to values in the document.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    make_valid_utf8,
    md5,
    min_by,
    size,
    struct,
)

from markloom.llm.blocks import Columns, map_text_blocks
from markloom.llm.corpus import broadcast_if_small, select_texts
from markloom.llm.templates import Tokens, canonicalise
from markloom.llm.words import hash_windows
from markloom.operators.skew import lookup_join
from markloom.workspace import stage_compact, stage_result

# Tasks prefilter document windows using a bitmap with this many bits per item window, up to a fixed size.
# The join removes any false positives.
BITS_PER_WINDOW = 2_048
MAX_BITMAP_BITS = 1 << 27

_WINDOW_SCHEMA = (
    "window bigint, templated boolean, place bigint, tokens bigint, slots array<bigint>"
)


class MatchConfig(NamedTuple):
    """Leak thresholds: matching windows must cover ``min_share`` of an item, or ``enough_tokens`` of a long one.

    An item shorter than ``window`` must match in full. Windows with fewer than ``min_literals`` literal words are
    skipped because they would match ordinary prose. ``min_consistency`` is the fraction of an alignment's distinct
    slot value pairs that must be one-to-one.
    """

    window: int = 8
    min_literals: int = 4
    min_share: float = 0.5
    enough_tokens: int = 13
    min_consistency: float = 0.8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked ``item_id``, with the item's ``coverage`` and a ``verbatim`` flag.

    A leak is verbatim if the plain words cover as much of the item as the template does, otherwise re-parameterised.
    Null and empty texts never match, and rows with a null ``doc_id`` are skipped. Rows that share an id count as one
    document. Items with identical text are reported under their lowest id. Other columns are ignored.
    """

    def compute() -> DataFrame:
        item_windows = stage_compact(
            _extract_item_windows(benchmark, config), "benchmark-windows"
        )
        doc_windows = _extract_candidate_windows(
            select_texts(docs).dropna(subset="doc_id"), item_windows
        )
        return _aggregate_leaks(
            lookup_join(doc_windows, item_windows, ["window", "templated"]), config
        )

    return stage_result(docs.sparkSession, compute, "leaks")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and highest-coverage `find_leaks` match, if any.

    Ties are broken by the lowest item id.
    """
    best = min_by(
        struct("item_id", "coverage", "verbatim"), struct(-col("coverage"), "item_id")
    )
    doc_leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(count("*").alias("n"), best.alias("best"))
    )
    flagged = lookup_join(docs.select("doc_id"), doc_leaks, ["doc_id"], "left")
    return flagged.selectExpr(
        "doc_id", "n IS NOT NULL AS contaminated", "zeroifnull(n) AS n_items", "best.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents reported by `find_leaks`, preserving all columns."""
    leaks = broadcast_if_small(find_leaks(docs, benchmark, config).select("doc_id"))
    return docs.join(leaks, docs["doc_id"] == leaks["doc_id"], "left_anti")


def _extract_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    text = make_valid_utf8(col("text").cast("string")).alias("text")
    items = benchmark.groupBy(text).agg(
        F.min(col("item_id").cast("bigint")).alias("item_id")
    )

    def extract(block: pa.RecordBatch) -> Columns:
        batches = []
        for templated, tokens in enumerate(canonicalise(block["text"])):
            widths = np.minimum(np.bincount(tokens.owners), config.window)
            for width in {config.window, *widths[widths > 0].tolist()}:
                hashes, starts = hash_windows(tokens.hashes, tokens.owners, width)
                mask = widths[tokens.owners[starts]] == width
                batches.append(
                    _build_window_batch(
                        block,
                        tokens,
                        bool(templated),
                        width,
                        hashes[mask],
                        starts[mask],
                    )
                )
        return pa.concat_batches(batches).columns

    windows = map_text_blocks(
        items.withColumn("item", md5("text")),
        extract,
        f"item_id bigint, item string, {_WINDOW_SCHEMA}",
    )
    valid_windows = windows.filter(
        size(F.filter("slots", lambda value: value == 0)) >= config.min_literals
    )
    return valid_windows.withColumnsRenamed(
        {"place": "item_place", "tokens": "item_tokens", "slots": "item_slots"}
    )


def _extract_candidate_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that pass the bitmap prefilter and so may match an item."""
    num_windows, widths = item_windows.agg(
        count("*"), collect_set(size("item_slots"))
    ).first()
    bitmap = texts.sparkSession.sparkContext.broadcast(
        _build_hash_bitmap(item_windows, num_windows)
    )

    def extract(block: pa.RecordBatch) -> Columns:
        batches = []
        for templated, tokens in enumerate(canonicalise(block["text"])):
            for width in widths or [1]:
                hashes, starts = hash_windows(tokens.hashes, tokens.owners, width)
                bits = hashes.view(np.int64) & (64 * len(bitmap.value) - 1)
                hits = np.flatnonzero((bitmap.value[bits >> 6] >> (bits & 63)) & 1)
                batches.append(
                    _build_window_batch(
                        block,
                        tokens,
                        bool(templated),
                        width,
                        hashes[hits],
                        starts[hits],
                    )
                )
        return pa.concat_batches(batches).columns

    valid_texts = texts.withColumn("text", make_valid_utf8("text"))
    return map_text_blocks(
        valid_texts, extract, f"doc_id bigint, {_WINDOW_SCHEMA}"
    ).drop("tokens")


def _build_hash_bitmap(item_windows: DataFrame, num_windows: int) -> np.ndarray:
    num_bits = min(BITS_PER_WINDOW << num_windows.bit_length(), MAX_BITMAP_BITS)
    bits = item_windows.selectExpr(f"window & {num_bits - 1} AS bit")
    indices, words = (
        bits.groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[indices.to_numpy()] = words.to_numpy()
    return bitmap


def _build_window_batch(
    block: pa.RecordBatch,
    tokens: Tokens,
    templated: bool,
    width: int,
    hashes: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per window: the input row's columns except ``text``, followed by those of `_WINDOW_SCHEMA`."""
    row_indices = tokens.owners[starts]
    text_starts, text_ends = (
        np.searchsorted(tokens.owners, row_indices, side) for side in ("left", "right")
    )
    slots = tokens.values[starts[:, None] + np.arange(width)].view(np.int64).ravel()
    ids = block.drop_columns("text").take(row_indices)
    return pa.record_batch(
        {
            **dict(zip(ids.column_names, ids.columns)),
            "window": hashes.view(np.int64),
            "templated": np.full(len(starts), templated),
            "place": starts - text_starts,
            "tokens": text_ends - text_starts,
            "slots": pa.ListArray.from_arrays(
                np.arange(len(starts) + 1, dtype=np.int32) * width, slots
            ),
        }
    )


def _aggregate_leaks(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Aggregate window matches into leaks. Each group's collected values are bounded by its item's token count."""
    leak_keys = ["doc_id", "item", "item_id"]
    keys = [*leak_keys, "templated", "item_tokens"]
    aligned = matches.selectExpr(
        *keys,
        "place - item_place AS shift",
        "item_place",
        "posexplode(arrays_zip(item_slots, slots)) AS (step, pair)",
    )
    alignments = aligned.groupBy(*keys, "shift").agg(
        expr("collect_set(item_place + step) AS places"),
        expr("collect_set(pair) FILTER (WHERE pair.slots <> 0) AS pairs"),
    )
    one_to_one = least(
        *(size(array_distinct(f"pairs.{side}")) for side in ("item_slots", "slots"))
    )
    consistent = alignments.filter(one_to_one >= config.min_consistency * size("pairs"))

    positions = consistent.select(*keys, explode("places").alias("place"))
    covered_counts = positions.groupBy(*keys).agg(
        size(collect_set("place")).alias("covered")
    )
    coverage = col("covered") / col("item_tokens")
    leaks = covered_counts.filter(
        (coverage >= config.min_share) | (col("covered") >= config.enough_tokens)
    )
    best = F.max(
        struct(coverage.alias("coverage"), (~col("templated")).alias("verbatim"))
    ).alias("best")
    return leaks.groupBy(*leak_keys).agg(best).select("doc_id", "item_id", "best.*")
