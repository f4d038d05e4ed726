"""Convert chat logs to training texts, removing the partial conversation snapshots created by request logging.

A service that logs every request stores the conversation again after each turn, so its early turns would be trained on
many times. Each turn gets a rolling hash of the conversation prefix ending at that turn. A conversation whose final
hash matches a proper prefix of another is a snapshot, and an anti-join removes it before rendering.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    bit_xor,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from markloom.operators.ranking import Measure, running_totals, sum_of
from markloom.operators.skew import lookup_join
from markloom.workspace import stage_compact

# The 128-bit rolling hash consists of two independent 64-bit lanes.
LANES = ("high", "low")


class ChatTemplate(NamedTuple):
    """Delimiters around a turn's role and text; ChatML by default. Only ``trained_role`` contributes to the loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def render_maximal_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_000,
) -> DataFrame:
    """Render every conversation that is not a prefix of a longer one, keeping the lowest id among duplicates.

    Returns ``conv_id``, ``part``, the whole conversation's ``n_turns`` and ``n_copies``, the ``text``, and
    ``loss_spans``: the ``[start, stop)`` character ranges produced by the trained role. A conversation with
    more than ``turns_per_part`` turns is split into several rows, whose texts concatenate in ``part`` order.

    Conversations are compared by role and text in ``turn`` order, ignoring the turn numbers themselves. Null turn
    numbers sort last, and ties are broken deterministically by role and text hash. A null text is treated as empty,
    and a null role as the template's unknown role. Rows are deduplicated, rows with a null ``conv_id`` are dropped,
    and other columns are ignored.
    """
    cleaned = _clean_turns(turns, template)
    prefixes = stage_compact(
        _compute_prefix_hashes(cleaned.drop("text").distinct()), "turn-prefixes"
    )
    parts = explode(expr(f"sequence(0, (n_turns - 1) DIV {turns_per_part})")).alias(
        "part"
    )
    maximal_parts = _select_maximal_conversations(prefixes).select("*", parts)

    # Nearly all turns are in part 0, so this lookup is small and the texts are shuffled only once.
    join_keys = ["conv_id", "turn", "role", "digest"]
    part_lookup = prefixes.filter(f"place >= {turns_per_part}").selectExpr(
        *join_keys, f"place DIV {turns_per_part} AS part"
    )
    turns_with_part = lookup_join(
        cleaned, stage_compact(part_lookup, "later-turns"), join_keys, "left"
    ).fillna({"part": 0})
    turn = struct(isnull("turn").alias("unnumbered"), "turn", "role", "digest", "text")
    grouped = turns_with_part.join(maximal_parts, ["conv_id", "part"]).groupBy(
        "conv_id", "part", "n_turns", "n_copies"
    )
    ordered = grouped.agg(sort_array(collect_set(turn)).alias("turns"))
    return ordered.select("*", *_render_turns(col("turns"), template)).drop("turns")


def _clean_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    typed = turns.select(
        "conv_id", "turn", col("role").cast("string"), col("text").cast("string")
    )
    filled = typed.dropna(subset="conv_id").fillna(
        {"role": template.unknown_role, "text": ""}
    )
    return filled.withColumn("digest", sha2("text", 256))


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's index (``place``), its conversation's ``n_turns``, and the hash of the ``prefix`` ending at it.

    The prefix hash is the XOR of per-turn hashes that include the index. XOR is associative, so a conversation too
    long for one task can be aggregated in slices.
    """
    order = [col("turn").asc_nulls_last(), "role", "digest"]
    turn_counts = running_totals(
        stage_compact(turns, "turns"), ["conv_id"], order, {"turns": sum_of(lit(1))}
    )
    indexed = turn_counts.selectExpr(
        *turns.columns, "zeroifnull(turns_before) AS place", "turns_overall AS n_turns"
    )
    turn_hashes = {
        lane: xxhash64(lit(lane), "place", "role", "digest") for lane in LANES
    }
    measures = {lane: Measure(turn_hashes[lane], bit_xor, _xor) for lane in LANES}
    prefix = struct(
        *(_xor(col(f"{lane}_before"), turn_hashes[lane]).alias(lane) for lane in LANES)
    )
    return running_totals(indexed, ["conv_id"], ["place"], measures).select(
        *indexed.columns, prefix.alias("prefix")
    )


def _select_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    is_last_turn = col("place") == col("n_turns") - 1
    by_final_hash = prefixes.filter(is_last_turn).groupBy("prefix")
    deduplicated = by_final_hash.agg(
        *(F.min(name).alias(name) for name in ("conv_id", "n_turns")),
        count("*").alias("n_copies"),
    )
    proper_prefixes = prefixes.filter(~is_last_turn).select("prefix").distinct()
    return deduplicated.join(proper_prefixes, "prefix", "left_anti").drop("prefix")


def _xor(one: Column, other: Column) -> Column:
    return zeroifnull(one).bitwiseXOR(zeroifnull(other))


def _render_turns(turns: Column, template: ChatTemplate) -> tuple[Column, Column]:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn["role"], lit(template.after_role))

    def render_body(turn: Column) -> Column:
        return concat(turn["text"], lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(render_header(turn))
        stop = start + length(render_body(turn))
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct(stop.alias("length"), spans.alias("spans"))

    initial_acc = expr(
        "struct(0 AS length, CAST(array() AS array<struct<start: int, stop: int>>) AS spans)"
    )
    text = array_join(
        transform(turns, lambda turn: concat(render_header(turn), render_body(turn))),
        "",
    )
    return text.alias("text"), aggregate(turns, initial_acc, accumulate_spans)[
        "spans"
    ].alias("loss_spans")
