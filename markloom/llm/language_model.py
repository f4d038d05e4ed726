"""Scores texts by their probability under a hidden Markov language model trained on the corpus itself.

Tokens are whitespace-separated words with A to Z lowercased, plus one end-of-text token per text. Each state emits a
symbol: end-of-text, one of the most frequent words, or a class of rarer words bucketed by suffix. Within a class, word
probabilities use add-one smoothing, with one extra pseudocount shared by all unseen words. The model therefore covers
a vocabulary of any size, while the tables held by each task have a fixed size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from markloom.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    iter_blocks,
    map_partitions,
    map_text_blocks,
)
from markloom.llm.corpus import select_texts
from markloom.llm.hidden_markov import (
    SYMBOL,
    SYMBOL_BLOCK_BYTES,
    HiddenMarkov,
    Sequences,
    baum_welch,
)
from markloom.llm.words import (
    lengths_to_offsets,
    hash_strings,
    group_into_lists,
    split_words,
    segment_sums,
)
from markloom.operators.skew import lookup_join
from markloom.workspace import stage_compact, stage_result, stage_table

# Symbol ids are assigned in order: suffix classes, end-of-text, then the frequent words.
SUFFIX_BUCKETS = 4_096
SUFFIX_BYTES = 3
END = SUFFIX_BUCKETS
# Counts are broadcast for this many frequent words of at most this length. All other counts are looked up by a join.
MAX_LISTED_WORDS = 400_000
MAX_LEXICON_WORD_BYTES = 40
# Each distinct word is counted or looked up once per block, so larger blocks avoid more repeated work.
WORD_BLOCK_BYTES = 6 * BLOCK_BYTES


class Lexicon(NamedTuple):
    """The top words and their counts by descending frequency, counts per symbol, and distinct word counts per class."""

    words: pa.Array
    counts: np.ndarray
    symbol_counts: np.ndarray
    class_sizes: np.ndarray

    @property
    def own_symbols(self) -> int:
        """The number of leading entries in ``words`` that have a dedicated symbol."""
        return len(self.symbol_counts) - END - 1

    @property
    def distinct_tokens(self) -> int:
        return int(self.class_sizes.sum() + np.count_nonzero(self.symbol_counts[END:]))


def score_likelihood(
    docs: DataFrame,
    held_out: Column,
    states: int = 8,
    passes: int = 5,
    word_symbols: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, and score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one unigram baseline), ``score`` (under the model) and
    ``perplexity`` (per token, under the model).

    A null text is treated as empty and has only the end-of-text token. A null ``held_out`` is treated as false. Every
    row is counted and scored separately, even with a duplicate or null id. Other columns are ignored. If there are no
    training rows, all tokens are unknown.
    """
    if not 0 <= word_symbols <= np.iinfo(SYMBOL).max - END:
        raise ValueError(
            f"word_symbols must be between 0 and {np.iinfo(SYMBOL).max - END}."
        )
    texts = select_texts(docs, held_out.eqNullSafe(True).alias("held_out"))

    def compute() -> DataFrame:
        vocabulary = stage_compact(
            _count_tokens(texts.filter("NOT held_out")), "vocabulary"
        )
        lexicon = _build_lexicon(vocabulary, word_symbols)
        encoded = stage_table(_encode(texts, lexicon), "symbols")
        priors = (lexicon.symbol_counts + 1) / (lexicon.symbol_counts + 1).sum()
        model = baum_welch(encoded.filter("NOT held_out"), priors, states, passes, seed)
        rare_word_stats = _aggregate_rare_words(encoded, vocabulary)
        return _compute_scores(
            _compute_log_likelihoods(encoded, model).join(
                rare_word_stats, "row", "left"
            ),
            lexicon,
        )

    return stage_result(docs.sparkSession, compute, "likelihoods")


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its ``class`` and ``count``.

    End-of-text is represented by the empty word and has its own class.
    """

    def count(block: pa.RecordBatch) -> Columns:
        words, counts = split_words(block["text"]).spelled().value_counts().flatten()
        tokens = pa.concat_arrays([words, pa.array([b""], words.type)])
        return (
            tokens,
            np.append(_suffix_classes(words), END),
            np.append(counts, len(block)),
        )

    partials = map_text_blocks(
        texts.select("text"),
        count,
        "word binary, class bigint, count bigint",
        WORD_BLOCK_BYTES,
    )
    return partials.groupBy("word", "class").agg(F.sum("count").alias("count"))


def _build_lexicon(vocabulary: DataFrame, word_symbols: int) -> Lexicon:
    short_words = vocabulary.filter(length("word").between(1, MAX_LEXICON_WORD_BYTES))
    top_words = _collect_top_words(short_words, max(MAX_LISTED_WORDS, word_symbols))
    totals = vocabulary.groupBy("class").agg(F.sum("count"), F.count("*")).toArrow()
    classes, token_counts, distinct_counts = (
        column.to_numpy() for column in totals.columns
    )
    class_counts, class_sizes = np.zeros((2, END + 1), np.int64)
    class_counts[classes], class_sizes[classes] = token_counts, distinct_counts

    counts = top_words["count"].to_numpy()
    symbol_word_classes = top_words["class"].to_numpy()[:word_symbols]
    np.subtract.at(class_counts, symbol_word_classes, counts[:word_symbols])
    np.subtract.at(class_sizes, symbol_word_classes, 1)
    symbol_counts = np.concatenate([class_counts, counts[:word_symbols]])
    return Lexicon(
        top_words["word"].combine_chunks().cast(pa.large_binary()),
        counts,
        symbol_counts,
        class_sizes[:END],
    )


def _collect_top_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the ``limit`` most frequent words to the driver.

    A histogram of the counts filters out the long tail first. Otherwise every task would send ``limit`` words.
    """
    histogram = (
        vocabulary.groupBy(length(F.bin("count")).alias("bits"))
        .agg(F.count("*"))
        .collect()
    )
    min_count, num_selected = 1, 0
    for bits, num_words in sorted(histogram, reverse=True):
        if num_selected < limit:
            min_count = 1 << (bits - 1)
            num_selected = num_selected + num_words
    return (
        vocabulary.filter(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _encode(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each text as symbols, with the score terms for its lexicon words and a list of its other words."""
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)
    schema = (
        "doc_id bigint, held_out boolean, symbols binary, n_tokens bigint, n_listed bigint, "
        "listed_log_count double, log_share_of_class double, rare_words array<binary>"
    )
    encoded = map_text_blocks(
        texts,
        lambda block: _encode_block(block, lexicon_bc.value),
        schema,
        WORD_BLOCK_BYTES,
    )
    # A block takes one step per token of its longest text, so batch texts of similar length together.
    return encoded.sortWithinPartitions("n_tokens").withColumn(
        "row", monotonically_increasing_id()
    )


def _encode_block(block: pa.RecordBatch, lexicon: Lexicon) -> Columns:
    words = split_words(block["text"])
    dict_encoded = words.spelled().dictionary_encode()
    distinct_words = dict_encoded.dictionary
    codes = dict_encoded.indices.to_numpy()

    rank = (
        pc.index_in(distinct_words, lexicon.words)
        .fill_null(len(lexicon.words))
        .to_numpy()
    )
    classes = _suffix_classes(distinct_words)
    is_symbol = rank < lexicon.own_symbols
    log_count = np.log10(np.append(lexicon.counts, 0)[rank] + 1)
    log_prob_in_class = (
        log_count
        - np.log10(lexicon.symbol_counts[:END] + lexicon.class_sizes + 1)[classes]
    )

    symbols = np.insert(
        np.where(is_symbol, END + 1 + rank, classes).astype(SYMBOL)[codes],
        words.bounds[1:],
        END,
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(words.counts + 1) * SYMBOL.itemsize),
        pa.py_buffer(symbols),
    ]
    is_rare = (rank == len(lexicon.words))[codes]
    return (
        block["doc_id"],
        block["held_out"],
        pa.Array.from_buffers(pa.large_binary(), len(block), buffers),
        words.counts + 1,
        segment_sums(~is_rare, words.bounds),
        segment_sums(log_count[codes], words.bounds),
        segment_sums(np.where(is_symbol, 0, log_prob_in_class)[codes], words.bounds),
        group_into_lists(
            distinct_words.take(codes[is_rare]), words.owners[is_rare], len(block)
        ),
    )


def _suffix_classes(words: pa.Array) -> np.ndarray:
    suffixes = pc.binary_slice(words, -SUFFIX_BYTES, np.iinfo(np.int32).max)
    return (hash_strings(suffixes) % np.uint64(SUFFIX_BUCKETS)).astype(np.int64)


def _aggregate_rare_words(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count each row's rare words that were seen in training and sum their smoothed log counts.

    A rare word's count scales every state path equally, so word order doesn't matter.
    """
    matched = lookup_join(
        encoded.select("row", explode("rare_words").alias("word")), vocabulary, ["word"]
    )
    return matched.groupBy("row").agg(
        expr("count(*) AS n_rare"), expr("sum(log10(count + 1)) AS rare_log_count")
    )


def _compute_log_likelihoods(encoded: DataFrame, model: HiddenMarkov) -> DataFrame:
    sequences = encoded.drop("rare_words")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches, "symbols", SYMBOL_BLOCK_BYTES):
            yield *block.drop_columns("symbols").columns, model.log10_likelihoods(
                Sequences.of(block["symbols"])
            )

    return map_partitions(
        sequences,
        score,
        f"{sequences.drop('symbols').schema.toDDL()}, log_likelihood double",
    )


def _compute_scores(score_terms: DataFrame, lexicon: Lexicon) -> DataFrame:
    train_tokens = int(lexicon.symbol_counts.sum())
    end_count = int(lexicon.symbol_counts[END])
    rare_log_count = zeroifnull("rare_log_count")
    log_counts = col("listed_log_count") + rare_log_count + math.log10(end_count + 1)
    score = col("log_likelihood") + col("log_share_of_class") + rare_log_count
    return score_terms.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_listed") + zeroifnull("n_rare") + int(end_count > 0)).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts
            - col("n_tokens") * math.log10(train_tokens + lexicon.distinct_tokens + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )
