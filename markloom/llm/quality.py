"""A quality classifier using histogram gradient-boosted trees over document-level text statistics.

The features do not model language or topic. They capture common signs of low-quality text: navigation menus,
all-caps text, runs of symbols, and repeated words and lines.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from markloom.llm.blocks import map_text_column
from markloom.llm.corpus import sample_labelled_docs
from markloom.llm.logistic import sigmoid
from markloom.llm.words import (
    hash_windows,
    split_words,
    segment_sums,
    count_values_by_group,
    concat_text_bytes,
)

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": string.whitespace.encode(),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "quote_or_bracket": b"\"'()[]{}<>",
    "symbol": b"#$%&*+-/=@\\^_`|~",
    "non_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    "words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
    *(f"{name}_share" for name in BYTE_CLASSES),
    "control_share",
)
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20

_BYTE_TO_CLASS = bytes(
    next(
        (
            class_idx
            for class_idx, members in enumerate(BYTE_CLASSES.values())
            if byte in members
        ),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)


class BoostingConfig(NamedTuple):
    """Boosting hyperparameters. ``ridge`` is the L2 penalty, which shrinks the values of leaves with little support."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees as arrays with one row per tree. The children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    A row goes to the right child if its feature value exceeds the threshold, which is infinite for unsplit nodes.
    """

    base_margin: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing level by level, vectorised over all rows and trees."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        row = np.arange(len(feature_matrix))[:, None]
        node = np.zeros((len(feature_matrix), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    feature_matrix[row, self.features[tree, node]]
                    > self.thresholds[tree, node]
                )
            )
        return sigmoid(
            self.base_margin + self.leaves[tree, node - n_internal].sum(axis=1)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit boosted trees to a 0/1 column of ``labels``, using at most ``max_examples`` labelled documents.

    Features are collected to the driver, but the texts are not. Null ids and labels are ignored, and duplicate rows
    count once. With no training examples, every text scores 0.5.
    """
    sample = sample_labelled_docs(docs, labels, [label_col], max_examples)
    features_col = map_text_column(sample, _extract_feature_lists, "array<double>")
    examples = sample.select(
        "doc_id", col("marks")[0].alias("mark"), features_col.alias("values")
    ).distinct()
    table = examples.orderBy("doc_id", "values").limit(max_examples).toArrow()
    feature_matrix = (
        table["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_boosted_trees(
        feature_matrix, table["mark"].to_numpy().astype(float), config
    )


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= 0.5``) for each row.

    Null text is scored as an empty string. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    scored = docs.select("doc_id", _score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all columns. Does not shuffle."""
    return docs.filter(_score_column(docs, model) >= min_score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of features per text, in `FEATURE_NAMES` order. Ratios with a zero denominator are 0."""
    n_texts = len(texts)
    words = split_words(texts)
    lines = split_words(texts, b"\r\n")
    hashes, text_idx = words.hashes(), words.owners

    _, distinct_text_idx, word_freqs = count_values_by_group(hashes, text_idx)
    max_word_freq = np.zeros(n_texts, np.int64)
    np.maximum.at(max_word_freq, distinct_text_idx, word_freqs)
    trigrams, trigram_starts = hash_windows(hashes, text_idx, 3)
    word_stats = [
        segment_sums(words.lengths, words.bounds),
        segment_sums(words.lengths <= SHORT_WORD_BYTES, words.bounds),
        segment_sums(words.lengths >= LONG_WORD_BYTES, words.bounds),
        np.bincount(distinct_text_idx, minlength=n_texts),
        max_word_freq,
        _count_duplicates(trigrams, text_idx[trigram_starts], n_texts),
    ]
    ends_sentence = np.isin(lines.data[lines.starts + lines.lengths - 1], list(b'.!?"'))
    line_stats = [
        words.counts,
        _count_duplicates(lines.hashes(), lines.owners, n_texts),
        segment_sums(ends_sentence, lines.bounds),
    ]
    byte_stats = _count_byte_classes(texts)
    return np.column_stack(
        [
            words.counts,
            np.column_stack(word_stats) / np.maximum(words.counts, 1)[:, None],
            np.column_stack(line_stats) / np.maximum(lines.counts, 1)[:, None],
            byte_stats / np.maximum(byte_stats.sum(axis=1, keepdims=True), 1),
        ]
    )


def fit_boosted_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit boosted trees with logistic loss. Features are binned once, and each tree level is split from one histogram."""
    n_internal = 2**config.depth - 1
    split_features = np.zeros((config.trees, n_internal), np.intp)
    split_bins = np.zeros_like(split_features)
    leaves = np.zeros((config.trees, n_internal + 1))
    bin_edges = np.array(
        [_quantile_bin_edges(column, config.bins) for column in feature_matrix.T]
    )
    binned = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, feature_matrix.T)
        ]
    )

    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), base_margin)
    rows = np.arange(len(labels))
    for tree in range(config.trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        node = np.zeros(len(labels), np.intp)
        for level in range(config.depth):
            level_start = 2**level - 1
            level_nodes = slice(level_start, 2 * level_start + 1)
            splits = _find_best_splits(
                binned, node - level_start, 2**level, residuals, hessians, config
            )
            split_features[tree, level_nodes], split_bins[tree, level_nodes] = splits
            node = (
                2 * node
                + 1
                + (binned[rows, split_features[tree, node]] > split_bins[tree, node])
            )
        leaf = node - n_internal
        residual_sum, hessian_sum = (
            np.bincount(leaf, stat, n_internal + 1) for stat in (residuals, hessians)
        )
        leaves[tree] = (
            config.learning_rate * residual_sum / (hessian_sum + config.ridge)
        )
        margins += leaves[tree, leaf]
    return BoostedTrees(
        base_margin, split_features, bin_edges[split_features, split_bins], leaves
    )


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    shape = (n_nodes, binned.shape[1], config.bins)
    flat_idx = (
        (node[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + binned
    ).ravel()
    left_residual, left_hessian = (
        np.bincount(flat_idx, np.repeat(stat, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for stat in (residuals, hessians)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    scores = left_residual**2 / (
        left_hessian + config.ridge
    ) + right_residual**2 / (right_hessian + config.ridge)
    gains = (scores - scores[..., -1:]).reshape(n_nodes, -1)
    feature, last_bin = np.divmod(gains.argmax(axis=1), config.bins)
    return feature, np.where(gains.max(axis=1) > 1e-9, last_bin, config.bins - 1)


def _quantile_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each the midpoint of two observed values. The last edge is infinite."""
    if not len(column):
        return np.full(n_bins, np.inf)
    sorted_values = np.sort(column)
    quantiles = sorted_values[
        (np.arange(1, n_bins + 1) * len(sorted_values) - 1) // n_bins
    ]
    return (
        quantiles
        + np.append(sorted_values, np.inf)[
            np.searchsorted(sorted_values, quantiles, "right")
        ]
    ) / 2


def _count_duplicates(
    values: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    _, distinct_text_idx, counts = count_values_by_group(values, text_idx)
    return np.bincount(distinct_text_idx, counts - 1, n_texts)


def _count_byte_classes(texts: pa.Array) -> np.ndarray:
    raw, offsets = concat_text_bytes(texts)
    n_classes = len(BYTE_CLASSES) + 1
    flat_idx = np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
    flat_idx += np.frombuffer(raw.translate(_BYTE_TO_CLASS), np.uint8)
    counts = np.bincount(flat_idx, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    counts[:, _BYTE_TO_CLASS[ord("\n")]] -= 1
    return counts


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        extract_text_features(texts).ravel(), len(FEATURE_NAMES)
    )


def _score_column(docs: DataFrame, model: BoostedTrees) -> Column:
    return map_text_column(
        docs, lambda texts: model.probabilities(extract_text_features(texts)), "double"
    )
