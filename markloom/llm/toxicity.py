"""Toxicity scoring with a classifier chain (Read et al., "Classifier Chains for Multi-label Classification", 2009).

Each category has a linear model over binary word and stem features (``cues``) and the predicted probabilities of the
preceding categories. Training uses out-of-fold probabilities, so later models learn how reliable earlier ones are on
unseen text. Long texts are scored both in full and in overlapping passages, taking the maximum score, so that benign
content cannot dilute a single abusive paragraph.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    element_at,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
)

from markloom.llm.blocks import BLOCK_BYTES, Columns, map_text_blocks, map_text_column
from markloom.llm.corpus import sample_labelled_docs
from markloom.llm.logistic import Design, fit_logistic, sigmoid
from markloom.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    Words,
    hash_ranges,
    hash_strings,
    hash_windows,
    group_into_lists,
    split_words,
    segment_sums,
    count_values_by_group,
)
from markloom.workspace import stage_table, temporary_tables

# Common English abusive terms by category, used to derive category labels for training texts labelled toxic.
# Avoid words that are common in another language, such as German "die", or the category would learn that language.
SEED_WORDS = {
    "insult": "clown dumb fool idiot idiots imbecile jerk loser losers moron morons stupid".split(),
    "contempt": "disgusting filth garbage parasite pathetic scum subhuman trash vermin vile worthless".split(),
    "threat": "destroy hurt kill murder punch shoot stab strangle".split(),
}
# Byte lengths of the word prefixes used as features alongside whole words, so that inflected forms also match.
STEM_BYTES = (4, 5, 6, 7)
# A repeated word or stem with at least this relative frequency is a stronger signal and gets an additional feature.
FREQUENT_TERM_RATIO = 0.005
# A feature must raise the odds of a category by this factor, which excludes words that only indicate language or topic.
MIN_ODDS_RATIO = 8
# Text length is normalised by this word count. The constant feature is scaled up so that the L2 penalty barely shrinks
# the intercept; otherwise the length feature would act as the intercept, and very long texts could never be flagged.
TYPICAL_WORD_COUNT = 300
INTERCEPT_SCALE = 5.0
# Passage length in words. Passages overlap by 50%, so any span of up to half this length fits within one passage.
PASSAGE_WORDS = 100


class TrainingConfig(NamedTuple):
    """Training limits and hyperparameters.

    Training uses at most ``max_examples`` labelled documents and ``max_cues`` features, and collects feature indices
    rather than texts. A feature needs a log-likelihood ratio of at least ``min_evidence`` in favour of some category.
    """

    max_examples: int = 40_000
    max_cues: int = 2_048
    min_evidence: float = 8.0
    folds: int = 4
    ridge: float = 0.3


class ClassifierChain(NamedTuple):
    """Feature hashes and, in chain order, each category's weights for features, text length and earlier categories."""

    categories: tuple[str, ...]
    cues: np.ndarray
    weights: tuple[np.ndarray, ...]
    seeded: int

    def probabilities(self, design: Design) -> np.ndarray:
        """Return one column per category. The last scores at least as high as its subcategories, the first ``seeded``."""
        for weights in self.weights:
            design = design.with_column(sigmoid(design.times(weights)))
        scores = design.dense[:, -len(self.weights) :]
        scores[:, -1] = scores[:, [*range(self.seeded), -1]].max(axis=1)
        return scores


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a chain over the seeded categories, then the 0/1 ``categories`` of ``labels``; the last is the overall label.

    Seeded categories need no label column: their positives are texts with a positive overall label and one of their
    seed words. Null ids and labels are ignored. Duplicate rows, duplicate texts and most near-duplicates count once, so
    benign words in a heavily duplicated text do not become features. With no toxic examples, nothing is flagged.
    """
    category_names = (*seed_words, *categories)
    with temporary_tables():
        examples = _deduplicate_examples(
            sample_labelled_docs(docs, labels, categories, config.max_examples),
            seed_words,
        )
        vocab = _select_features(examples, len(category_names), config)

        def featurise_batch(batch: pa.RecordBatch) -> Columns:
            words = _tokenise(batch["text"])
            terms, positions = _hash_terms(words, vocab)
            columns, rows = _match_features(
                terms, words.owners[positions], words.counts, vocab
            )
            return (
                batch["doc_id"],
                batch["marks"],
                words.counts,
                group_into_lists(columns, rows, len(batch)),
            )

        featurised = map_text_blocks(
            examples,
            featurise_batch,
            "doc_id bigint, marks array<boolean>, size bigint, cues array<int>",
        )
        table = featurised.withColumn(
            "fold", pmod(F.hash("doc_id"), lit(config.folds))
        ).toArrow()
    table = table.sort_by("doc_id")
    feature_lists = table["cues"].combine_chunks()
    rows = pc.list_parent_indices(feature_lists).to_numpy()
    columns = feature_lists.flatten().to_numpy()
    design = _build_design_matrix(rows, columns, len(vocab), table["size"].to_numpy())
    label_matrix = _to_matrix(table["marks"].combine_chunks(), len(category_names))
    return ClassifierChain(
        category_names,
        vocab,
        fit_chain(design, label_matrix, table["fold"].to_numpy(), config),
        len(seed_words),
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, max_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``toxic`` (``score > max_score``), ``score`` and each ``<category>_score`` for every row.

    ``score`` is the last category's probability. Null text is scored as an empty string. Duplicate rows and null ids
    are preserved, and other columns are ignored.
    """
    scores = col("scores")
    overall_score = element_at(scores, -1)
    category_scores = [
        scores[i].alias(f"{name}_score") for i, name in enumerate(chain.categories[:-1])
    ]
    scored = docs.select("doc_id", _scores_column(docs, chain).alias("scores"))
    return scored.select(
        "doc_id",
        (overall_score > max_score).alias("toxic"),
        overall_score.alias("score"),
        *category_scores,
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, max_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at most ``max_score``, preserving all columns. Does not shuffle."""
    return docs.filter(element_at(_scores_column(docs, chain), -1) <= max_score)


def predict_category_scores(
    texts: pa.Array, chain: ClassifierChain, passage_words: int = PASSAGE_WORDS
) -> np.ndarray:
    """Return each text's maximum probability per category, over the full text and passages with matching features."""

    def predict(
        terms: np.ndarray, row_idx: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        columns, rows = _match_features(terms, row_idx, word_counts, chain.cues)
        return chain.probabilities(
            _build_design_matrix(rows, columns, len(chain.cues), word_counts)
        )

    words = _tokenise(texts)
    terms, positions = _hash_terms(words, chain.cues)
    text_idx = words.owners
    scores = predict(terms, text_idx[positions], words.counts)

    in_long_text = words.counts[text_idx[positions]] > passage_words
    terms, positions = terms[in_long_text], positions[in_long_text]
    text_starts = words.bounds[text_idx[positions]]
    for shift in (0, passage_words // 2):
        starts = np.maximum(
            positions - (positions - text_starts + shift) % passage_words, text_starts
        )
        starts, passage_idx = np.unique(starts, return_inverse=True)
        np.maximum.at(
            scores,
            text_idx[starts],
            predict(terms, passage_idx, np.full(len(starts), passage_words)),
        )
    return scores


def fit_chain(
    design: Design,
    label_matrix: np.ndarray,
    fold_ids: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, ...]:
    """Return the fitted weights for each category. Out-of-fold predictions become features for later models."""
    weights = []
    for labels in label_matrix.T.astype(float):
        weights.append(
            _fit_category_classifier(design, labels, np.ones(len(labels)), config)
        )
        if len(weights) < label_matrix.shape[1]:
            design = design.with_column(
                predict_out_of_fold(design, labels, fold_ids, config)
            )
    return tuple(weights)


def predict_out_of_fold(
    design: Design, labels: np.ndarray, fold_ids: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Predict each example's probability with a model fitted on the other folds."""
    probs = np.zeros(len(labels))
    for fold in range(config.folds):
        held_out = fold_ids == fold
        probs[held_out] = sigmoid(
            design.times(
                _fit_category_classifier(design, labels, 1.0 - held_out, config)
            )
        )[held_out]
    return probs


def _fit_category_classifier(
    design: Design, labels: np.ndarray, train_mask: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Fit one category's model, selecting features from the training rows only to avoid label leakage.

    Term feature weights are non-negative, so padding a text with benign words cannot hide abuse.
    """
    doc_counts, pos_counts = (
        design.transposed_times(mask)[: design.width]
        for mask in (train_mask, train_mask * labels)
    )
    is_selected = (
        _log_likelihood_ratio(
            pos_counts,
            doc_counts,
            _smoothed_rate(train_mask @ labels, train_mask.sum()),
        )
        >= config.min_evidence
    )
    return fit_logistic(design.keeping(is_selected), labels, train_mask, config.ridge)


def _deduplicate_examples(
    sample: DataFrame, seed_words: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Prepend the seeded category labels, then deduplicate by (id, labels) and by (MinHash signature, labels)."""
    seed_hashes = [
        hash_strings(pa.array(words, pa.string())) for words in seed_words.values()
    ]

    def add_labels_and_signatures(batch: pa.RecordBatch) -> Columns:
        words = _tokenise(batch["text"])
        hashes, text_idx = words.hashes(), words.owners
        input_labels = _to_matrix(batch["marks"], len(batch["marks"][0]))
        seed_labels = [
            input_labels[:, -1]
            & (segment_sums(np.isin(hashes, seeds), words.bounds) > 0)
            for seeds in seed_hashes
        ]
        label_matrix = np.column_stack([*seed_labels, input_labels])
        shingles, shingle_starts = hash_windows(hashes, text_idx, 5)
        signatures = segment_sums(hashes, words.bounds)
        np.minimum.at(signatures, text_idx[shingle_starts], shingles)
        label_lists = pa.FixedSizeListArray.from_arrays(
            label_matrix.ravel(), label_matrix.shape[1]
        )
        return batch["doc_id"], batch["text"], label_lists, signatures.view(np.int64)

    prepared = map_text_blocks(
        sample,
        add_labels_and_signatures,
        "doc_id bigint, text string, marks array<boolean>, signature bigint",
    )
    staged = stage_table(
        prepared.withColumn("row", monotonically_increasing_id()), "toxicity-examples"
    )
    first_per_id = staged.groupBy("doc_id", "marks").agg(
        F.min(struct("signature", "row")).alias("first")
    )
    rows_to_keep = first_per_id.groupBy("first.signature", "marks").agg(
        min_by("first.row", "doc_id").alias("row")
    )
    return staged.join(broadcast(rows_to_keep), "row", "left_semi").select(
        "doc_id", "text", "marks"
    )


def _select_features(
    examples: DataFrame, n_categories: int, config: TrainingConfig
) -> np.ndarray:
    """Select the top word and stem features by log-likelihood ratio, using per-category document frequencies."""
    hit_cols = [f"hits_{i}" for i in range(n_categories)]
    positive_aggs = (count_if(col("marks")[i]) for i in range(n_categories))
    total, *positives = examples.agg(count("*"), *positive_aggs).first()

    def count_features(batch: pa.RecordBatch) -> Columns:
        words = _tokenise(batch["text"])
        terms, positions = _hash_terms(words)
        features, text_idx = _extract_features(
            terms, words.owners[positions], words.counts
        )
        vocab, vocab_idx = np.unique(features, return_inverse=True)
        idx_by_category = (
            vocab_idx[labels[text_idx]]
            for labels in _to_matrix(batch["marks"], n_categories).T
        )
        return (
            vocab,
            np.bincount(vocab_idx),
            *(np.bincount(idx, minlength=len(vocab)) for idx in idx_by_category),
        )

    @arrow_udf("double")
    def score_features(doc_counts: pa.Array, *pos_counts: pa.Array) -> pa.Array:
        base_rates = _smoothed_rate(np.array(positives), total)[:, None]
        return pa.array(
            _log_likelihood_ratio(
                np.array(pos_counts), doc_counts.to_numpy(), base_rates
            ).max(axis=0)
        )

    schema = ", ".join(f"{name} bigint" for name in ("cue", "texts", *hit_cols))
    grouped = map_text_blocks(
        examples, count_features, schema, 2 * BLOCK_BYTES
    ).groupBy("cue")
    counts = grouped.agg(
        *(F.sum(name).alias(name) for name in ("texts", *hit_cols))
    ).filter(array_max(array(*hit_cols)) > 0)
    ranked = counts.select(
        "cue", score_features("texts", *hit_cols).alias("evidence")
    ).orderBy(desc("evidence"), "cue")
    top_features = ranked.limit(config.max_cues).toArrow()
    return np.sort(
        top_features["cue"].to_numpy()[
            top_features["evidence"].to_numpy() >= config.min_evidence
        ]
    )


def _smoothed_rate(positives: np.ndarray | float, total: float) -> np.ndarray | float:
    return (positives + 0.5) / (total + 1)


def _log_likelihood_ratio(
    pos_counts: np.ndarray, doc_counts: np.ndarray, base_rate: np.ndarray | float
) -> np.ndarray:
    """Return the log-likelihood ratio against ``base_rate``, or 0 unless the odds ratio exceeds `MIN_ODDS_RATIO`."""
    neg_counts = doc_counts - pos_counts
    safe_counts = np.maximum(doc_counts, 1)
    llr = pos_counts * np.log(np.maximum(pos_counts, 1) / (safe_counts * base_rate))
    llr += neg_counts * np.log(
        np.maximum(neg_counts, 1) / (safe_counts * (1 - base_rate))
    )
    return np.where(
        pos_counts * (1 - base_rate) > MIN_ODDS_RATIO * neg_counts * base_rate, llr, 0.0
    )


def _tokenise(texts: pa.Array) -> Words:
    return split_words(texts, WHITESPACE_AND_PUNCTUATION)


def _hash_terms(
    words: Words, vocab: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return word and stem hashes (low bit cleared) and their word positions, filtered to ``vocab`` terms if given."""
    terms = [words.hashes()]
    positions = [np.arange(len(words.starts))]
    for length in STEM_BYTES:
        word_idx = np.flatnonzero(words.lengths >= length)
        # Invert the bits to distinguish a stem from a whole word with the same spelling.
        terms.append(
            ~hash_ranges(
                words.data, words.starts[word_idx], np.full(len(word_idx), length)
            )
        )
        positions.append(word_idx)
    terms = np.concatenate(terms).view(np.int64) & ~1
    positions = np.concatenate(positions)
    if vocab is None:
        return terms, positions
    in_vocab = pc.is_in(terms, pa.array(vocab & ~1)).to_numpy(zero_copy_only=False)
    return terms[in_vocab], positions[in_vocab]


def _extract_features(
    terms: np.ndarray, row_idx: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct feature hashes and their row indices. Frequent terms also emit ``hash | 1``."""
    terms, row_idx, term_counts = count_values_by_group(terms, row_idx)
    is_frequent = term_counts >= np.maximum(
        2, FREQUENT_TERM_RATIO * word_counts[row_idx]
    )
    return np.concatenate([terms, terms[is_frequent] | 1]), np.concatenate(
        [row_idx, row_idx[is_frequent]]
    )


def _match_features(
    terms: np.ndarray, row_idx: np.ndarray, word_counts: np.ndarray, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column and row indices of the ``vocab`` features present in each text or passage."""
    features, row_idx = _extract_features(terms, row_idx, word_counts)
    in_vocab = np.isin(features, vocab)
    return count_values_by_group(
        np.searchsorted(vocab, features[in_vocab]), row_idx[in_vocab]
    )[:2]


def _build_design_matrix(
    rows: np.ndarray, columns: np.ndarray, n_features: int, word_counts: np.ndarray
) -> Design:
    """Combine term features with an intercept and log text length, since longer texts match more features by chance."""
    intercept = np.full(len(word_counts), INTERCEPT_SCALE)
    return Design(
        rows,
        columns,
        n_features,
        np.column_stack([intercept, np.log10((word_counts + 1) / TYPICAL_WORD_COUNT)]),
    )


def _to_matrix(label_lists: pa.ListArray, n_cols: int) -> np.ndarray:
    return label_lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_cols)


def _scores_column(docs: DataFrame, chain: ClassifierChain) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = predict_category_scores(texts, chain)
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), scores.shape[1])

    return map_text_column(docs, score_texts, "array<double>")
