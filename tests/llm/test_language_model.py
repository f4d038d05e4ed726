"""Tests for the hidden Markov language model against brute-force path enumeration and counts. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from markloom.llm import hidden_markov, language_model
from markloom.llm.corpus import in_fold
from markloom.llm.hidden_markov import (
    SYMBOL,
    HiddenMarkov,
    Sequences,
    aggregate_expected_counts,
)
from markloom.llm.language_model import score_likelihood
from markloom.workspace import literal_table
from tests.comparison import assert_same_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    words_of,
)

_RNG = np.random.default_rng(1)
MODEL = HiddenMarkov(
    _RNG.dirichlet([1] * 3), _RNG.dirichlet([1] * 3, 3), _RNG.dirichlet([1] * 4, 3).T
)
SEQUENCES = [[0, 1], [3], [2, 2, 0, 1, 3, 0], [1, 0], [3, 3, 1, 2]]


def _serialise_sequences(sequences):
    return [np.array(sequence, SYMBOL).tobytes() for sequence in sequences]


def _enumerate_state_paths(sequence):
    """Yield each state path with the joint probability of that path and the observed sequence."""
    for path in product(range(3), repeat=len(sequence)):
        transition_probability = math.prod(
            MODEL.transitions[transition] for transition in pairwise(path)
        )
        yield path, MODEL.start[path[0]] * transition_probability * MODEL.emissions[
            sequence, path
        ].prod()


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(
            sum(probability for _, probability in _enumerate_state_paths(sequence))
        )
        for sequence in SEQUENCES
    ]
    np.testing.assert_allclose(
        MODEL.log10_likelihoods(
            Sequences.of(pa.array(_serialise_sequences(SEQUENCES)))
        ),
        expected,
    )


def test_long_sequence_does_not_underflow():
    uniform_model = MODEL._replace(emissions=np.full((4, 3), 0.25))
    (score,) = uniform_model.log10_likelihoods(
        Sequences.of(pa.array(_serialise_sequences([[1, 2] * 20_000])))
    )
    assert score == pytest.approx(40_000 * math.log10(0.25))


def _brute_force_expected_counts():
    expected = np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        likelihood = sum(
            probability for _, probability in _enumerate_state_paths(sequence)
        )
        for path, probability in _enumerate_state_paths(sequence):
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(expected, (row_indices, [*path, *path]), probability / likelihood)
    return expected


def test_expected_counts_across_partitions_match_brute_force(spark):
    sequences_df = literal_table(
        spark, zip(_serialise_sequences(SEQUENCES)), "symbols binary"
    ).coalesce(2)
    np.testing.assert_allclose(
        aggregate_expected_counts(sequences_df, MODEL), _brute_force_expected_counts()
    )


@pytest.mark.parametrize("long_share", [0, 0.3])
@pytest.mark.parametrize("segment_symbols", [1, 2, 3, 5])
def test_segmentation_preserves_likelihoods_and_counts(
    monkeypatch, segment_symbols, long_share
):
    monkeypatch.setattr(hidden_markov, "SEGMENT_SYMBOLS", segment_symbols)
    monkeypatch.setattr(hidden_markov, "LONG_SHARE", long_share)
    segmented = Sequences.of(pa.array(_serialise_sequences(SEQUENCES)))
    assert len(segmented.cuts) == 5 // segment_symbols
    expected = [
        math.log10(
            sum(probability for _, probability in _enumerate_state_paths(sequence))
        )
        for sequence in SEQUENCES
    ]
    np.testing.assert_allclose(MODEL.log10_likelihoods(segmented), expected)
    np.testing.assert_allclose(
        MODEL.expected_counts(segmented), _brute_force_expected_counts()
    )


def test_segmenting_long_low_probability_sequence_reduces_steps_without_precision_loss(
    monkeypatch,
):
    rng = np.random.default_rng(2)
    model = MODEL._replace(
        emissions=MODEL.emissions * 10.0 ** -rng.integers(10, 30, (4, 3))
    )
    serialised = pa.array(
        _serialise_sequences(
            [rng.integers(4, size=length) for length in (30_000, 3, 2_048, 2_049, 200)]
        )
    )
    segmented = Sequences.of(serialised)
    monkeypatch.setattr(hidden_markov, "LONG_SHARE", 1)
    unsegmented = Sequences.of(serialised)
    assert (len(segmented.steps), len(unsegmented.steps)) == (513, 30_001)
    np.testing.assert_allclose(
        model.log10_likelihoods(segmented),
        model.log10_likelihoods(unsegmented),
        rtol=1e-12,
    )
    np.testing.assert_allclose(
        model.expected_counts(segmented), model.expected_counts(unsegmented), rtol=1e-9
    )


def _is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def _expected_base_likelihoods(rows):
    counts = Counter(
        token
        for doc_id, text in rows
        if not _is_held_out(doc_id)
        for token in [*words_of(text), None]
    )
    total = counts.total()
    for doc_id, text in rows:
        tokens = [*words_of(text), None]
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, _is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def test_base_scores_match_exact_counts_and_hidden_states_learn_languages(
    spark, monkeypatch
):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, 80, rng.choice(["ba ce di fo", "xu ym zo wy"]))
        for _ in range(150)
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, "no id")]

    def compute_scores(max_listed_words):
        monkeypatch.setattr(language_model, "MAX_LISTED_WORDS", max_listed_words)
        return score_likelihood(
            documents(spark, rows), in_fold(7, 2), states=4, passes=3, word_symbols=20
        ).collect()

    scored = compute_scores(max_listed_words=40)
    assert_same_rows([row[:6] for row in scored], _expected_base_likelihoods(rows))
    assert_same_rows(compute_scores(max_listed_words=10_000), scored)
    held_out_rows = [row for row in scored if row.held_out and row.doc_id < len(texts)]
    gain_per_token = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain_per_token > 0.8 * math.log10(2)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    (row,) = score_likelihood(
        documents(spark, [(1, "a b")]), lit(True), passes=1
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and math.isfinite(row.score)
    assert score_likelihood(documents(spark, []), lit(False), passes=1).collect() == []
