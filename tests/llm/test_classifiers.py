"""Tests for the quality and toxicity classifiers on held-out rows. All texts, including junk and abuse, are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from markloom.llm.corpus import sample_labelled_docs
from markloom.llm.logistic import Design, fit_logistic, sigmoid
from markloom.llm.quality import (
    FEATURE_NAMES,
    BoostingConfig,
    drop_low_quality,
    fit_boosted_trees,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from markloom.llm.toxicity import (
    ClassifierChain,
    TrainingConfig,
    predict_category_scores,
    drop_toxic,
    fit_chain,
    predict_out_of_fold,
    score_toxicity,
    train_toxicity_chain,
)
from markloom.llm.words import hash_strings
from markloom.workspace import literal_table
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents, generate_prose

JUNK_TRANSFORMS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: "$$$ ".join(words),
    lambda words: " ".join(words[:1] * len(words)),
]


def _make_labels_df(spark, label_col, rows):
    return literal_table(spark, rows, f"doc_id bigint, {label_col} int")


def test_extracts_expected_text_features():
    null_features, features = extract_text_features(
        pa.array([None, "Go go go go.\nlong!\nlong!"])
    )
    assert not null_features.any()
    assert {
        name: value
        for name, value in zip(FEATURE_NAMES, features, strict=True)
        if value
    } == pytest.approx(
        {
            "words": 6,
            "word_length": 19 / 6,
            "short_word_share": 4 / 6,
            "distinct_word_share": 3 / 6,
            "top_word_share": 3 / 6,
            "words_per_line": 2,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 1,
            "lower_case_share": 15 / 24,
            "upper_case_share": 1 / 24,
            "blank_share": 5 / 24,
            "full_stop_share": 1 / 24,
            "exclamation_share": 2 / 24,
        }
    )


def test_boosted_trees_learn_xor_and_match_row_wise_traversal():
    features = np.random.default_rng(1).normal(size=(3_000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > -0.5)
    model = fit_boosted_trees(
        features[:2_000],
        labels[:2_000].astype(float),
        BoostingConfig(trees=30, depth=3),
    )
    assert (
        (model.probabilities(features[2_000:]) >= 0.5) == labels[2_000:]
    ).mean() > 0.97

    def traverse(row, tree, node=0):
        if node >= 7:
            return model.leaves[tree, node - 7]
        is_above = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(row, tree, 2 * node + (2 if is_above else 1))

    margins = [
        model.base_margin + sum(traverse(row, tree) for tree in range(30))
        for row in features[:50]
    ]
    np.testing.assert_allclose(
        model.probabilities(features[:50]), sigmoid(np.array(margins))
    )


def test_quality_model_separates_junk_from_prose_on_held_out_docs(spark):
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randint(20, 200)) for _ in range(600)]
    texts[::5] = [rng.choice(JUNK_TRANSFORMS)(text.split()) for text in texts[::5]]
    docs_df = documents(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (1, texts[1]), (None, texts[1])]
    )
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(400)]
    model = train_quality_model(
        docs_df,
        _make_labels_df(spark, "quality", [*labels, labels[0], (None, 0), (401, None)]),
    )

    scored = score_quality(docs_df, model).collect()
    assert len(scored) == 602 + len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in scored
    )
    by_id = {row.doc_id: row for row in scored}
    assert [by_id[doc_id].predicted for doc_id in range(400, 600)] == [
        0,
        1,
        1,
        1,
        1,
    ] * 40
    assert by_id[600].score == by_id[601].score and by_id[None].score == by_id[1].score
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.predicted for row in scored
    )


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(50)])
    labels_df = _make_labels_df(
        spark,
        "toxic",
        [(doc_id, label) for doc_id in range(50) for label in (0, 1, None)],
    )
    samples = [
        sorted(sample_labelled_docs(docs_df, df, ["toxic"], 7).collect())
        for df in (labels_df, labels_df.repartition(3))
    ]
    assert (
        samples[0] == samples[1] and [row.marks for row in samples[0]] == [[True]] * 7
    )


def _random_design_matrix(num_rows, num_features, density):
    indicators = np.random.default_rng(2).random((num_rows, num_features)) < density
    return Design(
        *np.nonzero(indicators), num_features, np.ones((num_rows, 1))
    ), np.column_stack([indicators, np.ones(num_rows)])


def test_logistic_fit_minimises_loss():
    design, matrix = _random_design_matrix(400, 12, 0.3)
    labels = (matrix[:, :3].sum(axis=1) > 0).astype(float)
    train_mask = np.arange(400) % 4 > 0
    weights = fit_logistic(design, labels, train_mask.astype(float), ridge=0.5)
    gradient = (
        matrix[train_mask].T
        @ (sigmoid(matrix[train_mask] @ weights) - labels[train_mask])
        + 0.5 * weights
    )
    np.testing.assert_allclose(gradient[weights != 0], 0, atol=1e-3)
    assert weights[:12].min() == 0 and gradient[weights == 0].min() > -1e-3


def test_out_of_fold_predictions_have_no_label_leakage():
    design, matrix = _random_design_matrix(400, 12, 0.2)
    folds, labels = np.arange(400) % 4, matrix[:, 0]
    baseline, flipped = (
        predict_out_of_fold(design, y, folds, TrainingConfig())
        for y in (labels, abs(labels - (folds == 0)))
    )
    np.testing.assert_allclose(baseline[folds == 0], flipped[folds == 0])
    assert not np.allclose(baseline[folds == 1], flipped[folds == 1])


def test_chain_uses_earlier_category_as_feature():
    design, matrix = _random_design_matrix(3_000, 60, 0.003)
    first_labels = matrix[:, :60].any(axis=1)
    second_labels = first_labels & (np.arange(3_000) % 5 == 0)
    chain_weights = fit_chain(
        design,
        np.column_stack([first_labels, second_labels]),
        np.arange(3_000) % 4,
        TrainingConfig(),
    )
    assert (
        len(chain_weights[1]) == len(chain_weights[0]) + 1 and chain_weights[1][-1] > 2
    )


def test_detects_toxicity_and_categories_anywhere_in_held_out_docs(spark):
    rng = random.Random(1)

    def append_toxic_terms(text, category):
        terms = [
            ["idiot", "Moron!"],
            ["scum", "VILE"],
            ["zzyx" + generate_prose(rng, 1) for _ in range(2)],
        ][category]
        return f"{text} {terms[0]} {generate_prose(rng, 3)} {terms[1]}"

    texts = [generate_prose(rng, rng.randint(10, 150)) for _ in range(898)] + [
        generate_prose(rng, 30_000),
        generate_prose(rng, 30_000),
    ]
    texts[5::6] = [
        append_toxic_terms(text, i % 3) for i, text in enumerate(texts[5::6])
    ]
    duplicates = [(1_000 + i, texts[5]) for i in range(300)]
    non_toxic_prefix_row = (2_000, texts[5].partition(" idiot")[0])
    docs_df = documents(
        spark,
        [
            *enumerate([*texts, *EDGE_CASE_TEXTS]),
            *duplicates,
            non_toxic_prefix_row,
            (5, texts[5]),
            (None, ""),
        ],
    )
    labels = [(doc_id, int(doc_id % 6 == 5)) for doc_id in range(600)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    chain = train_toxicity_chain(
        docs_df,
        _make_labels_df(spark, "toxic", [*labels, (900, 0), (None, 1), (700, None)]),
    )

    scored = score_toxicity(docs_df, chain).collect()
    by_id = {row.doc_id: row for row in scored}
    assert [
        doc_id
        for doc_id in range(600, 900 + len(EDGE_CASE_TEXTS))
        if by_id[doc_id].toxic
    ] == list(range(605, 900, 6))
    assert not by_id[2_000].toxic and by_id[None].score == by_id[900].score
    assert by_id[617].insult_score > 0.5 > by_id[617].contempt_score
    assert by_id[605].contempt_score > 0.5 > by_id[605].insult_score
    filtered_df = drop_toxic(docs_df, chain)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        not row.toxic for row in scored
    )


def test_non_english_abuse_is_not_misclassified_as_threat(spark):
    rng = random.Random(3)
    texts = [
        f"die {generate_prose(rng, 20)} das" if doc_id % 2 else generate_prose(rng, 20)
        for doc_id in range(300)
    ]
    texts[::5] = [f"{text} idiot moron" for text in texts[::5]]
    labels_df = _make_labels_df(
        spark, "toxic", [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )
    chain = train_toxicity_chain(documents(spark, enumerate(texts)), labels_df)
    scores = dict(
        zip(
            chain.categories,
            predict_category_scores(pa.array(["die das idiot moron"]), chain)[0],
        )
    )
    assert scores["toxic"] > 0.9 and scores["threat"] < 0.05


def test_detects_toxic_passage_at_any_offset_in_long_text():
    # Together, the two words flag a text of typical length, but not one with thousands of words.
    term_hashes = np.sort(
        hash_strings(pa.array(["idiot", "moron"])).view(np.int64) & ~1
    )
    chain = ClassifierChain(
        ("toxic",), term_hashes, (np.array([4.0, 4.0, -1.5, -2.0]),), seeded=0
    )

    def make_text(first_pos, second_pos):
        words = ["calm"] * 3_000
        words[first_pos], words[second_pos] = "idiot", "moron"
        return " ".join(words)

    same_passage_texts = [make_text(pos, pos + 49) for pos in (*range(120), 2_950)]
    # The first two texts end with one term and the next starts with the other; passages must not span texts.
    separate_passage_texts = [
        make_text(0, -1),
        make_text(0, -1),
        make_text(0, 100),
        None,
        "",
    ]
    texts = pa.array([*separate_passage_texts, *same_passage_texts])
    assert not (predict_category_scores(texts, chain, passage_words=3_000) > 0.5).any()
    assert (predict_category_scores(texts, chain)[:, 0] > 0.5).tolist() == [
        False
    ] * len(separate_passage_texts) + [True] * len(same_passage_texts)


def test_models_trained_without_labels_drop_no_rows(spark):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    empty_df = documents(spark, [])
    model = train_quality_model(empty_df, _make_labels_df(spark, "quality", []))
    chain = train_toxicity_chain(empty_df, _make_labels_df(spark, "toxic", []))
    assert drop_toxic(drop_low_quality(docs_df, model), chain).count() == len(
        EDGE_CASE_TEXTS
    )
    assert (
        score_quality(empty_df, model).collect()
        == score_toxicity(empty_df, chain).collect()
        == []
    )
