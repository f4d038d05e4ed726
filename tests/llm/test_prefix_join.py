"""Tests for the grouped prefix join against a brute-force pairwise comparison. All texts are synthetic."""

import random
from itertools import combinations

import pytest

from markloom.llm import corpus, prefix_join
from markloom.llm.prefix_join import drop_near_duplicates, jaccard_classes
from tests.comparison import assert_same_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    words_of,
)


def _brute_force(texts, shingle_size, threshold_percent):
    shingle_sets = [
        {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    roots, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            degrees[i] += 1
            degrees[j] += 1
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return list(zip(range(len(shingle_sets)), map(len, shingle_sets), roots, degrees))


def _generate_near_duplicates(rng):
    """Generate near-threshold edits, a transitive chain, shared boilerplate, and a large cluster of each duplicate type."""
    texts = []
    for _ in range(25):
        base_words = generate_prose(rng, rng.choice([3, 6, 12, 40, 90, 200])).split()
        for _ in range(rng.randint(1, 6)):
            words = base_words[
                : len(base_words) - rng.choice([0, 0, 1, len(base_words) // 5])
            ]
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["edit", f"own{rng.random()}"]
                )
            texts.append(" ".join(words))
    chain_words = generate_prose(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    boilerplate = generate_prose(rng, 84)
    texts += [
        f"{boilerplate} {generate_prose(rng, suffix_length)}"
        for suffix_length in (9, 9, 10, 10, 11, 11, 15, 15, 20, 20, 21, 200)
    ]
    below_threshold_prefix = generate_prose(rng, 84)
    texts += [
        f"{below_threshold_prefix} {' '.join(f'own{variant}x{pos}' for pos in range(15))}"
        for variant in (0, 1, 2, 2)
    ]
    template_words = generate_prose(rng, 60).split()
    texts += [" ".join([*template_words, f"serial{i}"]) for i in range(60)]
    texts += [
        " ".join([*template_words[:pos], "blank", *template_words[pos + 1 :]])
        for pos in range(60)
    ]
    texts += [generate_prose(rng, 30)] * 60 + EDGE_CASE_TEXTS * 2
    return rng.sample(texts, len(texts))


def test_clusters_and_degrees_match_brute_force(spark):
    texts = _generate_near_duplicates(random.Random(1))
    assert_same_rows(
        jaccard_classes(documents(spark, enumerate(texts))).collect(),
        _brute_force(texts, 5, 80),
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 50)])
def test_finds_all_pairs_when_clusters_span_multiple_blocks(
    spark, as_on_a_cluster, monkeypatch, width, percent
):
    monkeypatch.setattr(prefix_join, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(2)
    texts = _generate_near_duplicates(rng) + [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(9))) for _ in range(80)
    ]
    clusters_df = jaccard_classes(documents(spark, enumerate(texts)), width, percent)
    assert_same_rows(clusters_df.collect(), _brute_force(texts, width, percent))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(3)
    text = generate_prose(rng, 100)
    other_text = generate_prose(rng, 100)
    long_text = generate_prose(rng, 60_000)
    expected_rows = [
        (1, text),
        (3, other_text),
        (5, None),
        (6, None),
        (7, long_text),
        (None, text),
    ]
    duplicate_rows = [
        (2, text.upper()),
        (4, text + " more"),
        (3, other_text),
        (8, long_text[500:]),
        (2, "short"),
    ]
    docs_df = documents(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(
        docs_df.selectExpr("* EXCEPT (doc_id)", "doc_id")
    )
    assert deduplicated_df.columns == [*docs_df.columns[1:], "doc_id"]
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected_rows)


def test_empty_corpus_returns_no_clusters(spark):
    assert jaccard_classes(documents(spark, [])).collect() == []
