"""Tests for nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from markloom.llm import neighbours
from markloom.llm.dimension_scan import InvertedListScanner, ScanPlan, l2_normalise
from markloom.llm.neighbours import (
    NEIGHBOURS_SCHEMA,
    IndexConfig,
    nearest_neighbours,
    recall,
)
from markloom.workspace import literal_table
from tests.comparison import assert_same_rows
from tests.llm.made_up_corpus import with_conflicting_columns


def _make_embeddings_df(spark, rows, element_type="float"):
    return with_conflicting_columns(
        literal_table(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def _cosine_similarities(vectors, query_id):
    return (
        (vectors * vectors[query_id]).sum(axis=1)
        / np.linalg.norm(vectors, axis=1)
        / np.linalg.norm(vectors[query_id])
    )


def _brute_force(vectors, query_ids, k):
    for query_id in query_ids:
        scores = _cosine_similarities(vectors, query_id)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def _vectors(count, dimensions):
    return (
        np.random.default_rng(1)
        .normal(size=(count, dimensions))
        .astype(np.float32)
        .astype(float)
    )


def test_recall_is_high_and_scores_are_exact_on_unclustered_data(spark):
    vectors = _vectors(3_000, 64)
    embeddings_df = _make_embeddings_df(spark, enumerate(vectors.tolist()))
    neighbour_rows = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 5
    ).collect()
    exact_df = literal_table(
        spark, _brute_force(vectors, range(0, 3_000, 20), 5), NEIGHBOURS_SCHEMA
    )
    assert (
        len(neighbour_rows) == 750
        and recall(literal_table(spark, neighbour_rows, NEIGHBOURS_SCHEMA), exact_df)
        >= 0.95
    )
    for query_id, _, neighbour_id, score in neighbour_rows:
        assert score == pytest.approx(
            _cosine_similarities(vectors[[query_id, neighbour_id]], 0)[1], abs=1e-14
        )


def test_exhaustive_probing_is_exact_with_duplicate_vectors(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 40 * 20)
    vectors = _vectors(600, 20)
    vectors[::3] = vectors[0]
    embeddings_df = _make_embeddings_df(spark, enumerate(vectors.tolist()))
    exhaustive_config = IndexConfig(
        max_sample=200,
        target_recall=1,
        first_candidates=1,
        block_width=6,
        significance=0,
    )
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), 5, exhaustive_config
    )
    assert_same_rows(
        neighbours_df.collect(), _brute_force(vectors, range(0, 600, 10), 5)
    )


def test_hypothesis_tests_prune_distant_candidates_early_and_keep_near_ones():
    plan = ScanPlan.draw(64, 16, 0.002, seed=0)
    vectors = _vectors(2_000, 64)
    queries = vectors[:300] + 0.4 * vectors[-300:]
    squared_radii = ((l2_normalise(queries) - l2_normalise(vectors[:300])) ** 2).sum(
        axis=1
    )
    distances = InvertedListScanner(
        plan, np.arange(2_000), vectors
    ).surviving_distances(queries, squared_radii)
    assert np.isfinite(distances.diagonal()).mean() > 0.98

    first_test_plan = plan._replace(plausible_shares=plan.plausible_shares[:1])
    partial_distances = InvertedListScanner(
        first_test_plan, np.arange(2_000), vectors
    ).surviving_distances(queries, squared_radii)
    assert np.isfinite(partial_distances).mean() < 0.01


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (10, [1e300, 0.0]),
        (11, [0.0, 1e-300]),
        (11, [0.0, 1e-300]),
        (12, [-3.0, 4.0]),
        (12, [-9.0, 0.0]),
    ]
    embeddings_df = _make_embeddings_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])], "double"
    )
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id <> 12"), 5
    )
    assert_same_rows(
        neighbours_df.collect(),
        [(10, 1, 11, 0.0), (10, 2, 12, -0.6), (11, 1, 12, 0.8), (11, 2, 10, 0.0)],
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert (
        nearest_neighbours(
            _make_embeddings_df(spark, rows), _make_embeddings_df(spark, rows), 5
        ).collect()
        == []
    )
