"""Tests for curriculum targets, usage and ordering against reference calculations. All documents are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from markloom.llm.curriculum import Curriculum, build_round_robin_schedule
from markloom.llm.queries import FADING_CURVES
from markloom.workspace import literal_table
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, with_conflicting_columns, words_of

SCHEDULE_SCHEMA = "source string, progress double, weight double"


def _make_documents_df(spark, rows):
    return with_conflicting_columns(
        literal_table(spark, rows, "doc_id bigint, source string, text string")
    )


def _redistribute_targets(sizes, weights):
    """Allocate all words by weight, cap each source at three epochs, and redistribute the excess until none exceeds its cap."""
    capped = set()
    while True:
        remaining_words = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_words / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: 3 * sizes[source] if source in capped else scale * weights[source]
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_sources_meet_capped_targets_regardless_of_partitioning(spark, settings):
    rng = random.Random(1)
    sources = [
        "",
        "B",
        "a",
        "b",
        "empty",
        "hot",
        "é",
        "\N{FULLWIDTH TILDE}",
        "\N{GRINNING FACE}",
        None,
    ]
    sampled_sources = rng.choices(sources, [1, 9, 3, 6, 0, 40, 2, 9, 9, 4], k=500)
    rows = [
        (doc_id, source, "word " * rng.randrange(60))
        for doc_id, source in enumerate(sampled_sources)
    ]
    rows += [
        (600, "empty", None),
        (None, "a", "no id"),
        *((700 + i, "hot", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(words_of(text))
    targets = _redistribute_targets(sizes, dict(zip(sources, [5, 2, 1] * 4)))

    docs_df = _make_documents_df(spark, rows + rows[:20])
    schedule_df = build_round_robin_schedule(docs_df, FADING_CURVES)
    usage_df = Curriculum(docs_df, schedule_df).usage()
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(usage_df))
    usage_rows = usage_df.collect()
    expected = [
        (doc_id, len(words_of(text)), sizes[source], float(targets[source]))
        for doc_id, source, text in rows
    ]
    assert_same_rows([row[:4] for row in usage_rows], expected)
    for source, target in targets.items():
        source_rows = [row for row in usage_rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)
        assert all(row.taken <= 3 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1

    settings(
        {
            "spark.sql.shuffle.partitions": "11",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(
        Curriculum(docs_df.repartition(2), schedule_df).usage().collect(), usage_rows
    )


def test_training_stream_follows_weight_schedule(spark):
    curves = {
        "fading": [(0.0, 4.0), (1.0, 0.0)],
        "late": [(0.5, 0.0), (0.75, 4.0)],
        "level": [(0.3, 1.0)],
    }
    points = [(source, *point) for source, curve in curves.items() for point in curve]
    ignored_points = [
        ("level", *point)
        for point in [(None, 9.0), (0.9, None), (2.0, 9.0), (0.8, -1.0), (0.3, 0.5)]
    ]
    rows = [
        (doc_id, [*curves, "unscheduled"][doc_id % 4], "word " * 10)
        for doc_id in range(1_200)
    ]
    docs_df = _make_documents_df(spark, rows + rows[:9])
    stream = (
        Curriculum(
            docs_df, literal_table(spark, points + ignored_points, SCHEDULE_SCHEMA)
        )
        .training_stream()
        .collect()
    )

    assert [row.step for row in stream] == list(range(1, len(stream) + 1))
    assert all(
        row.text == "word " * 10 and row["a.b"] == "clash" and row.size == 10
        for row in stream
    )
    assert {row.source for row in stream} == set(curves)
    grid = np.linspace(0, 1, 10_001)
    cumulative_weights = {
        source: np.interp(grid, *zip(*curve)).cumsum()
        for source, curve in curves.items()
    }
    scale = 12_000 / sum(cumulative_weights.values())[-1]
    emitted_words = Counter()
    for row in stream:
        emitted_words[row.source] += row.taken
        for source in curves:
            assert emitted_words[source] == pytest.approx(
                scale * np.interp(row.progress, grid, cumulative_weights[source]), abs=7
            )


def test_empty_corpus_returns_empty_usage_and_stream(spark):
    docs_df = _make_documents_df(spark, [])
    curriculum = Curriculum(docs_df, build_round_robin_schedule(docs_df, FADING_CURVES))
    assert curriculum.usage().collect() == curriculum.training_stream().collect() == []
