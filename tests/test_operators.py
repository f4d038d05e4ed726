"""Tests for the generic operators against plain Python references, covering both default and hot-key paths."""

import itertools
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count, isnotnull, lit, spark_partition_id

from markloom.operators import components, ranking, scenarios, typos
from markloom.operators.consensus import (
    deduplicate_by_consensus,
    count_variants,
    build_variant_column,
)
from markloom.operators.distributions import (
    histogram,
    kernel_densities,
    frequency_weighted_mean,
)
from markloom.operators.lines import confidence_band, fit_linear_regressions
from markloom.operators.quantiles import box_stats, count_frequencies
from markloom.operators.ranking import (
    RangePartitionedRows,
    max_of,
    running_totals,
    sum_of,
)
from markloom.operators.skew import crowded_keys, lookup_join, repeat_rows, salted_join
from markloom.workspace import literal_table, get_shared_folder
from tests.comparison import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(params=["whole", "sliced"])
def grouped_values(request, monkeypatch):
    """Return ``(label, position, value)`` rows with skewed group sizes, ties, outliers and nulls."""
    if request.param == "sliced":
        monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 10)
    rng = random.Random(1)
    labels = ["hot"] * 300 + [None] * 90 + ["few"] * 5 + ["one"]
    values = (
        rng.choice([None, 3.0, rng.gauss(3, 1), rng.gauss(3, 1), rng.gauss(0, 30)])
        for _ in labels[1:]
    )
    return list(zip(labels, rng.sample(range(1_000), len(labels)), [*values, 7.0]))


def test_running_totals(spark, grouped_values):
    df = literal_table(
        spark, grouped_values, "label string, position int, value double"
    )
    measures = {"n": sum_of(lit(1)), "best": max_of(col("value"))}
    expected = []
    for label, position, value in grouped_values:
        group = [row for row in grouped_values if row[0] == label]
        preceding = [row for row in group if row[1] < position]
        maxima = [
            max((row[2] for row in rows if row[2] is not None), default=None)
            for rows in (preceding, group)
        ]
        expected.append(
            (label, position, value, len(preceding) or None, len(group), *maxima)
        )
    assert_same_rows(
        running_totals(df, ["label"], ["position"], measures).collect(), expected
    )


def test_box_stats(spark, grouped_values):
    expected = []
    for label in ("hot", None, "few", "one"):
        values = np.array(
            [row[2] for row in grouped_values if row[0] == label and row[2] is not None]
        )
        p25, p50, p75 = np.percentile(values, [25, 50, 75]).tolist()
        inliers = values[
            (values >= p25 - 1.5 * (p75 - p25)) & (values <= p75 + 1.5 * (p75 - p25))
        ].tolist()
        expected.append(
            (
                label,
                len(values),
                p25,
                p50,
                p75,
                min(inliers),
                max(inliers),
                len(values) - len(inliers),
            )
        )
    df = literal_table(
        spark, grouped_values, "label string, position int, value double"
    )
    assert_same_rows(box_stats(df, ["label"], "value").collect(), expected)


def test_row_numbering_spreads_duplicates_across_partitions(spark):
    rows = RangePartitionedRows(
        spark.range(4_000, numPartitions=8).select(lit("same").alias("name")),
        [],
        ["name"],
    )
    assert sorted(row.number for row in rows.numbered("number").collect()) == list(
        range(1, 4_001)
    )
    assert (
        max(Counter(rows.in_order().select(spark_partition_id()).collect()).values())
        <= 1_500
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    df = literal_table(
        spark, [("once", 1), ("ten", 10), (None, 995)], "name string, n bigint"
    )
    copies = (
        repeat_rows(df, "n", copies_per_task=10)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = [
        (name, copy_no) for name, n in df.collect() for copy_no in range(1, n + 1)
    ]
    assert_same_rows([row[:2] for row in copies], expected)
    assert len({row.task for row in copies if row.name is None}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_lookup_join_with_aggregate_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, NULL) AS key", "hash(id) AS payload"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert Counter(row["count"] for row in joined_df.collect()) == {
        45_000: 45_000,
        1: 5_000,
    }
    assert "skew=true" in get_physical_plan(joined_df)


def test_salted_join_spreads_two_sided_skew_across_partitions(spark):
    left_df = spark.range(3_000).selectExpr(
        "if(id < 2000, -1, nullif(id, 2001)) AS key", "id AS left_id"
    )
    right_df = spark.range(1_980, 2_010).selectExpr(
        "if(id < 2000, -1, nullif(id, 2001)) AS key", "id AS right_id"
    )
    pairs = (
        salted_join(left_df, right_df, "key")
        .select("left_id", "right_id", spark_partition_id())
        .collect()
    )
    expected = [
        *itertools.product(range(2_000), range(1_980, 2_000)),
        *((n, n) for n in range(2_000, 2_010)),
    ]
    assert sorted(row[:2] for row in pairs) == [
        pair for pair in expected if pair != (2_001, 2_001)
    ]
    assert max(Counter(row[2] for row in pairs).values()) < len(pairs) / 2


def test_detects_hot_keys_without_full_count(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, NULL, id % 50) AS key")
    assert crowded_keys(df, ["key"], 20_000).collect() == [(None,)]
    assert crowded_keys(df, ["key"], 20_000, counted="key") is None


def test_variants_distinguish_null_positions(spark):
    rows = [
        ("differ", None, 5.0),
        ("differ", 5.0, None),
        ("agree", None, 0.0),
        ("agree", None, -0.0),
    ]
    df = literal_table(spark, rows, "key string, a double, b double")
    df = df.withColumn("variant", build_variant_column(df, ["a", "b"]))
    deduplicated_df = deduplicate_by_consensus(df, ["key"], "variant").select(
        "key", isnotnull("variant")
    )
    assert dict(deduplicated_df.collect()) == {"differ": False, "agree": True}
    assert_same_rows(
        count_variants(df, ["key"]).collect(), [("differ", 2, 2), ("agree", 2, 1)]
    )


@pytest.mark.parametrize("nodes_per_merge", [2, 1_000])
def test_connected_components_converges_on_long_chain(
    spark, monkeypatch, nodes_per_merge
):
    monkeypatch.setattr(components, "NODES_PER_MERGE", nodes_per_merge)
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    star = range(300, 340)
    edges = [
        *itertools.pairwise(chain),
        *((star[-1], node) for node in star),
        (500, 500),
        (501, None),
        (0, 199),
    ]
    result_df = components.connected_components(
        literal_table(spark, rng.sample(edges, len(edges)), "a int, b int")
    )
    assert_same_rows(
        result_df.collect(),
        [*((node, 0) for node in chain), *((node, 300) for node in star)],
    )


@pytest.mark.parametrize("stretch", [1, 2, 8])
def test_one_edit_pairs_are_complete(spark, monkeypatch, stretch):
    monkeypatch.setattr(typos, "STRETCH", stretch)
    alphabet = "ab\N{GRINNING FACE}"
    texts = [
        "".join(letters)
        for size in range(1, 8)
        for letters in itertools.product(alphabet, repeat=size)
    ]

    def get_edits(text):
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        edited = {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ["", *alphabet]
            for skip in (0, 1)
        }
        return (edited | {head + tail[1::-1] + tail[2:] for head, tail in splits}) - {
            text
        }

    queries = ["a", *random.Random(4).sample(texts, 25)]
    pairs_df = typos.one_edit_pairs(
        *(literal_table(spark, zip(side), "text string") for side in (queries, texts))
    )
    assert_same_rows(
        pairs_df.collect(),
        [(text, other) for text in queries for other in get_edits(text) & set(texts)],
    )


@pytest.mark.parametrize("most_inline", [1, 1_000])
def test_cross_join_settings_returns_cartesian_product(spark, monkeypatch, most_inline):
    monkeypatch.setattr(scenarios, "MAX_INLINE_SETTINGS", most_inline)
    configs = [('a "b"', 1), ("c", None), ("d", 3)]
    joined_df = scenarios.cross_join_settings(
        spark.range(50), literal_table(spark, configs, "name string, n int"), "id"
    )
    assert_same_rows(
        joined_df.collect(),
        [(row_id, *config) for row_id in range(50) for config in configs],
    )


def test_constant_values_widen_histogram_range_and_yield_empty_kde(spark):
    df = literal_table(spark, [(2.0,), (2.0,), (None,)], "x double")
    assert sorted(histogram(df, "x", 2).collect()) == [
        (1, 1.5, 2.0, 0),
        (2, 2.0, 2.5, 2),
    ]
    assert kernel_densities(df, ["x"]).isEmpty()


@pytest.mark.parametrize(
    "values",
    [
        [1e4, 1e4, 1e4 + 0.5, 1e4 + 3, None, None, float("nan")],
        [2.0, 2.0, None],
        [0.0],
        [None],
        [],
    ],
)
def test_frequency_table_statistics_match_raw_rows(spark, values):
    df = literal_table(spark, zip(values), "x double")
    counts_df = count_frequencies(
        df.unpivot([], "x", "series", "value"), ["series"], "value"
    )
    assert_same_rows(
        histogram(counts_df, "value", 4, tallied=True).collect(),
        histogram(df, "x", 4).collect(),
    )
    density_df = kernel_densities(counts_df, ["x"], tallied=True)
    assert_same_rows(density_df.collect(), kernel_densities(df, ["x"]).collect())
    mean_df = counts_df.filter("NOT isnan(value)").agg(frequency_weighted_mean("value"))
    assert_same_rows(
        mean_df.collect(), df.filter("NOT isnan(x)").agg(avg("x")).collect()
    )


def test_regression_requires_two_distinct_x_and_confidence_band_requires_three_points(
    spark,
):
    points = {
        "same x": [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (0.3, None)],
        "same y": [(0.0, 0.5), (1.0, 0.5), (2.0, 0.5)],
        "two": [(0.0, 1.0), (2.0, 5.0)],
    }
    rows = [(name, *point) for name, group in points.items() for point in group]
    fits_df = fit_linear_regressions(
        literal_table(spark, rows, "name string, x double, y double"),
        ["name"],
        "x",
        "y",
    )
    assert_same_rows(
        fits_df.select(
            "name", "n_pairs", "slope", "intercept", "correlation"
        ).collect(),
        [
            ("same x", 3, None, None, None),
            ("same y", 3, 0.0, 0.5, None),
            ("two", 2, 2.0, 1.0, 1.0),
        ],
    )
    bands_df = (
        confidence_band(fits_df, points=5)
        .groupBy("name")
        .agg(count("fitted"), count("band_low"))
    )
    assert_same_rows(bands_df.collect(), [("same y", 5, 5), ("two", 5, 0)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
