"""End-to-end tests for the pipeline and classifiers on the sample corpus."""

from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from markloom.llm import queries
from markloom.llm.corpus import SCHEMAS
from markloom.workspace import literal_table, run_concurrently
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, with_conflicting_columns, words_of


def _rows(path, key_col="doc_id"):
    return {row[key_col]: row for row in pq.read_table(path).to_pylist()}


def test_each_stage_filters_expected_rows(spark, sample_tables, tmp_path):
    stream = corpus_pipeline.run(spark, sample_tables, str(tmp_path)).collect()
    docs = _rows(f"{sample_tables}/documents.parquet")
    labels = _rows(f"{sample_tables}/labels.parquet")
    high_quality, non_toxic, deduplicated, decontaminated = (
        _rows(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        docs.keys()
        > high_quality.keys()
        > non_toxic.keys()
        > deduplicated.keys()
        > decontaminated.keys()
    )
    assert all(docs[doc_id] == row for doc_id, row in decontaminated.items())

    def get_retention_rate(before, after, **label_filter):
        matching_ids = [
            doc_id
            for doc_id in before.keys() & labels.keys()
            if label_filter.items() <= labels[doc_id].items()
        ]
        return sum(doc_id in after for doc_id in matching_ids) / len(matching_ids)

    assert (
        get_retention_rate(docs, high_quality, quality=1) > 0.98
        and get_retention_rate(docs, high_quality, quality=0) < 0.05
    )
    assert (
        get_retention_rate(high_quality, non_toxic, toxic=0) > 0.98
        and get_retention_rate(high_quality, non_toxic, toxic=1) < 0.15
    )
    assert (
        len({row["text"] for row in deduplicated.values()})
        == len(deduplicated)
        > 0.75 * len(non_toxic)
    )
    benchmark_items = [
        row["text"]
        for row in _rows(f"{sample_tables}/benchmark.parquet", "item_id").values()
    ]
    assert not any(
        item in row["text"]
        for row in decontaminated.values()
        for item in benchmark_items
    )
    assert len(decontaminated) > 0.9 * len(deduplicated)

    assert sorted(row.step for row in stream) == list(range(1, len(stream) + 1))
    emitted_words = Counter()
    for row in stream:
        assert row.text == decontaminated[row.doc_id]["text"]
        emitted_words[row.source] += row.taken
    assert emitted_words == pytest.approx(
        {row.source: row.target for row in stream}, abs=0.5
    )


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, sample_tables):
    rows = [
        (doc_id, text, None, "web" if doc_id % 2 else None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[-1], (None, "no id", None, "web", None)]
    docs_df = with_conflicting_columns(
        literal_table(spark, rows, SCHEMAS["documents"]).coalesce(2)
    )

    def run_stage(stage, df):
        return stage(spark, df, sample_tables).collect()

    actions = [
        partial(run_stage, stage, df)
        for df in (docs_df, docs_df.limit(0))
        for _, stage in corpus_pipeline.STAGES
    ]
    (
        high_quality,
        non_toxic,
        deduplicated,
        decontaminated,
        stream,
        *empty_input_results,
    ) = run_concurrently(spark, actions)
    input_counts = Counter(docs_df.collect())
    assert empty_input_results == [[]] * 5
    assert all(
        input_counts[row] == count for row, count in Counter(high_quality).items()
    )
    assert Counter(non_toxic) == Counter(decontaminated) == input_counts
    assert Counter(deduplicated) == Counter(
        row for row in input_counts if row.text != "ONE"
    )
    assert [row.step for row in stream] == list(range(1, len(stream) + 1))
    assert all(
        row.size == len(words_of(row.text)) > 0 and row["a.b"] == "clash"
        for row in stream
    )
    assert sum(row.taken for row in stream) == sum(
        len(words_of(row.text)) for row in input_counts
    )


def test_resumes_interrupted_run_without_overwriting_outputs(
    spark, sample_tables, tmp_path, monkeypatch
):
    def run_pipeline(first_predicate, second_predicate, **options):
        stages = [
            ("first", lambda _, df, __: df.filter(first_predicate)),
            ("second", lambda _, df, __: df.filter(second_predicate)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return {
            row.doc_id
            for row in corpus_pipeline.run(
                spark, sample_tables, str(tmp_path), **options
            ).collect()
        }

    failing_predicate = "assert_true(doc_id < 0, 'made-up failure') IS NULL"
    with pytest.raises(Exception, match="made-up failure"):
        run_pipeline("doc_id BETWEEN 1 AND 6", failing_predicate)
    assert [path.name for path in tmp_path.iterdir()] == ["first"]
    with pytest.raises(FileExistsError, match="first"):
        run_pipeline("true", "true")
    assert (
        run_pipeline(failing_predicate, "doc_id % 2 = 0", resume=True)
        == run_pipeline(failing_predicate, failing_predicate, resume=True)
        == {2, 4, 6}
    )


def test_resume_fails_when_upstream_output_is_missing(spark, sample_tables, tmp_path):
    (tmp_path / "toxicity").mkdir()
    with pytest.raises(FileExistsError, match="toxicity"):
        corpus_pipeline.run(spark, sample_tables, str(tmp_path), resume=True)


def test_quality_model_is_accurate_on_held_out_sample_docs(spark, sample_tables):
    labels = _rows(f"{sample_tables}/labels.parquet")
    scored = queries.quality_scores(spark, sample_tables).collect()
    is_correct = [
        row.predicted == labels[row.doc_id]["quality"]
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert len(is_correct) > 100 and sum(is_correct) / len(is_correct) > 0.95
