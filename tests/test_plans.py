"""Tests for physical plan properties that determine how the queries scale."""

import re

import pytest

from markloom.registry import QUERIES
from tests.comparison import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def _count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("exam_scores", 0),
        ("homework_scores", 0),
        ("scores_long", 0),
        ("score_range_violations", 0),
        ("quiz_scores", 1),
        ("blank_score_sheet", 1),
        ("letter_grades", 6),
        ("student_performance_trends", 6),
        ("catalogue_category_scores", 6),
    ],
)
def test_queries_run_in_jvm_within_shuffle_limit(spark, sample_tables, name, shuffles):
    plan = get_physical_plan(QUERIES[name](spark, sample_tables))
    assert _count_shuffles(plan) <= shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_unused_columns_are_pruned(spark, sample_tables):
    plan = get_physical_plan(QUERIES["exam_scores"](spark, sample_tables), "formatted")
    assert "homework" not in plan and "submission" not in plan


def test_quiz_file_filter_is_pushed_down(spark, sample_tables):
    plan = get_physical_plan(QUERIES["quiz_scores"](spark, sample_tables), "formatted")
    assert re.search(r"PushedFilters: .*In\(file_name", plan)


def test_score_report_does_not_shuffle_raw_marks(spark, sample_tables):
    plan = get_physical_plan(
        QUERIES["grade_counts_by_section"](spark, sample_tables), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        "max_points" in columns for columns in shuffle_inputs
    )
    assert "SortAggregate" not in plan


def test_top_students_are_limited_before_the_shuffle(spark, sample_tables):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(QUERIES["section_top_students"](spark, sample_tables)),
    )


def test_result_sheet_avoids_sort_aggregate(spark, sample_tables):
    assert "SortAggregate" not in get_physical_plan(
        QUERIES["result_sheet"](spark, sample_tables)
    )


def test_stage_sizes_do_not_rescan_source_tables(spark, sample_tables):
    assert not any(
        sample_tables in file
        for file in QUERIES["grading_stage_trace"](spark, sample_tables).inputFiles()
    )
