"""Check every query that can be expressed in SQL against its DuckDB reference statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from markloom.plain_sql import load_statement
from markloom.registry import QUERIES
from tests.comparison import assert_matches_sql

# SQL statements are named after their output, so job and streaming query names need an explicit mapping.
STATEMENT_NAMES = {
    "course_folders_grading_job": "course_grades",
    "course_roster_ingest": "course_rosters",
    "course_sheet_ingest": "course_sheets",
    "course_quiz_ingest": "course_quizzes",
    "score_sheet_export_job": "sorted_sheet_rows",
    "regrade_upsert_job": "regraded_students",
    "grade_history_job": "grade_history",
    "report_cards_job": "report_card_items",
    "stream_final_grades": "current_final_grades",
    "stream_section_quiz_means": "section_quiz_means",
    "stream_latest_corrections": "latest_corrections",
    "stream_daily_correction_counts": "daily_correction_counts",
    "stream_course_folder_readiness": "folder_readiness",
    "stream_course_grades": "current_course_grades",
}
# Queries with random, approximate or fitted results. Other test modules check these by brute force.
QUERIES_WITHOUT_SQL = {
    "approx_component_densities",
    "approx_distinct_quiz_takers",
    "approx_section_quartiles",
    "assessment_difficulty_fit",
    "bootstrap_regression_band",
    "early_final_score_forecast",
    "failing_risk_model",
    "quiz_files_export_job",
    "robust_final_on_quiz_regression",
    "roster_export_job",
    "scatter_sample",
    "student_profile_clusters",
    "synthetic_cohort_job",
}
CASES = [
    (name, tables)
    for tables in ("sample_tables", "awkward_tables", "empty_tables")
    for name in QUERIES
    if name not in QUERIES_WITHOUT_SQL or tables == "empty_tables"
]


def _assert_query_result(spark, name, tables):
    result_df = QUERIES[name](spark, tables)
    if name in QUERIES_WITHOUT_SQL:
        assert result_df.collect() in ([], [(0, None, None, None)])
    else:
        assert_matches_sql(
            result_df, tables, load_statement(STATEMENT_NAMES.get(name, name))
        )


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since small Spark jobs are dominated by single-threaded planning."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(
            _assert_query_result, spark, case[0], request.getfixturevalue(case[1])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_returns_expected_rows(checks, case):
    checks[case].result()
