"""Test tracing of the intermediate DataFrames from loader and scoring steps. All student data is synthetic."""

import pytest
from pyspark.sql.functions import col, upper

from markloom.plans.matching import build_combined_sheet
from markloom.plans.quizzes import load_quiz_sheet, build_quiz_sheet
from markloom.plans.scoring import score_students
from markloom.plans.step_traces import trace_loader_steps
from markloom.sources.cohort import load_roster, load_score_sheet
from markloom.sources.csv_files import load_csv
from markloom.sources.tables import SCHEMAS
from markloom.trace import NO_TRACE, NO_OP_CALL, Trace
from tests.comparison import assert_same_rows, get_physical_plan
from tests.made_up import make_valid_students


def test_trace_records_parameters_and_output_of_each_column_rule(spark, tmp_path):
    (tmp_path / "people.csv").write_text("Name,Age\nAnn,25\n")
    path = str(tmp_path / "people.csv")
    trace = Trace()
    rules = [("age", col("age") + 5), ("name", upper("name")), ("age", col("age") * 2)]
    assert (
        load_csv(spark, path, rules, trace=trace).collect()
        == load_csv(spark, path, rules).collect()
    )
    assert trace.calls[path].parameters["rules"] is rules
    assert {name: df.first() for name, df in trace.calls[path].steps.items()} == {
        "read": ("Ann", 25),
        "age": ("Ann", 30),
        "name": ("ANN", 30),
        "age_2": ("ANN", 60),
    }
    assert NO_TRACE.calls == NO_OP_CALL.steps == {}


def test_each_scoring_step_adds_its_column_and_tracing_preserves_scores(cohort_of):
    combined_df = build_combined_sheet(cohort_of(**make_valid_students([(0.5, 1)])))
    trace = Trace()
    assert (
        score_students(combined_df, trace=trace).collect()
        == score_students(combined_df).collect()
    )
    assert list(trace.calls) == ["exams", "homework", "quizzes", "final_grade"]
    assert trace.calls["exams"].parameters["rows"] is combined_df
    steps = {
        name: df for call in trace.calls.values() for name, df in call.steps.items()
    }
    assert len(steps) == 15 and all(
        df.columns[-1] == name for name, df in steps.items()
    )
    assert steps["total_homework"].first()[-3:] == (370, 740, 0.5)


def test_loader_steps_count_rows_columns_nulls_and_keys(spark, tmp_path):
    files = {
        "roster.csv": "ID,Name,NetID,Email Address,Section\n1,Doe,a,a@x,1\n2,Doe,A,,1\n3,Roe, ,b@x,\n",
        "hw_exam_grades.csv": "First Name,Last Name,SID,Exam 1,Exam 1 - Submission Time\nAnn,,a,1,\n",
        "quiz_1_grades.csv": "Last Name,First Name,Email,Grade\nDoe,Ann,a@x,1\nDoe,Ann,A@x,\nDoe,,a@x,2\n",
        "quiz_2_grades.csv": "Last Name,First Name,Email,Grade\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert_same_rows(
        trace_loader_steps(spark, str(tmp_path)).collect(),
        [
            ("roster", 1, "read", 3, 5, 2, 3),
            ("roster", 2, "netid_cleaned", 3, 5, 3, 1),
            ("roster", 3, "email_added", 3, 6, 4, 1),
            ("sheet", 1, "read", 1, 5, 2, 1),
            ("sheet", 2, "headers_normalised", 1, 5, 2, 1),
            ("sheet", 3, "submissions_dropped", 1, 4, 1, 1),
            ("quiz_1", 1, "read", 3, 4, 2, 2),
            ("quiz_1", 2, "email_lowered", 3, 4, 2, 1),
            ("quiz_1", 3, "grade_renamed", 3, 4, 2, 1),
            ("quiz_1", 4, "merged", 2, 4, 1, 1),
            ("quiz_2", 1, "read", 0, 4, 0, 0),
            ("quiz_2", 2, "email_lowered", 0, 4, 0, 0),
            ("quiz_2", 3, "grade_renamed", 0, 4, 0, 0),
            ("quiz_2", 4, "merged", 2, 5, 3, 1),
        ],
    )


@pytest.fixture
def untidy_folder(tmp_path):
    """Synthetic CSV files with missing keys and names, duplicate rows, irregular headers and an empty quiz."""
    quiz_header = "Last Name,First Name,Email,Grade\n"
    files = {
        "roster.csv": "ID,Name,NetID,Email Address,Section\n1,Doe,a,a@x,1\n1,Doe,a,a@x,1\n2,, A, ,\n,,,,\n",
        "hw_exam_grades.csv": "First Name,Last Name,SID,Exam 1,No. `2`,,Submission\nAnn,,a,1,,x,\n,,a,,,,\n,,,,,,\n",
        "quiz_1_grades.csv": quiz_header,
        "quiz_2_grades.csv": quiz_header
        + "Doe,Ann,a@x,\nDoe,Ann,A@x,\nDoe,,a@x,\nDoe,,a@x,\n,,,3\n",
        "quiz_3_grades.csv": quiz_header
        + "Doe,Ann,a@x,4\nDoe,Anne,a@x,5\nDoe,,a@x,\nRoe,Bo,b@x,\n,,,3\n",
        "quiz_10_grades.csv": quiz_header
        + "Roe,Bo,B@x,1\nRoe,Bo,b@x,2\nPoe,Cy,c@x,\n,,,\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    return str(tmp_path)


def test_loader_steps_share_file_scans(spark, untidy_folder):
    metrics_df = trace_loader_steps(spark, untidy_folder)
    metrics_df.collect()
    plan = get_physical_plan(metrics_df).partition("== Initial Plan ==")[0].splitlines()
    # The roster and sheet total five distinct steps. Each quiz is scanned once for its steps and once for the merge.
    assert sum("FileScan csv" in line for line in plan) <= 5 + 4 * 2
    # Only aggregations by email compute counts for multiple steps: the three non-empty quizzes and the four-quiz merge.
    counts_per_key = [
        line.count("partial_")
        for line in plan
        if "keys=[key" in line and "partial_" in line
    ]
    assert sorted(counts_per_key) == [4, 4, 4, 8]


def test_each_merged_step_matches_cumulative_quiz_sheet(spark, untidy_folder):
    trace, quiz_dfs = Trace(), []
    traced_df = load_quiz_sheet(spark, untidy_folder, trace=trace)
    untraced_df = load_quiz_sheet(spark, untidy_folder)
    assert traced_df.dtypes == untraced_df.dtypes
    assert_same_rows(traced_df.collect(), untraced_df.collect())
    for call in trace.calls.values():
        quiz_dfs.append(call.steps["grade_renamed"])
        assert call.steps["merged"].dtypes == build_quiz_sheet(quiz_dfs).dtypes
        assert_same_rows(
            call.steps["merged"].collect(), build_quiz_sheet(quiz_dfs).collect()
        )


def test_loader_step_metrics_match_traced_dataframes(spark, untidy_folder):
    trace, expected = Trace(), []
    load_roster(spark, f"{untidy_folder}/roster.csv", SCHEMAS["roster"], trace=trace)
    load_score_sheet(spark, f"{untidy_folder}/hw_exam_grades.csv", trace=trace)
    load_quiz_sheet(spark, untidy_folder, trace=trace)
    for source, call in trace.calls.items():
        key_column = {"roster": "netid", "sheet": "sid"}.get(source, "email")
        for step_no, (step, df) in enumerate(call.steps.items(), 1):
            rows, columns = df.collect(), [name.lower() for name in df.columns]
            distinct_keys = {row[columns.index(key_column)] for row in rows} - {None}
            n_nulls = sum(value is None for row in rows for value in row)
            expected.append(
                (
                    source,
                    step_no,
                    step,
                    len(rows),
                    len(columns),
                    n_nulls,
                    len(distinct_keys),
                )
            )
    assert_same_rows(trace_loader_steps(spark, untidy_folder).collect(), expected)
