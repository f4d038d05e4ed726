"""End-to-end CLI tests, from synthetic cohort generation to reporting."""

import json

import pytest

from markloom.cli import main
from markloom.plain_sql import load_statement
from markloom.registry import QUERIES
from tests.comparison import assert_matches_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_pipeline_runs_end_to_end_with_custom_course_config(spark, tmp_path, capsys):
    course_config = {
        "homework_maxima": [20, 30],
        "exam_maxima": [50],
        "quiz_maxima": [10, 10],
        "weights": {"homework": 0.5, "exam_1": 0.25, "quiz": 0.25},
        "bands": {"P": 50},
    }
    (tmp_path / "course.json").write_text(json.dumps(course_config))
    course_args = ["--course", f"{tmp_path}/course.json"]
    assert main(["synthesize", f"{tmp_path}/in", "--size", "150", *course_args]) == 0
    assert main(["grade", f"{tmp_path}/in", f"{tmp_path}/out", *course_args]) == 0
    assert (
        main(
            [
                "report",
                f"{tmp_path}/out/final_grades",
                f"{tmp_path}/reports",
                *course_args,
            ]
        )
        == 0
    )
    assert main(["trace", f"{tmp_path}/in", *course_args]) == 0

    counts_df = spark.read.parquet(f"{tmp_path}/reports/grade_counts_by_section")
    assert counts_df.groupBy("final_grade").sum("n_students").collect() == [("P", 150)]
    assert "graded|150|" in capsys.readouterr().out.replace(" ", "")


def test_query_writes_result_and_rejected_rows(spark, awkward_tables, tmp_path):
    name = "policy_grade_transitions"
    assert main(["query", name, awkward_tables, "--output", str(tmp_path)]) == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/{name}"), awkward_tables, load_statement(name)
    )
    invalid_policies = dict(
        spark.read.parquet(f"{tmp_path}/invalid_policies").collect()
    )
    assert invalid_policies == {
        "negative": "negative_weight",
        "overflowing": "weights_not_100",
    }


@pytest.mark.parametrize("command", ["grade", "report", "grade-courses"])
def test_missing_input_prints_single_line_error(tmp_path, capsys, command):
    assert main([command, f"{tmp_path}/nowhere", f"{tmp_path}/out"]) == 1
    (error_message,) = capsys.readouterr().err.splitlines()
    assert "nowhere" in error_message


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [words[0] for words in lines if len(words) > 4] == list(QUERIES)
