"""Tests for score and letter grade calculations against hand-computed values."""

import pytest
from pyspark.sql.functions import col, lit

from markloom import STANDARD_COURSE, Course, HomeworkAverage
from markloom.functions.scoring import letter_grade
from markloom.plans import scoring
from markloom.workspace import literal_table
from tests.made_up import INT_MAX

HOMEWORK_SCHEMA = ", ".join(
    f"homework_{n}{suffix} int" for suffix in ("", "_max_points") for n in (1, 2, 3)
)
QUIZ_SCHEMA = ", ".join(f"quiz_{n}_grades int" for n in range(1, 6))
COMPONENT_SCHEMA = "exam_1_score double, exam_2_score double, exam_3_score double, quiz_score double, homework_score double"


def _collect_added_columns(transform, df, *args):
    """Apply a scoring transform and collect only the columns it adds."""
    return transform(df, *args).drop(*df.columns).collect()


@pytest.mark.parametrize(
    ("marks", "total", "score"),
    [
        pytest.param(
            (80, 90, 70, 10, 10, 10), 8.0, 8.0, id="extra credit is not clipped"
        ),
        pytest.param(
            (80, None, 70, 100, 100, None), 0.75, 0.75, id="missing values count 0"
        ),
        pytest.param((5, 5, 5, 0, None, 0), 0.0, 0.0, id="nothing attainable"),
        pytest.param((-9, 0, 0, 1, 1, 1), -3.0, -1.0, id="the average wins below 0"),
        pytest.param((INT_MAX,) * 6, 1.0, 1.0, id="sums do not overflow"),
    ],
)
def test_homework_score_is_max_of_total_and_total_over_count(
    spark, marks, total, score
):
    df = literal_table(spark, [marks], HOMEWORK_SCHEMA)
    assert _collect_added_columns(scoring.with_homework_scores, df) == [
        (total, total / 3, score)
    ]


def test_homework_average_supports_mean_of_ratios(spark):
    df = literal_table(spark, [(10, 10, 20, 10, 10, 80)], HOMEWORK_SCHEMA)
    course = Course(homework_average=HomeworkAverage.MEAN_OF_RATIOS)
    assert _collect_added_columns(scoring.with_homework_scores, df, course) == [
        (0.4, 0.75, 0.75)
    ]


def test_homework_score_is_zero_without_homework_columns(spark):
    assert _collect_added_columns(
        scoring.with_homework_scores, literal_table(spark, [("a",)], "sid string")
    ) == [(0.0, 0.0, 0.0)]


def test_quiz_score_is_max_of_total_and_mean_of_ratios(spark):
    df = literal_table(spark, [(4, 10, 11, 7, 10), (8, 10, 10, 13, 6)], QUIZ_SCHEMA)
    assert _collect_added_columns(scoring.with_quiz_scores, df) == [
        (0.6086956521739131, 0.6086956521739131, 0.6021390374331551),
        (0.682149223325694, 0.6811594202898551, 0.682149223325694),
    ]


def test_quiz_columns_must_match_course_config(spark):
    df = literal_table(spark, [], QUIZ_SCHEMA)
    for invalid_df in (
        df.drop("quiz_5_grades"),
        df.withColumn("quiz_6_grades", lit(1)),
    ):
        with pytest.raises(ValueError, match="has maxima for"):
            scoring.with_quiz_scores(invalid_df)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_exam_score_is_null_when_max_points_is_zero_or_null(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    df = literal_table(
        spark,
        [(45, 50), (None, 50), (45, 0), (45, None)],
        "exam_1 int, exam_1_max_points int",
    )
    assert _collect_added_columns(scoring.with_exam_scores, df) == [
        (0.9,),
        (0.0,),
        (None,),
        (None,),
    ]


def test_final_score_is_rounded_up_without_float_tolerance(spark):
    scores = [
        (0.9, 0.85, 0.7, 0.95, 0.8),
        (0.6, 0.65, 0.7, 0.75, 0.7),
        (None, 1.0, 1.0, 1.0, 1.0),
    ]
    assert _collect_added_columns(
        scoring.with_final_grade, literal_table(spark, scores, COMPONENT_SCHEMA)
    ) == [
        (0.8400000000000001, 85, "B"),
        (0.705, 71, "C"),
        (None, None, None),
    ]


def test_letter_grade_thresholds_are_inclusive(spark):
    expected = {
        -5: "F",
        59: "F",
        60: "D",
        69: "D",
        70: "C",
        79: "C",
        80: "B",
        89: "B",
        90: "A",
        800: "A",
        None: None,
    }
    df = literal_table(spark, [(percent,) for percent in expected], "percent bigint")
    assert (
        dict(
            df.select(
                "percent", letter_grade(col("percent"), STANDARD_COURSE.bands)
            ).collect()
        )
        == expected
    )
