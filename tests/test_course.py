"""Tests for course configuration: due dates, JSON parsing and validation."""

from datetime import UTC, datetime

import pytest

from markloom import STANDARD_COURSE, Course, HomeworkAverage


def test_due_times_keep_utc_offset_across_dst_change():
    assert STANDARD_COURSE.homeworks[-1].due_at == datetime(
        2019, 10, 31, 15, 56, 2, tzinfo=UTC
    )
    assert [exam.due_at for exam in STANDARD_COURSE.exams] == [
        datetime(2019, month, 8, 19, 30, 7, tzinfo=UTC) for month in (10, 11, 12)
    ]


def test_exam_due_date_is_clamped_to_month_end():
    course = Course(first_exam_due="2019-12-31 09:00:00 +0000")
    assert [str(exam.due_at.date()) for exam in course.exams] == [
        "2019-12-31",
        "2020-01-31",
        "2020-02-29",
    ]


def test_from_json_preserves_weight_order_and_defaults():
    course = Course.from_json(
        '{"quiz_maxima": [10, 20], "weights": {"quiz": 0.5, "exam_1": 0.5}, "homework_average": "mean_of_ratios"}'
    )
    assert course == Course(
        quiz_maxima=(10, 20),
        weights=(("quiz", 0.5), ("exam_1", 0.5)),
        homework_average=HomeworkAverage.MEAN_OF_RATIOS,
    )


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        ({"quiz_maxima": ()}, "at least one quiz"),
        ({"quiz_maxima": (10, 0)}, "positive maximum"),
        ({"weights": (("exam_4", 1.0),)}, "Weights must name"),
        ({"weights": (("quiz", 0.5), ("quiz", 0.5))}, "each once"),
        ({"weights": (("quiz", 0.5), ("homework", 0.4))}, "add up to 1"),
        ({"weights": (("quiz", 1.5), ("homework", -0.5))}, "not be negative"),
        ({"bands": (("A", 80), ("B", 90))}, "highest down"),
    ],
)
def test_invalid_course_config_raises_value_error(fields, complaint):
    with pytest.raises(ValueError, match=complaint):
        Course(**fields)
