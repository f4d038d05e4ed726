"""Course configuration: assessments and grading rules."""

from __future__ import annotations

import calendar
import json
import math
from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import StrEnum

FAILING_GRADE = "F"
DUE_TIME_FORMAT = "%Y-%m-%d %H:%M:%S %z"


class HomeworkAverage(StrEnum):
    """Method for computing the homework average that is compared with a student's homework total."""

    TOTAL_OVER_COUNT = "total_over_count"
    MEAN_OF_RATIOS = "mean_of_ratios"


@dataclass(frozen=True)
class Assessment:
    """A single homework, exam or quiz and its column names."""

    category: str
    number: int
    max_points: int
    due_at: datetime | None = None

    @property
    def name(self) -> str:
        return f"{self.category}_{self.number}"

    @property
    def points_column(self) -> str:
        return quiz_column(self.number) if self.category == "quiz" else self.name

    @property
    def max_column(self) -> str:
        return f"{self.name}_max_points"

    @property
    def time_column(self) -> str:
        return f"{self.name}_submission_time"


@dataclass(frozen=True)
class Course:
    """Assessments, weights and grade bands. The defaults describe the standard course.

    The order of ``weights`` is part of the grading rules: terms are summed as doubles in that order, and
    floating-point error can change which integer percentage a score is rounded up to.
    """

    # Official maximum points, in assessment order.
    homework_maxima: tuple[int, ...] = (80, 80, 80, 100, 70, 90, 50, 70, 60, 60)
    exam_maxima: tuple[int, ...] = (100, 100, 100)
    quiz_maxima: tuple[int, ...] = (11, 15, 17, 14, 12)
    # Weight of each component in the final score.
    weights: tuple[tuple[str, float], ...] = (
        ("exam_1", 0.05),
        ("exam_2", 0.1),
        ("exam_3", 0.15),
        ("quiz", 0.3),
        ("homework", 0.4),
    )
    # Minimum integer percentage for each letter grade, in descending order.
    bands: tuple[tuple[str, int], ...] = (("A", 90), ("B", 80), ("C", 70), ("D", 60))
    # Homework is due weekly and exams monthly, starting at these timestamps.
    first_homework_due: str = "2019-08-29 08:56:02 -0700"
    first_exam_due: str = "2019-10-08 12:30:07 -0700"
    homework_average: HomeworkAverage = HomeworkAverage.TOTAL_OVER_COUNT
    # Whether marks in CSV files may have a fractional part, such as 7.5.
    fractional_points: bool = False

    def __post_init__(self) -> None:
        if not self.quiz_maxima or min(self.quiz_maxima) <= 0:
            raise ValueError(
                "A course needs at least one quiz, and every quiz a positive maximum."
            )
        valid_names = {"homework", "quiz", *(exam.name for exam in self.exams)}
        weight_names = [component for component, _ in self.weights]
        if (
            not weight_names
            or len(set(weight_names)) < len(weight_names)
            or not valid_names.issuperset(weight_names)
        ):
            raise ValueError(
                f"Weights must name some of {sorted(valid_names)}, each once; got {weight_names}."
            )
        weight_values = [weight for _, weight in self.weights]
        if min(weight_values) < 0 or not math.isclose(sum(weight_values), 1):
            raise ValueError(
                f"Weights must not be negative and must add up to 1; got {weight_values}."
            )
        thresholds = [threshold for _, threshold in self.bands]
        if thresholds != sorted(thresholds, reverse=True):
            raise ValueError(
                f"Grade bands must be listed from the highest down; got {thresholds}."
            )

    @classmethod
    def from_json(cls, text: str) -> Course:
        """Parse a course from a JSON object, using defaults for omitted fields."""
        fields = json.loads(text)
        for name, value in fields.items():
            if isinstance(value, dict):
                fields[name] = tuple(value.items())
            elif isinstance(value, list):
                fields[name] = tuple(value)
            elif name == "homework_average":
                fields[name] = HomeworkAverage(value)
        return cls(**fields)

    @property
    def homeworks(self) -> list[Assessment]:
        first_due = datetime.strptime(self.first_homework_due, DUE_TIME_FORMAT)
        return [
            Assessment(
                "homework", index + 1, max_points, first_due + timedelta(weeks=index)
            )
            for index, max_points in enumerate(self.homework_maxima)
        ]

    @property
    def exams(self) -> list[Assessment]:
        first_due = datetime.strptime(self.first_exam_due, DUE_TIME_FORMAT)
        return [
            Assessment("exam", index + 1, max_points, _add_months(first_due, index))
            for index, max_points in enumerate(self.exam_maxima)
        ]

    @property
    def quizzes(self) -> list[Assessment]:
        return [
            Assessment("quiz", index + 1, max_points)
            for index, max_points in enumerate(self.quiz_maxima)
        ]

    @property
    def quiz_numbers(self) -> list[int]:
        return [quiz.number for quiz in self.quizzes]

    @property
    def sheet_assessments(self) -> list[Assessment]:
        """The assessments recorded on the wide-format score sheet."""
        return self.homeworks + self.exams

    @property
    def assessments(self) -> list[Assessment]:
        return self.sheet_assessments + self.quizzes

    @property
    def components(self) -> list[str]:
        """The components of the final score, in report order; each has a ``<name>_score`` column."""
        return ["homework", "quiz", *(exam.name for exam in self.exams)]

    @property
    def component_scores(self) -> list[str]:
        return [f"{component}_score" for component in self.components]

    @property
    def exam_scores(self) -> list[str]:
        return [f"{exam.name}_score" for exam in self.exams]

    @property
    def letters(self) -> list[str]:
        return [*(letter for letter, _ in self.bands), FAILING_GRADE]


def quiz_column(quiz_no: int) -> str:
    """Return the name of a quiz's grade column in a student row."""
    return f"quiz_{quiz_no}_grades"


def _add_months(start: datetime, months: int) -> datetime:
    years, month_index = divmod(start.month - 1 + months, 12)
    year, month = start.year + years, month_index + 1
    return start.replace(
        year=year, month=month, day=min(start.day, calendar.monthrange(year, month)[1])
    )


STANDARD_COURSE = Course()
