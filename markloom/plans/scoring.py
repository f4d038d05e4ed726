"""Compute scores and letter grades. Every step is a row-wise projection, so none needs a join or shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, lit, try_divide, zeroifnull

from markloom.course import STANDARD_COURSE, Course, HomeworkAverage
from markloom.functions.scoring import (
    letter_grade,
    mean_ratio,
    ceil_percent,
    ratio_or_zero,
    total_points,
    weighted_score,
)
from markloom.operators.columns import apply_rules, match_column_names
from markloom.sources.layout import exam_columns, homework_columns
from markloom.trace import NO_TRACE, Call, Trace


def with_exam_scores(rows: DataFrame, trace: Trace = NO_TRACE) -> DataFrame:
    """Add ``exam_n_score``: points (0 if null) divided by the row's maximum; null if the maximum is 0 or null."""
    exams = exam_columns(rows.columns)
    scores = {
        f"{exam}_score": try_divide(zeroifnull(exam), f"{exam}_max_points")
        for exam in exams
    }
    return _with_metrics(rows, scores, trace.call("exams", rows=rows))


def homework_sums(columns: list[str]) -> dict[str, Column]:
    """Build the ``sum_points`` and ``sum_max_points`` expressions over all homework columns."""
    return {
        "sum_points": total_points(homework_columns(columns)),
        "sum_max_points": total_points(
            match_column_names(columns, r"homework_\d+_max_points")
        ),
    }


def mean_homework_share(columns: list[str]) -> Column:
    """Return the mean ratio of points to maximum points across homework assignments."""
    return mean_ratio(
        [(name, f"{name}_max_points") for name in homework_columns(columns)]
    )


def point_sums(columns: list[str]) -> dict[str, Column]:
    """Build the intermediate sums for the homework and quiz totals. They appear in traces, not in the result sheet."""
    homework_points, homework_max = homework_sums(columns).values()
    quiz_points = total_points(match_column_names(columns, r"quiz_\d+_grades"))
    return {
        "sum_homework_points": homework_points,
        "sum_homework_max": homework_max,
        "sum_quiz_points": quiz_points,
    }


def with_homework_scores(
    rows: DataFrame, course: Course = STANDARD_COURSE, trace: Trace = NO_TRACE
) -> DataFrame:
    """Add ``total_homework``, ``average_homework`` (per the course's rule), and the higher as ``homework_score``."""
    sums = {
        name: expr
        for name, expr in point_sums(rows.columns).items()
        if "homework" in name
    }
    total = ratio_or_zero(*sums.values())
    if course.homework_average == HomeworkAverage.MEAN_OF_RATIOS:
        average = mean_homework_share(rows.columns)
    else:
        average = ratio_or_zero(total, lit(len(homework_columns(rows.columns))))
    scores = {
        "total_homework": total,
        "average_homework": average,
        "homework_score": greatest(total, average),
    }
    return _with_metrics(
        rows,
        sums | scores,
        trace.call("homework", rows=rows, course=course),
        kept=list(scores),
    )


def with_quiz_scores(
    rows: DataFrame, course: Course = STANDARD_COURSE, trace: Trace = NO_TRACE
) -> DataFrame:
    """Add ``quiz_score``, the higher of ``total_quizzes`` (by points) and ``average_quiz_scores`` (by quiz)."""
    expected = [quiz.points_column for quiz in course.quizzes]
    actual = match_column_names(rows.columns, r"quiz_\d+_grades")
    if actual != expected:
        raise ValueError(
            f"The course has maxima for {expected}, but the rows hold {actual}."
        )
    points = point_sums(rows.columns)["sum_quiz_points"]
    total = points / sum(course.quiz_maxima)
    average = mean_ratio(
        [(quiz.points_column, lit(quiz.max_points)) for quiz in course.quizzes]
    )
    ratios = {"total_quizzes": total, "average_quiz_scores": average}
    metrics = {
        "sum_quiz_points": points,
        **ratios,
        "quiz_score": greatest(total, average),
    }
    return _with_metrics(
        rows,
        metrics,
        trace.call("quizzes", rows=rows, course=course),
        kept=["quiz_score", *ratios],
    )


def with_final_grade(
    rows: DataFrame, course: Course = STANDARD_COURSE, trace: Trace = NO_TRACE
) -> DataFrame:
    """Add ``final_score``, ``ceiling_score`` and ``final_grade``; all are null if any component score is null."""
    rules = {
        "final_score": weighted_score(course.weights),
        "ceiling_score": ceil_percent(col("final_score")),
        "final_grade": letter_grade(col("ceiling_score"), course.bands),
    }
    return apply_rules(rows, rules, trace.call("final_grade", rows=rows, course=course))


def score_students(
    combined: DataFrame, course: Course = STANDARD_COURSE, trace: Trace = NO_TRACE
) -> DataFrame:
    """Compute the result sheet from a combined sheet. Existing score columns are recomputed."""
    with_homework = with_homework_scores(
        with_exam_scores(combined, trace), course, trace
    )
    return with_final_grade(
        with_quiz_scores(with_homework, course, trace), course, trace
    )


def _with_metrics(
    rows: DataFrame,
    figures: dict[str, Column],
    call: Call,
    kept: list[str] | None = None,
) -> DataFrame:
    """Add the metrics named in ``kept`` (default: all) in one projection. Tracing records every metric as a step."""
    if call.enabled:
        apply_rules(rows, figures, call)
    return rows.withColumns({name: figures[name] for name in kept or figures})


def filter_graded(results: DataFrame) -> DataFrame:
    """Filter a result sheet to students with a non-null final score, and therefore a letter grade."""
    return results.filter(isnotnull("final_score"))
