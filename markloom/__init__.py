"""Grade courses of any size on Spark, and audit and report on the results."""

from markloom.course import STANDARD_COURSE, Course, HomeworkAverage
from markloom.plans.grading import GradingRun, grade
from markloom.session import build_session
from markloom.sources.cohort import Cohort, load_cohort, read_cohort

__all__ = [
    "STANDARD_COURSE",
    "Cohort",
    "Course",
    "GradingRun",
    "HomeworkAverage",
    "build_session",
    "grade",
    "load_cohort",
    "read_cohort",
]
