"""Grade courses on Spark, and audit and report on the results."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from markloom.course import STANDARD_COURSE, Course
from markloom.jobs.course_folders import grade_course_folders
from markloom.jobs.final_grades import grade_cohort_files
from markloom.jobs.grade_reports import write_grade_reports
from markloom.jobs.synthetic import DEFAULT_SEED, generate_names, write_synthetic_cohort
from markloom.plans.grading import GradingRun
from markloom.registry import QUERIES, QUERIES_BY_TOPIC, writes_output
from markloom.reports.scores import summarise_scores
from markloom.session import build_session
from markloom.sources.cohort import load_cohort
from markloom.sources.filesystem import InputError
from markloom.workspace import save_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="markloom: %(message)s")
    logging.getLogger("markloom").setLevel(logging.INFO)
    try:
        options.run(options)
    except InputError as error:
        print(f"markloom: {error}", file=sys.stderr)
        return 1
    return 0


def _grade(options: Namespace) -> None:
    """Grade one cohort from its CSV files and write the result sheet."""
    results = grade_cohort_files(
        _spark(), options.input, options.output, options.course, options.single_file
    )
    summarise_scores(results).show()


def _trace(options: Namespace) -> None:
    """Show the row count at each stage of grading a cohort's CSV files."""
    run = GradingRun(
        load_cohort(_spark(), options.input, options.course), options.course, trace=True
    )
    run.stage_sizes().orderBy("stage_no").show()


def _report(options: Namespace) -> None:
    """Write the report tables for a result sheet produced by the grade command."""
    spark = _spark()
    catalogue = spark.read.parquet(options.catalogue) if options.catalogue else None
    write_grade_reports(
        spark, options.results, options.output, catalogue, options.course
    ).show(truncate=False)


def _grade_courses(options: Namespace) -> None:
    """Grade multiple courses, each from its own folder of CSV files."""
    grades = grade_course_folders(
        _spark(), options.uploads, options.output, options.course
    )
    grades.groupBy("final_grade").count().orderBy("final_grade").show()


def _synthesize(options: Namespace) -> None:
    """Generate a reproducible synthetic cohort as CSV input for the grade command."""
    spark = _spark()
    names = (
        spark.read.parquet(options.names) if options.names else generate_names(spark)
    )
    write_synthetic_cohort(
        names,
        options.size,
        options.output,
        options.seed,
        options.course,
        options.faulty_percent,
    )
    print(f"Wrote {options.size} students to {options.output}")


def _query(options: Namespace) -> None:
    """Run a named query on a folder of Parquet tables and show its first rows."""
    spark, query = _spark(), QUERIES[options.name]
    output_kwargs = {"output": options.output} if writes_output(query) else {}
    result = query(spark, options.tables, **output_kwargs)
    if options.output:
        result = save_table(result, f"{options.output}/{options.name}")
    result.show()


def _list_queries(_: Namespace) -> None:
    """List the named queries."""
    for topic, queries in QUERIES_BY_TOPIC.items():
        print(f"{topic}:")
        for name, query in queries.items():
            print(f"  {name:34}{inspect.getdoc(query)}")


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_course_file(path: str) -> Course:
    try:
        return Course.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="markloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    course_parent = argparse.ArgumentParser(add_help=False)
    course_parent.add_argument(
        "--course",
        type=_load_course_file,
        default=STANDARD_COURSE,
        help="JSON file of maxima, weights and grade bands",
    )

    def add_command(
        name: str,
        handler: Callable[[Namespace], None],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.set_defaults(run=handler)
        return command

    cohort_help = "folder with roster.csv, hw_exam_grades.csv and quiz_n_grades.csv"
    grade = add_command("grade", _grade, course_parent)
    grade.add_argument("input", help=cohort_help)
    grade.add_argument("output", help="folder for final_grades and ambiguous_students")
    grade.add_argument(
        "--single-file", action="store_true", help="write each output as one part file"
    )

    add_command("trace", _trace, course_parent).add_argument("input", help=cohort_help)

    report = add_command("report", _report, course_parent)
    report.add_argument("results", help="a final_grades folder")
    report.add_argument("output", help="folder for one Parquet table per report")
    report.add_argument(
        "--catalogue",
        help="Parquet table of official maxima (default: those of the course)",
    )

    courses = add_command("grade-courses", _grade_courses, course_parent)
    courses.add_argument(
        "uploads", help="a tree of course folders, or a Parquet table of their files"
    )
    courses.add_argument(
        "output", help="folder for the grades and for what was set aside"
    )

    synthesize = add_command("synthesize", _synthesize, course_parent)
    synthesize.add_argument("output", help="folder for the CSV files")
    synthesize.add_argument(
        "--size", type=int, required=True, help="number of students"
    )
    synthesize.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="the same seed gives the same students",
    )
    synthesize.add_argument(
        "--faulty-percent",
        type=int,
        default=0,
        help="percent of rows given each kind of fault",
    )
    synthesize.add_argument(
        "--names", help="Parquet table with first_name and last_name to draw from"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the names that list shows"
    )
    query.add_argument("tables", help="folder with roster.parquet and the other tables")
    query.add_argument(
        "--output",
        help="folder for the whole result, and for what a job or stream stores",
    )

    add_command("list", _list_queries)
    return parser
