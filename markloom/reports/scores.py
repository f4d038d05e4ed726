"""Distribution, correlation and regression reports for the scores in a result sheet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    stddev_samp,
    when,
    zeroifnull,
)

from markloom.course import FAILING_GRADE, STANDARD_COURSE, Course
from markloom.functions.scoring import zero_if_negligible
from markloom.operators import distributions, lines
from markloom.operators.columns import to_long
from markloom.operators.quantiles import box_outliers, box_stats, count_frequencies
from markloom.plans.scoring import filter_graded
from markloom.workspace import checkpoint

HISTOGRAM_BINS = 20
# Binning values at 1/32 of a bandwidth changes a kernel by under 1%, even eight bandwidths from its centre.
BINS_PER_BANDWIDTH = 32


def pass_rate() -> Column:
    """Return an aggregate expression for the fraction of graded students with a passing grade."""
    return avg((col("final_grade") != FAILING_GRADE).cast("double"))


def summarise_scores(results: DataFrame) -> DataFrame:
    """Return a single row with student and section counts, final score statistics and the pass rate."""
    return results.agg(
        count("*").alias("n_students"),
        count("final_score").alias("n_graded"),
        count_distinct(when(isnotnull("final_score"), col("section_id"))).alias(
            "n_sections"
        ),
        avg("final_score").alias("mean_score"),
        stddev_samp("final_score").alias("stddev_score"),
        F.min("final_score").alias("min_score"),
        F.max("final_score").alias("max_score"),
        pass_rate().alias("pass_rate"),
    )


def score_counts(results: DataFrame) -> DataFrame:
    """Count final score frequencies per letter grade. Pass the result to reports as ``counts`` to avoid a rescan."""
    return count_frequencies(results, ["final_grade"], "final_score")


def histogram(
    results: DataFrame, bins: int = HISTOGRAM_BINS, counts: DataFrame | None = None
) -> DataFrame:
    """Return an equal-width histogram of final scores, including empty bins."""
    df = results if counts is None else counts
    bin_counts = distributions.histogram(
        df, "final_score", bins, tallied=counts is not None
    )
    return bin_counts.withColumnRenamed("n_values", "n_students")


def density_overlay(
    results: DataFrame, bins: int = HISTOGRAM_BINS, counts: DataFrame | None = None
) -> DataFrame:
    """Return the final score density over the observed range, both unscaled and scaled to the `histogram` counts."""
    df = (
        results
        if counts is None
        else counts.unpivot("frequency", "final_score", "series", "value")
    )
    curve = distributions.kernel_densities(
        df, ["final_score"], margin=0, tallied=counts is not None
    )
    density = zero_if_negligible(col("density"))
    scaled_count = density * col("n_values") * (col("x_high") - col("x_low")) / bins
    return curve.select(
        "point_no",
        "x",
        "bandwidth",
        density.alias("density"),
        scaled_count.alias("scaled_count"),
    )


def approx_densities(results: DataFrame, course: Course = STANDARD_COURSE) -> DataFrame:
    """Approximate the component and final score densities, with error within 1% of each curve's peak."""
    score_columns = [*course.component_scores, "final_score"]
    curves = distributions.kernel_densities(
        results, score_columns, bins_per_bandwidth=BINS_PER_BANDWIDTH
    )
    return curves.select(
        "series", "point_no", "x", "bandwidth", "density"
    ).withColumnsRenamed({"series": "score_name", "density": "approx_density"})


def box_by_grade(results: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return box plot statistics of the final score for each letter grade."""
    counts = score_counts(results) if counts is None else counts
    return box_stats(
        counts, ["final_grade"], "final_score", tallied=True
    ).withColumnRenamed("n_values", "n_students")


def outliers_by_grade(results: DataFrame) -> DataFrame:
    """Return students whose final score is a box plot outlier for their letter grade."""
    students = checkpoint(
        filter_graded(results).select("sid", "final_grade", "final_score")
    )
    return box_outliers(students, ["final_grade"], "final_score")


def weighted_components(
    results: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Return each student's weighted component scores with their start and end offsets in a stacked bar."""
    weights = dict(course.weights)
    components = [component for component in course.components if component in weights]
    entries, stack_base = [], lit(0.0)
    for component_no, component in enumerate(components, start=1):
        contribution = col(f"{component}_score") * weights[component]
        stack_top = stack_base + zeroifnull(contribution)
        entries.append(
            (lit(component_no), lit(component), contribution, stack_base, stack_top)
        )
        stack_base = stack_top
    output_columns = [
        "component_no",
        "component",
        "contribution",
        "stack_base",
        "stack_top",
    ]
    return to_long(results, ["sid"], output_columns, entries)


def correlations(results: DataFrame, course: Course = STANDARD_COURSE) -> DataFrame:
    """Return the Pearson correlation for each ordered pair of scores, over the students who have both."""
    matrix = lines.correlation_matrix(
        results, [*course.component_scores, "final_score"]
    )
    return matrix.toDF("score_a", "score_b", "n_students", "correlation")


def regress_final_on_quiz(results: DataFrame) -> DataFrame:
    """Regress final on quiz score with `fit_linear_regressions`. Reports can reuse the one-row result as ``line``."""
    return lines.fit_linear_regressions(
        filter_graded(results), [], "quiz_score", "final_score"
    )


def regression(results: DataFrame, line: DataFrame | None = None) -> DataFrame:
    """Return the least-squares fit of final score on quiz score."""
    line = regress_final_on_quiz(results) if line is None else line
    return line.selectExpr(
        "n_pairs AS n_students",
        "slope",
        "intercept",
        "correlation * correlation AS r_squared",
    )


def regression_band(results: DataFrame, line: DataFrame | None = None) -> DataFrame:
    """Return fitted final scores over the quiz score range, with an analytic 95% confidence band."""
    band = lines.confidence_band(
        regress_final_on_quiz(results) if line is None else line
    )
    return band.select("point_no", "x", "fitted", "band_low", "band_high")
