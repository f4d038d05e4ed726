"""Report queries over a folder of Parquet tables. `markloom.jobs.grade_reports` uses saved results instead."""

from pyspark.sql import DataFrame, SparkSession

from markloom.plans.matching import build_combined_sheet
from markloom.plans.queries import result_sheet
from markloom.reports import assessments, scores, sections, students
from markloom.sources.cohort import read_cohort
from markloom.sources.tables import read_table


def cohort_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return summary statistics for the result sheet."""
    return scores.summarise_scores(result_sheet(spark, tables))


def final_score_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Return a histogram of final scores with 20 equal-width bins."""
    return scores.histogram(result_sheet(spark, tables))


def final_score_density_overlay(spark: SparkSession, tables: str) -> DataFrame:
    """Return the final score density curve, scaled to the histogram counts."""
    return scores.density_overlay(result_sheet(spark, tables))


def approx_component_densities(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate density curves for the component and final scores."""
    return scores.approx_densities(result_sheet(spark, tables))


def final_score_box_by_grade(spark: SparkSession, tables: str) -> DataFrame:
    """Return box plot statistics of the final score for each letter grade."""
    return scores.box_by_grade(result_sheet(spark, tables))


def final_score_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return students whose final score is a box plot outlier for their letter grade."""
    return scores.outliers_by_grade(result_sheet(spark, tables))


def weighted_components(spark: SparkSession, tables: str) -> DataFrame:
    """Break down each student's final score into weighted contributions for a stacked bar chart."""
    return scores.weighted_components(result_sheet(spark, tables))


def component_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Return pairwise correlations of homework, quiz, exam and final scores."""
    return scores.correlations(result_sheet(spark, tables))


def final_on_quiz_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear regression of final score on quiz score."""
    return scores.regression(result_sheet(spark, tables))


def regression_confidence_band(spark: SparkSession, tables: str) -> DataFrame:
    """Return the regression line of final score on quiz score with its analytic 95% confidence band."""
    return scores.regression_band(result_sheet(spark, tables))


def failing_students(spark: SparkSession, tables: str) -> DataFrame:
    """Return students with an F and their contact details."""
    return students.find_failing_students(result_sheet(spark, tables))


def borderline_students(spark: SparkSession, tables: str) -> DataFrame:
    """Return students near a grade boundary, for review before grades are published."""
    return students.find_borderline_students(result_sheet(spark, tables))


def result_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first 20 rows of the result sheet in a deterministic order."""
    return students.preview(result_sheet(spark, tables))


def scatter_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Return a reproducible sample, stratified by letter grade, for the quiz vs. final score scatter plot."""
    return students.scatter_sample(result_sheet(spark, tables))


def student_performance_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Return the trend in each student's homework scores over the term."""
    return students.performance_trends(_load_combined_sheet(spark, tables))


def grade_counts_by_section(spark: SparkSession, tables: str) -> DataFrame:
    """Count students by letter grade and section."""
    return sections.grade_counts(result_sheet(spark, tables))


def mean_score_by_grade_and_section(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean final score by letter grade and section."""
    return sections.mean_scores(result_sheet(spark, tables))


def section_score_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each section's final score statistics, pass rate and regression slope of final on quiz score."""
    return sections.score_profiles(result_sheet(spark, tables))


def approx_section_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each section's final score quartiles in a single pass."""
    return sections.approx_quartiles(result_sheet(spark, tables))


def section_top_students(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three students in each section."""
    return sections.top_students(result_sheet(spark, tables))


def homework_completion_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the fraction of each section's enrolled students who submitted each homework."""
    return sections.homework_completion(
        read_table(spark, tables, "roster"), read_table(spark, tables, "hw_exam_grades")
    )


def assessment_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return box plot statistics and maximum points for each homework, exam and quiz."""
    return assessments.boxes(
        _load_combined_sheet(spark, tables), read_table(spark, tables, "assessments")
    )


def assessment_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the individual marks that are box plot outliers for their assessment."""
    return assessments.find_outliers(_load_combined_sheet(spark, tables))


def assessment_densities(spark: SparkSession, tables: str) -> DataFrame:
    """Return the density curve for each homework and quiz."""
    return assessments.densities(
        _load_combined_sheet(spark, tables), read_table(spark, tables, "assessments")
    )


def assessment_means_vs_max(spark: SparkSession, tables: str) -> DataFrame:
    """Compare mean points with maximum points for each homework, exam and quiz."""
    return assessments.means_vs_max(
        _load_combined_sheet(spark, tables), read_table(spark, tables, "assessments")
    )


def late_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Return late submission rates and delays for each homework and exam."""
    return assessments.late_submissions(read_table(spark, tables, "hw_exam_grades"))


def quiz_comparisons(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each pair of quizzes across the students who took both."""
    return assessments.quiz_comparisons(read_table(spark, tables, "quiz_grades"))


def approx_distinct_quiz_takers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct quiz takers, per quiz and overall."""
    return assessments.approx_quiz_takers(read_table(spark, tables, "quiz_grades"))


def _load_combined_sheet(spark: SparkSession, tables: str) -> DataFrame:
    return build_combined_sheet(read_cohort(spark, tables))
