"""Queries that fit the models on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from markloom.models import early_warning
from markloom.models.bootstrap import bootstrap_band
from markloom.models.difficulty import fit_difficulty
from markloom.models.profiles import cluster_student_profiles
from markloom.models.robust_line import fit_huber_line
from markloom.plans.queries import result_sheet
from markloom.sources.tables import read_table


def bootstrap_regression_band(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 95% confidence band for the regression of final score on quiz score by resampling students."""
    return bootstrap_band(
        result_sheet(spark, tables), "sid", "quiz_score", "final_score"
    )


def robust_final_on_quiz_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Regress final score on quiz score with Huber loss, to limit the influence of dropouts and mistyped scores."""
    huber_fit = fit_huber_line(result_sheet(spark, tables), "quiz_score", "final_score")
    return huber_fit.withColumnRenamed("n_pairs", "n_students")


def assessment_difficulty_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the difficulty of each homework and exam, adjusted for the ability of the students who submitted it."""
    return fit_difficulty(read_table(spark, tables, "hw_exam_grades"))


def early_final_score_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each student's final score from their early-term scores."""
    return early_warning.forecast_final_scores(result_sheet(spark, tables))


def failing_risk_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each student's probability of an F from their early-term scores."""
    return early_warning.failing_risks(result_sheet(spark, tables))


def student_profile_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster students into four profiles by their homework, quiz and exam scores."""
    return cluster_student_profiles(result_sheet(spark, tables))
