"""Predict final results from scores in the first weeks of term."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, right

from markloom.course import FAILING_GRADE, STANDARD_COURSE, Course
from markloom.functions.scoring import sum_columns, clip_to_unit, ratio_or_zero
from markloom.plans.scoring import filter_graded
from markloom.workspace import checkpoint

# Number of assessments per category that have been graded at prediction time.
EARLY_ASSESSMENTS = {"homework": 4, "exam": 1, "quiz": 2}
# Students whose sid ends in one of these are held out from training for model evaluation.
HELD_OUT_SUFFIXES = ("0", "5")
# Minimal regularisation to keep coefficients finite under collinearity or perfect separation.
LINEAR_RIDGE = 1e-8
LOGISTIC_RIDGE = 1e-4


def build_early_features(
    results: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Return each graded student's ``features`` (early score ratios in [0, 1]), ``held_out`` flag and both labels."""
    score_ratios = [
        ratio_or_zero(
            assessment.points_column,
            (
                lit(assessment.max_points)
                if assessment.category == "quiz"
                else assessment.max_column
            ),
        )
        for assessment in course.assessments
        if assessment.number <= EARLY_ASSESSMENTS[assessment.category]
    ]
    return filter_graded(results).select(
        "sid",
        right("sid", lit(1)).isin(*HELD_OUT_SUFFIXES).alias("held_out"),
        array(*map(clip_to_unit, score_ratios)).alias("features"),
        "final_score",
        (col("final_grade") == FAILING_GRADE).alias("failed"),
    )


def forecast_final_scores(
    results: DataFrame, course: Course = STANDARD_COURSE
) -> DataFrame:
    """Return each student's ``predicted_score`` from linear regression, or null if the training set is empty."""
    students = checkpoint(build_early_features(results, course))
    train_df = _prepare_training_data(students, "final_score")
    prediction = lit(None).cast("double")
    if not train_df.isEmpty():
        prediction = _linear_predictor(
            LinearRegression(solver="normal", regParam=LINEAR_RIDGE).fit(train_df)
        )
    return students.select(
        "sid", "held_out", "final_score", prediction.alias("predicted_score")
    )


def failing_risks(results: DataFrame, course: Course = STANDARD_COURSE) -> DataFrame:
    """Predict each student's ``risk`` of failing by logistic regression; null unless training data has both classes."""
    students = checkpoint(build_early_features(results, course))
    train_df = _prepare_training_data(students, "failed")
    risk = lit(None).cast("double")
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        model = LogisticRegression(regParam=LOGISTIC_RIDGE).fit(train_df)
        risk = 1 / (1 + exp(-_linear_predictor(model)))
    return students.select("sid", "held_out", "failed", risk.alias("risk"))


def _prepare_training_data(students: DataFrame, label_column: str) -> DataFrame:
    return students.filter("NOT held_out").select(
        array_to_vector("features").alias("features"),
        col(label_column).cast("double").alias("label"),
    )


def _linear_predictor(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Build the model's linear predictor as a column expression, to avoid creating ML vectors during inference."""
    features = col("features")
    return (
        sum_columns(
            features[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        )
        + model.intercept
    )
