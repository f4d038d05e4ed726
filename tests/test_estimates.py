"""Validate sketches, samples and fitted models against brute-force NumPy references and holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr

from markloom import STANDARD_COURSE, grade
from markloom.models import early_warning
from markloom.models.bootstrap import bootstrap_band
from markloom.models.difficulty import fit_difficulty
from markloom.models.profiles import cluster_student_profiles
from markloom.models.robust_line import fit_huber_line
from markloom.plans.scoring import filter_graded
from markloom.reports import assessments, scores, sections, students
from markloom.sources.tables import read_table
from markloom.workspace import checkpoint, literal_table
from tests.comparison import assert_same_rows
from tests.made_up import make_valid_students


def _to_pandas_by_sid(df):
    return df.toArrow().to_pandas().set_index("sid").sort_index()


def _reorder_rows(df):
    return checkpoint(df.repartition(3, "sid").sortWithinPartitions(desc("sid")))


def _early_features(pdf):
    names = ["homework_1", "homework_2", "homework_3", "homework_4", "exam_1"]
    ratios = [
        (pdf[name] / pdf[f"{name}_max_points"]).where(pdf[f"{name}_max_points"] != 0, 0)
        for name in names
    ]
    return np.column_stack(
        [*ratios, pdf.quiz_1_grades / 11, pdf.quiz_2_grades / 15]
    ).clip(0, 1)


def _roc_auc(risk, failed):
    differences = np.subtract.outer(np.asarray(risk)[failed], np.asarray(risk)[~failed])
    return (np.sign(differences).mean() + 1) / 2


def _huber_loss(x, y, slope, intercept):
    abs_residuals = np.abs(y - intercept - slope * x)
    return np.where(
        abs_residuals <= 0.05, abs_residuals**2 / 2, 0.05 * (abs_residuals - 0.025)
    ).mean()


def _min_huber_loss(x, y):
    coeffs = np.polyfit(x, y, 1)
    for _ in range(3_000):
        coeffs = np.polyfit(
            x, y, 1, w=np.maximum(np.abs(y - np.polyval(coeffs, x)), 0.05) ** -0.5
        )
    return _huber_loss(x, y, *coeffs)


def test_approx_density_error_is_within_one_percent_of_peak(results):
    grades = _to_pandas_by_sid(results)
    curves = scores.approx_densities(results).toPandas()
    for name in [*STANDARD_COURSE.component_scores, "final_score"]:
        values = grades[name].dropna().to_numpy()
        curve = curves[curves.score_name == name].sort_values("point_no")
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        kernels = np.exp(-((np.subtract.outer(grid, values) / bandwidth) ** 2) / 2)
        exact_density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve.x, grid)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(
            curve.approx_density, exact_density, atol=exact_density.max() / 100
        )


def test_approx_quartile_rank_error_is_within_one_percent(results):
    by_section = (
        _to_pandas_by_sid(filter_graded(results)).groupby("section_id").final_score
    )
    estimates = sections.approx_quartiles(results).collect()
    assert {
        row.section_id: row.n_students for row in estimates
    } == by_section.size().to_dict()
    for section, n, *quartiles in estimates:
        values = np.sort(by_section.get_group(section))
        for prob, quartile in zip((0.25, 0.5, 0.75), quartiles):
            low, high = np.clip(
                [np.floor((prob - 0.01) * n), np.ceil((prob + 0.01) * n) + 1], 1, n
            ).astype(int)
            assert values[low - 1] <= quartile <= values[high - 1]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_approx_distinct_quiz_takers_are_within_five_percent(spark, request, tables):
    quiz_df = read_table(spark, request.getfixturevalue(tables), "quiz_grades")
    rows = quiz_df.select("email", "file_name").collect()
    emails = {
        n: [
            email.lower()
            for email, name in rows
            if email and name == f"quiz_{n}_grades.csv"
        ]
        for n in range(1, 6)
    }
    emails[0] = [email for quiz_emails in emails.values() for email in quiz_emails]
    expected = [
        (n, len(emails[n]), pytest.approx(len(set(emails[n])), rel=0.05))
        for n in range(6)
    ]
    assert sorted(assessments.approx_quiz_takers(quiz_df).collect()) == expected


def test_scatter_sample_is_unbiased_and_deterministic(results):
    sample = _to_pandas_by_sid(students.scatter_sample(results))
    pd.testing.assert_frame_equal(
        sample, _to_pandas_by_sid(students.scatter_sample(_reorder_rows(results)))
    )
    assert sample.index.is_unique
    for letter, stratum in _to_pandas_by_sid(filter_graded(results)).groupby(
        "final_grade"
    ):
        stratum_sample = sample[sample.final_grade == letter]
        sample_size = min(len(stratum), 200)
        assert sorted(stratum_sample.draw_no) == list(range(1, sample_size + 1))
        assert stratum_sample.sample_weight.sum() == pytest.approx(len(stratum))
        assert stratum_sample.final_score.equals(
            stratum.final_score[stratum_sample.index]
        )
        tolerance = 5 * stratum.final_score.std(ddof=0) / np.sqrt(sample_size)
        assert stratum_sample.final_score.mean() == pytest.approx(
            stratum.final_score.mean(), abs=tolerance
        )


def test_bootstrap_band_width_matches_robust_standard_errors(sample_results):
    grades = _to_pandas_by_sid(filter_graded(sample_results))
    x = grades.quiz_score.to_numpy()
    y = grades.final_score.to_numpy()
    band = (
        bootstrap_band(sample_results, "sid", "quiz_score", "final_score")
        .toPandas()
        .sort_values("point_no")
    )
    coeffs = np.polyfit(x, y, 1)
    grid = np.linspace(x.min(), x.max(), 100)
    x_centered = x - x.mean()
    influence = 1 / len(x) + np.outer(grid - x.mean(), x_centered) / (
        x_centered @ x_centered
    )
    std_error = np.linalg.norm(influence * (y - np.polyval(coeffs, x)), axis=1)
    np.testing.assert_allclose(band.fitted, np.polyval(coeffs, grid))
    np.testing.assert_allclose(
        (band.band_high - band.fitted) / std_error, 1.96, atol=0.4
    )
    np.testing.assert_allclose(
        (band.fitted - band.band_low) / std_error, 1.96, atol=0.4
    )


def test_bootstrap_band_is_deterministic(awkward_results):
    band, reordered_band = (
        bootstrap_band(df, "sid", "quiz_score", "final_score").collect()
        for df in (awkward_results, _reorder_rows(awkward_results))
    )
    assert_same_rows(band, reordered_band)
    assert len(band) == 100 and all(row.band_low <= row.band_high for row in band)


def test_bootstrap_skips_resamples_with_undefined_slope(spark):
    df = literal_table(
        spark,
        [(1, 0.1, 1.0), (2, 0.7, 2.0), (3, 0.5, None)],
        "id int, x double, y double",
    )
    band = bootstrap_band(df, "id", "x", "y").toPandas()
    np.testing.assert_allclose(
        [band.band_low, band.band_high], [band.fitted, band.fitted]
    )


def test_huber_regression_minimizes_loss(results):
    grades = _to_pandas_by_sid(filter_graded(results))
    fit = fit_huber_line(results, "quiz_score", "final_score").first()
    x = grades.quiz_score.to_numpy()
    y = grades.final_score.to_numpy()
    assert fit.n_pairs == len(grades)
    assert fit.mean_loss == pytest.approx(
        _huber_loss(x, y, fit.slope, fit.intercept), rel=1e-9
    )
    assert fit.mean_loss <= _min_huber_loss(x, y) * (1 + 1e-6)


@pytest.mark.parametrize(
    ("size", "noise"), [(2, 1.0), (7, 100.0), (40, 10.0), (40, 0.0)]
)
def test_huber_regression_handles_small_samples_and_outliers(spark, size, noise):
    rng = np.random.default_rng(size)
    x = rng.random(size)
    y = 0.3 * x + noise * rng.standard_cauchy(size)
    fit = fit_huber_line(
        literal_table(spark, zip(x, y), "x double, y double"), "x", "y"
    ).first()
    assert fit.mean_loss <= _min_huber_loss(x, y) * (1 + 1e-6) + 1e-12


def test_difficulty_matches_one_hot_ridge_regression(spark, awkward_tables):
    sheet_df = read_table(spark, awkward_tables, "hw_exam_grades")
    records = []
    for row in sheet_df.collect():
        for item in STANDARD_COURSE.sheet_assessments:
            if (
                row.sid
                and row[item.name] is not None
                and (row[item.max_column] or 0) > 0
            ):
                records.append(
                    (row.sid.lower(), item.name, row[item.name] / row[item.max_column])
                )
    best_scores = (
        pd.DataFrame(records, columns=["sid", "item", "share"])
        .groupby(["sid", "item"], as_index=False)
        .max()
    )
    design = pd.get_dummies(best_scores[["sid", "item"]], dtype=float)
    mean = best_scores.share.mean()
    coeffs = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ (best_scores.share - mean),
    )
    effects = dict(zip(design.columns, coeffs))
    expected = [
        (name, len(ratios), float(ratios.mean()), float(mean + effects[f"item_{name}"]))
        for name, ratios in best_scores.groupby("item").share
    ]
    assert_same_rows(fit_difficulty(sheet_df).collect(), expected)


def test_forecast_holdout_error_is_no_worse_than_least_squares(results):
    grades = _to_pandas_by_sid(filter_graded(results))
    forecast = _to_pandas_by_sid(early_warning.forecast_final_scores(results))
    held_out = grades.index.str.endswith(("0", "5"))
    assert forecast.index.equals(grades.index) and (forecast.held_out == held_out).all()
    design = np.column_stack([np.ones(len(grades)), _early_features(grades)])
    weights = np.linalg.lstsq(design[~held_out], grades.final_score[~held_out])[0]
    model_errors, ols_errors = (
        (grades.final_score - y_pred)[held_out]
        for y_pred in (forecast.predicted_score, design @ weights)
    )
    assert np.linalg.norm(model_errors) <= 1.001 * np.linalg.norm(ols_errors)


def test_risk_holdout_auc_is_no_worse_than_mean_score_baseline(sample_results):
    grades = _to_pandas_by_sid(filter_graded(sample_results))
    risks = _to_pandas_by_sid(early_warning.failing_risks(sample_results))
    held_out = risks.held_out.to_numpy()
    failed = (grades.final_grade == "F").to_numpy()
    baseline_auc = _roc_auc(
        -_early_features(grades).mean(axis=1)[held_out], failed[held_out]
    )
    assert _roc_auc(risks.risk[held_out], failed[held_out]) >= baseline_auc - 0.01
    assert risks.risk[~held_out].mean() == pytest.approx(
        failed[~held_out].mean(), abs=0.005
    )


@pytest.mark.parametrize(
    "model", [early_warning.forecast_final_scores, early_warning.failing_risks]
)
def test_holdout_labels_do_not_leak_into_training(awkward_results, model):
    perturbed_df = awkward_results.withColumns(
        {
            "final_score": expr("if(sid RLIKE '[05]$', final_score - 9, final_score)"),
            "final_grade": expr("if(sid RLIKE '[05]$', 'F', final_grade)"),
        }
    )
    original_preds, perturbed_preds = (
        _to_pandas_by_sid(model(df)).iloc[:, -1]
        for df in (awkward_results, perturbed_df)
    )
    assert np.isfinite(original_preds).all()
    np.testing.assert_allclose(original_preds, perturbed_preds, atol=1e-9)
    assert (
        _to_pandas_by_sid(model(awkward_results.where("sid RLIKE '[05]$'")))
        .iloc[:, -1]
        .isna()
        .all()
    )


def test_models_handle_zero_variance_scores(cohort_of):
    constant_df = checkpoint(grade(cohort_of(**make_valid_students([(0.8, 0.8)] * 6))))
    forecast = _to_pandas_by_sid(early_warning.forecast_final_scores(constant_df))
    np.testing.assert_allclose(forecast.predicted_score, forecast.final_score)
    assert _to_pandas_by_sid(early_warning.failing_risks(constant_df)).risk.isna().all()
    assert set(_to_pandas_by_sid(cluster_student_profiles(constant_df)).profile_no) == {
        1
    }
    assert fit_huber_line(constant_df, "quiz_score", "final_score").collect() == [
        (6, None, None, None)
    ]


def test_risks_stay_finite_under_perfect_separation(cohort_of):
    separable_df = grade(cohort_of(**make_valid_students([(0.9, 0.9), (0.2, 0.1)] * 6)))
    risks = _to_pandas_by_sid(early_warning.failing_risks(separable_df))
    np.testing.assert_allclose(risks.risk, risks.failed, atol=0.02)


def test_clustering_finds_four_profiles_when_most_scores_are_tied(cohort_of):
    score_ratios = [(0.8, 0.8)] * 30 + [(0.1, 0.1), (0.1, 0.9), (0.9, 0.1)]
    profiles = _to_pandas_by_sid(
        cluster_student_profiles(grade(cohort_of(**make_valid_students(score_ratios))))
    )
    assert profiles.profile_no.tolist() == [4] * 30 + [1, 2, 3]
    np.testing.assert_allclose(profiles.distance, 0, atol=1e-12)


def test_clustering_raises_when_not_converged(sample_results, monkeypatch):
    monkeypatch.setattr("markloom.models.profiles.MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_student_profiles(sample_results)


def test_clusters_are_compact_ordered_and_deterministic(results):
    grades = _to_pandas_by_sid(filter_graded(results))
    profiles = _to_pandas_by_sid(cluster_student_profiles(results))
    assert profiles.profile_no.equals(
        _to_pandas_by_sid(cluster_student_profiles(_reorder_rows(results))).profile_no
    )
    mean_scores = profiles.groupby("profile_no").final_score.mean()
    assert (
        list(mean_scores.index) == [1, 2, 3, 4] and mean_scores.is_monotonic_increasing
    )

    points = grades[STANDARD_COURSE.component_scores].clip(0, 1)
    centroids = points.groupby(profiles.profile_no).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        profiles.distance, distances[np.arange(len(points)), profiles.profile_no - 1]
    )
    assert (distances.argmin(axis=1) + 1 == profiles.profile_no).mean() >= 0.95
    quartiles = pd.qcut(grades.final_score.rank(method="first"), 4, labels=False)
    assert (profiles.distance**2).sum() <= (
        (points - points.groupby(quartiles).transform("mean")) ** 2
    ).sum().sum()
