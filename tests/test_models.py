"""Tests for model fitting and scoring, compared with NumPy on the raw rows and with MLlib."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from isotherm.functions.clock import DAY, HOUR
from isotherm.models import calibration, mllib, moments, selection, splits, store, zones
from isotherm.models.polynomial import Polynomial, Term, polynomial_terms
from isotherm.models.regression import (
    NormalEquations,
    Penalty,
    fit_polynomial,
    compute_fit_metrics,
)
from isotherm.operators.features import INPUTS, training_examples
from isotherm.schemas import HISTORY_KEY, LABEL_COLUMN
from isotherm.sources.tables import literal_table
from isotherm.workspace import materialize
from tests.support import (
    assert_same_rows,
    build_design_matrix,
    to_pandas,
    predict,
    rmse,
    collect_sorted_tuples,
)

TOY_INPUTS = ("t2m", "msl", "tcc")


@pytest.fixture(scope="module")
def toy() -> pd.DataFrame:
    """Generate synthetic examples from a known quadratic with small Gaussian noise."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(0.5, 1, (600, 3)), columns=TOY_INPUTS)
    signal = 4 + 2 * pdf.t2m - pdf.t2m * pdf.msl + 0.5 * pdf.tcc**2
    keys = {"date_unix": pdf.index * 3600, "latitude": 1.0, "longitude": 2.0}
    return pdf.assign(
        **keys, planted=signal, **{LABEL_COLUMN: signal + rng.normal(0, 0.3, len(pdf))}
    )


def test_polynomial_expansion_order_and_size():
    assert polynomial_terms("xy", 2) == [
        ("x",),
        ("x", "x"),
        ("y",),
        ("x", "y"),
        ("y", "y"),
    ]
    assert [len(polynomial_terms(INPUTS, degree)) for degree in (2, 3)] == [189, 1329]


def test_moments_tree_aggregation_is_numerically_stable_with_large_means(
    spark, toy, monkeypatch
):
    monkeypatch.setattr(moments, "FAN_IN", 2)
    pdf = toy.assign(t2m=toy.t2m + 1e7, tcc=0.1)
    terms = polynomial_terms(TOY_INPUTS, 2)
    group_moments = moments.compute_moments(
        spark.createDataFrame(pdf).repartition(5), terms, F.col("msl") > 0
    )
    for key, group in pdf.groupby((pdf.msl > 0).astype(int)):
        design = build_design_matrix(group, terms)
        assert group_moments[key].count == len(group)
        np.testing.assert_allclose(
            group_moments[key].mean, design.mean(axis=0), rtol=1e-12
        )
        np.testing.assert_allclose(
            group_moments[key].scatter[:5, :5],
            np.cov(design.T)[:5, :5] * (len(design) - 1),
            rtol=1e-6,
        )
        assert group_moments[key].std_dev[terms.index(("tcc", "tcc"))] == 0


def test_fit_recovers_known_function_with_constant_and_collinear_features(spark, toy):
    pdf = toy.assign(**{LABEL_COLUMN: toy.planted}, sp=2 * toy.msl)
    model = fit_polynomial(
        spark.createDataFrame(pdf[:400]), (*TOY_INPUTS, "sp", "latitude")
    )
    scored = to_pandas(model.score(spark.createDataFrame(pdf[400:])))
    np.testing.assert_allclose(scored.prediction, scored.planted, atol=1e-8)


@pytest.mark.parametrize(
    "penalty", [Penalty(), Penalty(0.3, 0), Penalty(0.3, 0.5), Penalty(0.1, 1)]
)
def test_regularization_matches_mllib(spark, toy, penalty):
    terms = polynomial_terms(TOY_INPUTS, 2)
    sample_moments = moments.Moments.of(
        build_design_matrix(toy, [*terms, (LABEL_COLUMN,)]).T
    )
    model = NormalEquations(terms, sample_moments).solve(penalty)
    mllib_model = mllib.as_polynomial(
        mllib.fit_stages(spark.createDataFrame(toy), TOY_INPUTS, 2, penalty)
    )
    np.testing.assert_allclose(
        [term[1:] for term in model.terms],
        [term[1:] for term in mllib_model.terms],
        atol=2e-3,
    )
    assert compute_fit_metrics(model, sample_moments)[0] == pytest.approx(
        rmse(predict(model, toy) - toy[LABEL_COLUMN])
    )


@pytest.mark.parametrize("rows", [4, 600])
def test_regularized_fits_are_optimal_with_collinear_terms_and_few_rows(toy, rows):
    examples = toy.assign(sp=toy.msl, ssrd=toy.t2m + 1e4)[:rows]
    terms = polynomial_terms((*TOY_INPUTS, "sp", "ssrd"), 3)
    design = build_design_matrix(examples, terms)
    labels = examples[LABEL_COLUMN].to_numpy()
    equations = NormalEquations(
        terms, moments.Moments.of(np.vstack([design.T, labels]))
    )
    standardized = (design - design.mean(axis=0)) / design.std(axis=0)
    for reg_param, l1_ratio in selection.PENALTIES:
        model = equations.solve(Penalty(reg_param, l1_ratio))
        weights = np.array(
            [model.weights.get(factors, 0) for factors in terms]
        ) * design.std(axis=0)
        neg_gradient = standardized.T @ (labels - predict(model, examples)) / rows
        neg_gradient -= reg_param * (1 - l1_ratio) / labels.std() * weights
        assert np.abs(neg_gradient).max() <= reg_param * l1_ratio + 1e-8
        np.testing.assert_allclose(
            neg_gradient * np.sign(weights),
            reg_param * l1_ratio * (weights != 0),
            atol=1e-8,
        )


def test_loaded_mllib_model_with_source_column_names_preserves_predictions(
    spark, toy, tmp_path
):
    df = spark.createDataFrame(toy.rename(columns={"t2m": "2t"}))
    pipeline_model = mllib.fit_stages(df, ("2t", "msl", "tcc"), degree=3)
    pipeline_model.save(str(tmp_path / "model"))
    expected = to_pandas(pipeline_model.transform(df).select("prediction")).prediction
    np.testing.assert_allclose(
        predict(store.load_model(spark, str(tmp_path / "model")), toy), expected
    )


@pytest.mark.parametrize("degree", [2, 3])
def test_saved_model_predictions_match_reference_implementation(
    spark, tmp_path, degree
):
    rng = np.random.default_rng(degree)
    terms = [
        Term(factors, rng.integers(0, 4) / 2, rng.normal())
        for factors in [(), *polynomial_terms(INPUTS, degree)]
    ]
    store.save_model(spark, Polynomial(tuple(terms)), str(tmp_path))
    model = store.load_model(spark, str(tmp_path))
    assert list(model.terms) == terms
    pdf = pd.DataFrame(rng.normal(size=(20, len(INPUTS))), columns=INPUTS)
    pdf.loc[3, "msl"] = None
    predictions = model.score(
        spark.createDataFrame(pdf).replace(float("nan"), None)
    ).toArrow()["prediction"]
    assert predictions.null_count == 1
    np.testing.assert_allclose(predictions.to_numpy(), predict(model, pdf))


def test_failed_save_preserves_previous_model(spark, tmp_path):
    old_model, new_model = (
        Polynomial((Term((), 1.0, intercept),)) for intercept in (1.0, 2.0)
    )
    store.save_model(spark, old_model, str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        store.save_model(
            spark,
            new_model,
            str(tmp_path),
            metrics=spark.range(1).filter("raise_error('disk full')::boolean"),
        )
    assert store.load_model(spark, str(tmp_path)) == old_model
    store.save_model(spark, new_model, str(tmp_path))
    assert store.load_model(spark, str(tmp_path)) == new_model


def test_training_raises_on_empty_input(spark, toy):
    with pytest.raises(ValueError, match="no examples"):
        fit_polynomial(spark.createDataFrame(toy).limit(0), TOY_INPUTS)


def test_random_split_depends_only_on_keys(spark):
    df = spark.range(20_000)
    original_rows, repartitioned_rows = (
        collect_sorted_tuples(splits.with_random_split(input_df, ["id"]))
        for input_df in (df, df.repartition(3))
    )
    assert original_rows == repartitioned_rows
    assert np.mean([split == "train" for _, split in original_rows]) == pytest.approx(
        0.8, abs=0.01
    )


@pytest.mark.parametrize(
    ("times", "cutoff"),
    [
        ([7], 7),
        ([1, 2, 3, 4, 5], 4),
        ([1, 1, 1, 1, 2, 3], 2),
        (range(1, 16), 12),
        ([], None),
    ],
)
def test_time_cutoff_is_first_hour_reaching_train_fraction(spark, times, cutoff):
    assert (
        splits.time_cutoff(
            literal_table(spark, [(time,) for time in times], "date_unix bigint")
        )
        == cutoff
    )


def test_cross_validation_matches_per_fold_fits_and_ignores_test_rows(spark, toy):
    examples_df = splits.with_random_split(spark.createDataFrame(toy), HISTORY_KEY)
    fold_col = F.floor(splits.random_fraction(HISTORY_KEY, splits.SEED + 1) * 3)
    train = to_pandas(
        splits.split_train_test(examples_df)[0].withColumn("fold", fold_col)
    )

    def compute_fold_rmse(degree: int, holdout_fold: int) -> float:
        design = build_design_matrix(train, [(), *polynomial_terms(TOY_INPUTS, degree)])
        is_holdout = train.fold == holdout_fold
        weights = np.linalg.lstsq(
            design[~is_holdout], train[LABEL_COLUMN][~is_holdout]
        )[0]
        return rmse(design[is_holdout] @ weights - train[LABEL_COLUMN][is_holdout])

    corrupted_df = examples_df.withColumn(
        LABEL_COLUMN,
        F.when(F.col("split") == "test", 99.0).otherwise(F.col(LABEL_COLUMN)),
    )
    model, report = selection.tune(
        corrupted_df, TOY_INPUTS, degrees=(1, 2), penalties=[Penalty()]
    )
    report = to_pandas(report)
    expected = [
        np.mean([compute_fold_rmse(degree, fold) for fold in range(3)])
        for degree in (1, 2)
    ]
    np.testing.assert_allclose(report.cv_rmse, expected)
    assert list(report.is_best) == [False, True]
    assert report.train_rmse[1] == pytest.approx(
        rmse(predict(model, train) - train[LABEL_COLUMN])
    )


def test_unregularized_fit_matches_least_squares_rmse(tiny):
    examples_df = materialize(training_examples(tiny["grid_history"]))
    pdf = to_pandas(examples_df)
    design = build_design_matrix(
        (pdf - pdf.mean()) / pdf.std(), [(), *polynomial_terms(INPUTS, 2)]
    )
    ols_rmse = rmse(
        design @ np.linalg.lstsq(design, pdf[LABEL_COLUMN])[0] - pdf[LABEL_COLUMN]
    )
    assert (
        rmse(predict(fit_polynomial(examples_df), pdf) - pdf[LABEL_COLUMN])
        < 1.02 * ols_rmse
    )


def test_scoring_rejects_unknown_feature(spark):
    with pytest.raises(ValueError, match="not inputs: fog"):
        Polynomial((Term(("id", "fog"), 1.0, 1.0),)).score(spark.range(1))


def test_backtest_does_not_leak_future_labels(tiny):
    examples_df = materialize(training_examples(tiny["grid_history"]))
    last_day_start = examples_df.agg(F.max("date_unix")).first()[0] // DAY * DAY
    is_label_known = F.col("date_unix") + HOUR < last_day_start
    corrupted_df = examples_df.withColumn(
        LABEL_COLUMN, F.when(is_label_known, F.col(LABEL_COLUMN)).otherwise(0.0)
    )
    expected_df, actual_df = (
        selection.backtest(df).drop(LABEL_COLUMN) for df in (examples_df, corrupted_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_huber_regression_is_optimal_with_mixed_temperature_units(spark):
    rng = np.random.default_rng(1)
    pairs = pd.DataFrame({"city": rng.integers(0, 100, 6000).astype(str)})
    pairs["grid_t2m"] = rng.normal(280, 3, len(pairs))
    pairs["t2m"] = rng.normal(pairs.grid_t2m, 5) - 273.15 * rng.integers(
        0, 2, len(pairs)
    )
    fitted = pairs.merge(
        to_pandas(calibration.fit_huber_lines(spark.createDataFrame(pairs)))
    )
    x = fitted.grid_t2m - fitted.grid_mean
    clipped_residuals = (fitted.t2m - fitted.level_t2m - fitted.slope * x).clip(-1, 1)
    gradients = (
        pd.concat([clipped_residuals, clipped_residuals * x], axis=1)
        .groupby(fitted.city)
        .mean()
    )
    np.testing.assert_allclose(gradients, np.zeros((100, 2)), atol=1e-9)


def test_huber_regression_is_robust_to_outliers_and_skips_short_series(spark):
    rng = np.random.default_rng(0)
    grid_t2m = rng.normal(280, 3, 200)
    station_t2m = (
        1.1 * grid_t2m - 27 + rng.normal(0, 0.2, 200) - 273 * (np.arange(200) % 50 == 0)
    )
    pairs = pd.DataFrame(
        {
            "city": ["long"] * 120 + ["short"] * 60 + ["few"] * 20,
            "grid_t2m": grid_t2m,
            "t2m": station_t2m,
        }
    )
    fits = collect_sorted_tuples(
        calibration.fit_huber_lines(spark.createDataFrame(pairs))
    )
    assert [row[:2] for row in fits] == [("long", 120), ("short", 60)]
    np.testing.assert_allclose([row[4] for row in fits], 1.1, atol=0.03)
    with pytest.raises(ArithmeticError, match="did not converge"):
        calibration.fit_huber_lines(spark.createDataFrame(pairs), max_passes=1)


def test_huber_regression_converges_quickly_on_long_mixed_unit_series(as_if_large):
    rng = np.random.default_rng(2)
    x = rng.normal(280, 3, 100_002)
    y = rng.normal(x, 5) - 273.15 * (np.arange(len(x)) % 2)
    pairs_df = as_if_large.createDataFrame(
        pd.DataFrame({"city": "long", "grid_t2m": x, "t2m": y})
    )
    fit = calibration.fit_huber_lines(pairs_df, max_passes=25).first()
    clipped_residuals = (y - fit.level_t2m - fit.slope * (x - x.mean())).clip(-1, 1)
    assert [
        clipped_residuals.mean(),
        (clipped_residuals * (x - x.mean())).mean(),
    ] == pytest.approx([0, 0], abs=1e-9)


@pytest.mark.parametrize(
    ("levels", "expected"), [([], []), ([5, 5], [1, 1]), ([9, 5, 9, 9], [2, 1, 2, 2])]
)
def test_zone_count_does_not_exceed_distinct_profile_count(spark, levels, expected):
    rows = [(index, 0, [level] * 24) for index, level in enumerate(levels)]
    assignments_df, _ = zones.climate_zones(
        literal_table(
            spark, rows, "latitude double, longitude double, profile array<double>"
        )
    )
    assert [row[3] for row in collect_sorted_tuples(assignments_df)] == expected
