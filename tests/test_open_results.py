"""Checks for queries with no SQL reference: holdout accuracy, optimality and error bounds."""

import inspect

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from isotherm.models.store import load_forest, load_model, load_report, model_versions
from isotherm.operators.features import INPUTS, training_examples
from isotherm.plans import catalog, sql
from isotherm.schemas import (
    CITY_HOUR_KEY,
    HISTORY_KEY,
    LABEL_COLUMN,
    LAG_COLUMNS,
    POINT_COLUMNS,
)
from isotherm.sources.versions import load_snapshot
from tests.support import assert_same_rows, to_pandas, predict, rmse, step

QUERIES = catalog()
KEY = list(HISTORY_KEY)
CHECKS = {}

# Queries whose checks hold on any dataset. The others require data with a learnable signal.
EDGE_CASE_QUERIES = []


def register_check(query_name: str, awkward: bool = False):
    def register(check):
        CHECKS[query_name] = check
        EDGE_CASE_QUERIES.extend([query_name] * awkward)
        return check

    return register


def run_check(tables, query_name: str, output: str) -> None:
    writes_output = "output_dir" in inspect.signature(QUERIES[query_name]).parameters
    result = to_pandas(
        QUERIES[query_name](tables.spark, tables.folder, *[output] * writes_output)
    )
    assert len(result)
    CHECKS[query_name](result, tables, output)


def load_examples(tables) -> pd.DataFrame:
    return step(tables, "history_inputs").dropna()


def load_saved_model(tables):
    return load_model(tables.spark, tables.location("model_terms"))


def compute_rmse_with_baseline(
    pdf: pd.DataFrame, prediction_col: str = "prediction"
) -> tuple[float, float]:
    """Return the RMSE of the predictions and of the persistence (no-change) baseline."""
    assert np.isfinite(pdf[prediction_col]).all()
    return rmse(pdf[prediction_col] - pdf[LABEL_COLUMN]), rmse(
        pdf.t2m - pdf[LABEL_COLUMN]
    )


def assert_same_examples(
    result: pd.DataFrame, expected: pd.DataFrame, key_cols=KEY
) -> None:
    columns = [*key_cols, "t2m", LABEL_COLUMN]
    assert_same_rows(result[columns], expected[columns])


def assert_random_split(result: pd.DataFrame) -> None:
    assert abs((result.split == "train").mean() - 0.8) <= 4 * np.sqrt(
        0.16 / len(result)
    )


def assert_quantiles(
    result, groups, key_cols, count_col, probabilities, relative_error
) -> None:
    assert len(result) == groups.ngroups
    for row in result.to_dict("records"):
        values = np.sort(groups.get_group(tuple(row[key] for key in key_cols)))
        assert row[count_col] == len(values)
        for column, probability in probabilities.items():
            ranks = np.flatnonzero(values == row[column]) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= relative_error * len(values) + 1
            )


def forecast_recursively(model, initial_state: pd.DataFrame):
    state = initial_state.copy()
    for lead in range(1, 7):
        prediction = predict(model, state)
        yield lead, prediction
        state[list(LAG_COLUMNS)] = state[["t2m", *LAG_COLUMNS[:-1]]].to_numpy()
        state["t2m"], state["date_unix"] = prediction, state.date_unix + 3600
        for cycle, period in (("day", 86400), ("year", 31536000)):
            state[f"time_of_{cycle}"] = state.date_unix % period
            phasor = np.exp(2j * np.pi * (state.date_unix % period) / period).to_numpy()
            state[f"sine_{cycle}"], state[f"cosine_{cycle}"] = phasor.imag, phasor.real


@register_check("train_forecaster")
def forecaster_halves_the_error_and_is_saved(result, tables, output):
    examples = load_examples(tables)
    assert_same_examples(result, examples)
    assert_random_split(result)
    train = result[result.split == "train"]
    test = result[result.split == "test"]
    assert abs((train.prediction - train[LABEL_COLUMN]).mean()) < 1e-4
    assert (
        compute_rmse_with_baseline(test)[0] <= compute_rmse_with_baseline(test)[1] / 2
    )
    assert load_report(tables.spark, output, "metrics").first().rmse == pytest.approx(
        compute_rmse_with_baseline(test)[0]
    )
    scored = examples.merge(result[[*KEY, "prediction"]])
    np.testing.assert_allclose(
        predict(load_model(tables.spark, output), scored), scored.prediction
    )


@register_check("train_mllib_forecaster")
def mllib_forecaster_halves_the_error_and_is_saved(result, tables, output):
    model_rmse, baseline_rmse = compute_rmse_with_baseline(
        result[result.split == "test"]
    )
    assert model_rmse <= baseline_rmse / 2
    scored = load_examples(tables).merge(result[[*KEY, "prediction"]], how="outer")
    np.testing.assert_allclose(
        predict(load_model(tables.spark, output), scored), scored.prediction
    )


@register_check("tune_forecaster")
def the_best_of_18_settings_is_saved(result, tables, output):
    examples = load_examples(tables)
    assert (
        len(result.drop_duplicates(["degree", "reg_param", "elastic_net"]))
        == len(result)
        == 18
    )
    assert set(result.examples) == {len(examples)}
    [best] = result[result.is_best].itertuples()
    assert best.cv_rmse == result.cv_rmse.min() and result.test_rmse.count() == 1
    assert best.test_rmse <= compute_rmse_with_baseline(examples, "t2m")[0] / 2
    overall_rmse = rmse(
        predict(load_model(tables.spark, output), examples) - examples[LABEL_COLUMN]
    )
    assert (
        min(best.train_rmse, best.test_rmse)
        <= overall_rmse
        <= max(best.train_rmse, best.test_rmse)
    )


@register_check("train_from_grids")
def a_model_from_grids_stays_in_the_box_and_beats_no_change(result, tables, output):
    stations = to_pandas(tables["stations"]).dropna(subset=list(POINT_COLUMNS))
    history = step(tables, "converted")
    for axis in POINT_COLUMNS:
        history = history[
            history[axis].between(
                np.floor(stations[axis].min() * 4) / 4,
                np.ceil(stations[axis].max() * 4) / 4,
            )
        ]
    saved_history_df = load_report(tables.spark, output, "history")
    assert_same_rows(saved_history_df, history)
    assert_same_examples(result, to_pandas(training_examples(saved_history_df)))
    assert_random_split(result)
    model_rmse, baseline_rmse = compute_rmse_with_baseline(
        result[result.split == "test"]
    )
    assert model_rmse < baseline_rmse


@register_check("train_tree_forecaster")
def the_forest_beats_no_change_on_later_hours(result, tables, output):
    assert_same_examples(result, load_examples(tables))
    cutoff = np.quantile(result.date_unix, 0.8, method="inverted_cdf")
    assert ((result.split == "train") == (result.date_unix <= cutoff)).all()
    model_rmse, baseline_rmse = compute_rmse_with_baseline(
        result[result.split == "test"]
    )
    assert model_rmse < baseline_rmse / 2
    rescored_df = load_forest(tables.spark, output).score(
        training_examples(tables["grid_history"])
    )
    assert_same_rows(
        rescored_df.select(*KEY, "prediction"), result[[*KEY, "prediction"]]
    )


@register_check("train_with_humidity_and_rain")
def both_station_models_beat_no_change(result, tables, output):
    readings = step(tables, "reading_inputs").dropna()
    temperatures = readings[["t2m", *LAG_COLUMNS, LABEL_COLUMN]]
    assert_same_examples(
        result,
        readings[((temperatures >= 180) & (temperatures <= 340)).all(axis=1)],
        CITY_HOUR_KEY,
    )
    assert_random_split(result)
    test = result[result.split == "test"]
    median_abs_errors = (
        test[["prediction_base", "prediction_extended", "t2m"]]
        .sub(test[LABEL_COLUMN], axis=0)
        .abs()
        .median()
    )
    assert median_abs_errors.idxmax() == "t2m"
    assert load_model(tables.spark, output).inputs == [*INPUTS, "humidity", "tp"]
    for row in load_report(tables.spark, output, "metrics").collect():
        assert row.rmse == pytest.approx(compute_rmse_with_baseline(test, row.model)[0])


@register_check("backtest_by_day")
def each_backtest_day_learns_only_from_its_past(result, tables, output):
    examples = load_examples(tables)
    days = np.unique(examples.date_unix // 86400)[-3:]
    assert_same_examples(result, examples[examples.date_unix >= days[0] * 86400])
    for day, group in result.groupby(result.date_unix // 86400):
        assert set(group.train_examples) == {
            (examples.date_unix + 3600 < day * 86400).sum()
        }
    assert compute_rmse_with_baseline(result)[0] < compute_rmse_with_baseline(result)[1]
    assert load_snapshot(tables.spark, output).count() == 3


@register_check("transfer_to_stations")
def the_grid_model_beats_no_change_at_stations(result, tables, output):
    result = result.rename(columns={"observed_next": LABEL_COLUMN})
    assert_same_examples(
        result,
        step(tables, "reading_inputs").dropna(subset=LABEL_COLUMN),
        CITY_HOUR_KEY,
    )
    assert (result.prediction - result[LABEL_COLUMN]).abs().median() < (
        result.t2m - result[LABEL_COLUMN]
    ).abs().median()
    assert load_snapshot(tables.spark, output).count() == result.city.nunique()


@register_check("retrain_and_promote")
def only_a_better_model_becomes_current(result, tables, output):
    [evaluation] = result.itertuples()
    predictions = to_pandas(
        load_report(tables.spark, f"{output}/candidates", "predictions")
    )
    assert len(predictions) == evaluation.test_examples <= evaluation.train_examples / 4
    assert predictions.date_unix.min() > evaluation.cutoff_unix
    assert compute_rmse_with_baseline(predictions) == pytest.approx(
        (evaluation.new_rmse, evaluation.baseline_rmse)
    )
    assert evaluation.promoted == (evaluation.new_rmse < evaluation.saved_rmse)
    assert model_versions(tables.spark, output).latest() == 1 + evaluation.promoted
    assert (
        load_model(tables.spark, output) != load_saved_model(tables)
    ) == evaluation.promoted


@register_check("train_model_per_point", awkward=True)
def local_models_equal_least_squares_on_their_own_rows(result, tables, output):
    expected = []
    for point, group in step(tables, "history").groupby(list(POINT_COLUMNS)):
        series = group.set_index("date_unix").t2m
        shifted = [
            series.reindex(series.index - lag * 3600).to_numpy()
            for lag in (0, 1, 2, 3, -1)
        ]
        examples = pd.DataFrame(np.column_stack(shifted)).dropna().to_numpy()
        if len(examples) >= 24:
            mean = examples.mean(axis=0)
            weights = np.linalg.lstsq(
                (examples - mean)[:, :4], (examples - mean)[:, 4]
            )[0]
            intercept = mean[4] - mean[:4] @ weights
            train_rmse = rmse(intercept + examples[:, :4] @ weights - examples[:, 4])
            expected.append((*point, len(examples), intercept, *weights, train_rmse))
    assert_same_rows(
        result, pd.DataFrame(expected, columns=result.columns), tolerance=1e-8
    )
    assert_same_rows(load_snapshot(tables.spark, output), result)


@register_check("robust_city_calibration", awkward=True)
def calibration_lines_have_no_gradient_left(result, tables, _output):
    readings = step(tables, "readings")
    snapped_readings = readings.assign(
        date_unix=readings.hour_unix,
        **{a: np.floor(4 * readings[a] + 0.5) / 4 for a in POINT_COLUMNS},
    )
    pairs = snapped_readings.merge(
        step(tables, "history").dropna(subset="t2m"), on=KEY, suffixes=("", "_grid")
    )
    pairs_by_city = {
        city: group
        for city, group in pairs.groupby("city")
        if len(group) >= 24 and group.t2m_grid.nunique() > 1
    }
    assert sorted(result.city) == sorted(pairs_by_city)
    for fit in result.itertuples():
        city_pairs = pairs_by_city[fit.city]
        assert (fit.pairs, fit.grid_mean) == pytest.approx(
            (len(city_pairs), city_pairs.t2m_grid.mean()), rel=1e-12
        )
        x = city_pairs.t2m_grid - fit.grid_mean
        clipped_residuals = (city_pairs.t2m - fit.level_t2m - fit.slope * x).clip(-1, 1)
        assert (
            clipped_residuals.mean(),
            (clipped_residuals * x).mean(),
        ) == pytest.approx((0, 0), abs=1e-9)


@register_check("cluster_climate_zones", awkward=True)
def zones_are_a_repeatable_fixed_point_of_k_means(result, tables, output):
    history = step(tables, "history")
    profiles = (
        history.groupby([*POINT_COLUMNS, history.moment.dt.hour])
        .t2m.mean()
        .unstack()
        .dropna()
    )
    assignments = result.set_index(list(POINT_COLUMNS)).loc[profiles.index]
    centroids = profiles.groupby(assignments.zone).mean()
    assert len(result) == len(profiles) and list(centroids.index) == [1, 2, 3, 4]
    assert centroids.mean(axis=1).is_monotonic_increasing
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(assignments.distance, distances.min(axis=1), atol=1e-9)
    np.testing.assert_allclose(assignments.mean_t2m, profiles.mean(axis=1))
    saved_zones = to_pandas(load_snapshot(tables.spark, output)).sort_values("zone")
    np.testing.assert_allclose(np.stack(saved_zones.mean_profile), centroids)
    assert_same_rows(
        QUERIES["cluster_climate_zones"](tables.spark, tables.folder), result
    )


@register_check("saved_model_input_importance", awkward=True)
def importance_equals_rescoring_with_each_input_held(result, tables, _output):
    examples = load_examples(tables)
    model = load_saved_model(tables)

    def compute_rmse(**overrides: float) -> float:
        return rmse(
            predict(model, examples.assign(**overrides)) - examples[LABEL_COLUMN]
        )

    expected = [
        (feature, mean, compute_rmse(**{feature: mean}), compute_rmse())
        for feature, mean in examples[list(INPUTS)].mean().items()
    ]
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


@register_check("recursive_city_outlook", awkward=True)
def outlooks_equal_stepwise_scoring(result, tables, _output):
    initial_state = (
        step(tables, "reading_inputs").sort_values("date_unix").groupby("city").tail(1)
    )
    expected = [
        initial_state[["city"]].assign(
            lead_hours=np.int32(lead),
            valid_unix=initial_state.date_unix + 3600 * lead,
            forecast_t2m=prediction,
        )
        for lead, prediction in forecast_recursively(
            load_saved_model(tables), initial_state
        )
    ]
    assert_same_rows(result, pd.concat(expected))


@register_check("error_growth_by_horizon", awkward=True)
def error_growth_equals_stepwise_scoring(result, tables, _output):
    initial_state = step(tables, "history_inputs")
    observations = step(tables, "history")[[*KEY, "t2m"]].dropna()
    expected = []
    for lead, prediction in forecast_recursively(
        load_saved_model(tables), initial_state
    ):
        forecasts = initial_state[[*KEY, "t2m"]].assign(
            date_unix=initial_state.date_unix + 3600 * lead, prediction=prediction
        )
        pairs = forecasts.merge(observations.rename(columns={"t2m": LABEL_COLUMN}))
        expected.append(
            (
                lead,
                len(pairs),
                (pairs.prediction - pairs[LABEL_COLUMN]).mean(),
                *compute_rmse_with_baseline(pairs),
            )
        )
    assert_same_rows(
        result,
        pd.DataFrame(expected, columns=result.columns).astype({"lead_hours": "int32"}),
    )


@register_check("temperature_quantiles", awkward=True)
def temperature_quantiles_are_within_their_rank_error(result, tables, _output):
    history = step(tables, "history").dropna(subset="t2m")
    groups = history.t2m.groupby(
        [
            np.floor(history.latitude),
            np.floor(history.longitude),
            history.moment.dt.month,
        ]
    )
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    assert_quantiles(
        result,
        groups,
        ["cell_south", "cell_west", "month_of_year"],
        "samples",
        probabilities,
        0.002,
    )


@register_check("forecast_error_quantiles", awkward=True)
def error_quantiles_are_within_their_rank_error(result, tables, _output):
    verified_forecasts = step(tables, "verified")
    groups = verified_forecasts.error.groupby(
        [verified_forecasts.hour_unix % 86400 // 3600]
    )
    assert_quantiles(
        result,
        groups,
        ["utc_hour"],
        "pairs",
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
        0.01,
    )


@register_check("delivery_delay_quantiles", awkward=True)
def delay_quantiles_are_within_their_rank_error(result, tables, _output):
    records = step(tables, "records").dropna(subset="date_unix")
    groups = (
        records.received_at.astype("int64") // 10**6 - records.date_unix
    ).groupby([records.moment.dt.date])
    assert_quantiles(
        result,
        groups,
        ["utc_day"],
        "records",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        0.001,
    )
    assert dict(zip(result.utc_day, result.max_delay)) == groups.max().to_dict()


@register_check("active_network_estimate", awkward=True)
def network_estimates_are_close_to_the_true_counts(result, tables, _output):
    records = step(tables, "records").dropna(subset="date_unix")
    assert sorted(result.utc_day) == sorted(set(records.moment.dt.date))
    for row in result.itertuples():
        age_days = (pd.Timestamp(row.utc_day) - records.moment.dt.normalize()).dt.days
        day_records = records[age_days == 0]
        week_records = records[age_days.between(0, 6)]
        exact_counts = (
            day_records.city.nunique(),
            day_records.groupby(list(POINT_COLUMNS)).ngroups,
            week_records.city.nunique(),
        )
        assert row.records == len(day_records)
        assert (row.cities, row.positions, row.cities_7d) == pytest.approx(
            exact_counts, rel=0.02
        )


@register_check("export_portable_models")
def exports_predict_like_their_models(result, tables, output):
    assert (result.prediction - result.exported_prediction).abs().max() < 1e-4
    assert sorted(result.model.unique()) == ["default", "shipped", "tuned"]
    for model_name, group in result.groupby("model"):
        assert_same_examples(group, load_examples(tables))
        model_rmse, baseline_rmse = compute_rmse_with_baseline(
            group[group.split == "test"]
        )
        assert model_name == "shipped" or model_rmse <= baseline_rmse / 2
    exported_model = load_model(tables.spark, f"{output}/shipped/version=1/mllib")
    examples = load_examples(tables)
    assert predict(exported_model, examples) == pytest.approx(
        predict(load_saved_model(tables), examples)
    )


@pytest.mark.parametrize(
    "name", ["train_forecaster", "tune_forecaster", "train_mllib_forecaster"]
)
def test_saved_model_loads_and_scores_with_plain_mllib(tiny, tmp_path, name):
    QUERIES[name](tiny.spark, tiny.folder, str(tmp_path))
    pipeline_model = PipelineModel.load(f"{tmp_path}/version=1/mllib")
    scored = pipeline_model.transform(training_examples(tiny["grid_history"]))
    scored = to_pandas(scored.select(*INPUTS, "prediction"))
    expected = predict(load_model(tiny.spark, str(tmp_path)), scored)
    np.testing.assert_allclose(scored.prediction, expected, atol=1e-4)
