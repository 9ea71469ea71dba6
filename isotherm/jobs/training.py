"""Train models, evaluate them on held-out data, and save them with their reports.

`examples` is the output of `operators.features.training_examples`.
"""

import logging
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.clock import utc_day
from isotherm.functions.units import PLAUSIBLE_KELVIN
from isotherm.models import selection
from isotherm.models.evaluation import regression_metrics
from isotherm.models.mllib import fit_stages
from isotherm.models.polynomial import Polynomial
from isotherm.models.regression import FORECASTING_RIDGE, fit_polynomial
from isotherm.models.splits import (
    split_train_test,
    time_cutoff,
    with_random_split,
    with_time_split,
)
from isotherm.models.store import (
    export_model,
    load_model,
    save_forest,
    save_model,
    save_stages,
)
from isotherm.models.trees import Forest
from isotherm.operators.features import reading_inputs, training_examples
from isotherm.operators.grids import merge_grids
from isotherm.operators.history import find_gaps
from isotherm.operators.registry import station_box
from isotherm.schemas import (
    CITY_HOUR_KEY,
    EXTRA_COLUMN,
    HISTORY_KEY,
    LABEL_COLUMN,
    LAG_COLUMNS,
)
from isotherm.sources.tables import literal_table
from isotherm.sources.versions import save_snapshot
from isotherm.workspace import materialize

log = logging.getLogger(__name__)

MOISTURE_INPUTS = ("humidity", "tp")

_SCORED_COLUMNS = (*HISTORY_KEY, "split", "t2m", LABEL_COLUMN, "prediction")
_PROMOTION_SCHEMA = """
    cutoff_unix bigint, train_examples bigint, test_examples bigint, baseline_rmse double,
    saved_rmse double, new_rmse double, promoted boolean"""


def train(examples: DataFrame, model_location: str, **reports: DataFrame) -> DataFrame:
    """Fit the forecaster on a random 80/20 train/test split and save it with its test metrics.

    Returns every example with its split and the saved model's prediction.
    """
    examples = _split_at_random(examples)
    train_df, test_df = split_train_test(examples)
    model = fit_polynomial(train_df)
    metrics = _log_and_materialize(
        "test rows", regression_metrics(model.score(test_df))
    )
    export_model(
        examples.sparkSession, model, model_location, metrics=metrics, **reports
    )
    return (
        load_model(examples.sparkSession, model_location)
        .score(examples)
        .select(*_SCORED_COLUMNS)
    )


def tune(examples: DataFrame, model_location: str) -> DataFrame:
    """Cross-validate degree and penalty, save the best model, and return the tuning report."""
    model, report = selection.tune(_split_at_random(examples))
    _log_and_materialize("best setting", report.filter("is_best"))
    export_model(examples.sparkSession, model, model_location, tuning=report)
    return report


def export_models(
    examples: DataFrame, shipped_model: Polynomial, output_path: str
) -> DataFrame:
    """Export the shipped, default and tuned models as MLlib stages, one directory per model.

    Returns one row per example and `model`, with predictions from both the in-memory model and
    the reloaded export.
    """
    examples = _split_at_random(examples)
    models = {
        "shipped": shipped_model,
        "default": fit_polynomial(split_train_test(examples)[0]),
        "tuned": selection.tune(examples)[0],
    }
    comparisons = []
    for name, model in models.items():
        reloaded = PipelineModel.load(
            export_model(examples.sparkSession, model, f"{output_path}/{name}")
        )
        scored = reloaded.transform(examples).withColumnRenamed(
            "prediction", "exported_prediction"
        )
        scored = model.score(scored.select(*examples.columns, "exported_prediction"))
        comparisons.append(
            scored.select(
                F.lit(name).alias("model"), *_SCORED_COLUMNS, "exported_prediction"
            )
        )
    return reduce(DataFrame.union, comparisons)


def train_for_stations(
    messages: DataFrame, stations: DataFrame, model_location: str
) -> DataFrame:
    """Train on the grids covering the station registry and save their `history` with the model."""
    history = materialize(
        merge_grids(messages, box=station_box(stations)).drop(EXTRA_COLUMN)
    )
    gap_count, missing_hours = (
        find_gaps(history).agg(F.count("*"), F.sum("hours_missing")).first()
    )
    if gap_count:
        log.warning(
            "The history lacks %d point-hours in %d gaps; no example spans them",
            missing_hours,
            gap_count,
        )
    return train(
        training_examples(history, is_clean=True), model_location, history=history
    )


def train_with_mllib(examples: DataFrame, model_location: str) -> DataFrame:
    """Like `train`, but fit with MLlib, using the small ridge penalty its solver requires."""
    examples = _split_at_random(examples)
    train_df, test_df = split_train_test(examples)
    model = fit_stages(train_df, penalty=FORECASTING_RIDGE)
    metrics = _log_and_materialize(
        "test rows", regression_metrics(model.transform(test_df))
    )
    save_stages(examples.sparkSession, model, model_location, metrics=metrics)
    return model.transform(examples).select(*_SCORED_COLUMNS)


def train_forest(examples: DataFrame, model_location: str) -> DataFrame:
    """Fit a forest on a chronological 80/20 train/test split and save it with its test metrics."""
    examples = materialize(examples)
    examples = with_time_split(examples, time_cutoff(examples))
    train_df, test_df = split_train_test(examples)
    forest = Forest.fit(train_df)
    metrics = _log_and_materialize(
        "test rows", regression_metrics(forest.score(test_df))
    )
    save_forest(forest, model_location, metrics)
    return forest.score(examples).select(*_SCORED_COLUMNS)


def train_with_moisture(observations: DataFrame, model_location: str) -> DataFrame:
    """Fit models with and without humidity and precipitation, and save the extended model.

    Only live readings within the plausible temperature range are used.
    """
    temperature_columns = ("t2m", *LAG_COLUMNS, LABEL_COLUMN)
    min_kelvin, max_kelvin = PLAUSIBLE_KELVIN
    valid_df = reading_inputs(observations, *MOISTURE_INPUTS).filter(
        all_not_null(LABEL_COLUMN, *MOISTURE_INPUTS)
        & (F.least(*temperature_columns) >= min_kelvin)
        & (F.greatest(*temperature_columns) <= max_kelvin)
    )
    examples = with_random_split(materialize(valid_df), CITY_HOUR_KEY)
    base, extended = selection.fit_base_and_extended(
        split_train_test(examples)[0], MOISTURE_INPUTS
    )
    prediction_columns = ["prediction_base", "prediction_extended"]
    scored = extended.score(
        base.score(examples, prediction_columns[0]), prediction_columns[1]
    )
    scored = scored.select(
        *CITY_HOUR_KEY, "split", "t2m", LABEL_COLUMN, *prediction_columns
    )
    predictions_by_model = split_train_test(scored)[1].unpivot(
        ["t2m", LABEL_COLUMN], prediction_columns, "model", "prediction"
    )
    metrics = _log_and_materialize(
        "test rows", regression_metrics(predictions_by_model, "model")
    )
    save_model(observations.sparkSession, extended, model_location, metrics=metrics)
    return scored


def backtest(examples: DataFrame, output_path: str, days: int = 3) -> DataFrame:
    """Run a walk-forward backtest on the last `days` days; save daily metrics to `output_path`."""
    scored = selection.backtest(materialize(examples), days)
    scored = materialize(
        scored.select(*HISTORY_KEY, "train_examples", "t2m", LABEL_COLUMN, "prediction")
    )
    metrics = regression_metrics(scored, utc_day("date_unix").alias("utc_day"))
    save_snapshot(_log_and_materialize("test day", metrics), output_path)
    return scored


def transfer_to_stations(
    examples: DataFrame, observations: DataFrame, output_path: str
) -> DataFrame:
    """Train on grid data, forecast station readings, and save per-city metrics to `output_path`."""
    model = fit_polynomial(examples, penalty=FORECASTING_RIDGE)
    scored = model.score(
        reading_inputs(observations).filter(all_not_null(LABEL_COLUMN))
    )
    scored = materialize(
        scored.select(*CITY_HOUR_KEY, "t2m", LABEL_COLUMN, "prediction")
    )
    save_snapshot(regression_metrics(scored, "city"), output_path)
    return scored.withColumnRenamed(LABEL_COLUMN, "observed_next")


def retrain_and_promote(examples: DataFrame, model_location: str) -> DataFrame:
    """Train a candidate and promote it only if its test RMSE is lower than the current model's.

    Uses a chronological 80/20 train/test split and returns the promotion report. The candidate is
    always saved to `model_location/candidates` with its test predictions and that report.
    """
    spark = examples.sparkSession
    examples = materialize(examples)
    cutoff = time_cutoff(examples)
    train_df, test_df = split_train_test(with_time_split(examples, cutoff))
    candidate = fit_polynomial(train_df, penalty=FORECASTING_RIDGE)
    predictions = materialize(candidate.score(test_df).select(*_SCORED_COLUMNS))

    candidate_metrics = regression_metrics(predictions).first()
    current_metrics = regression_metrics(
        load_model(spark, model_location).score(test_df)
    ).first()
    promoted = (
        candidate_metrics.examples > 0 and candidate_metrics.rmse < current_metrics.rmse
    )
    report_row = (
        cutoff,
        train_df.count(),
        candidate_metrics.examples,
        candidate_metrics.baseline_rmse,
        current_metrics.rmse,
        candidate_metrics.rmse,
        promoted,
    )
    report = _log_and_materialize(
        "retraining", literal_table(spark, [report_row], _PROMOTION_SCHEMA)
    )
    save_model(
        spark,
        candidate,
        f"{model_location}/candidates",
        predictions=predictions,
        metrics=report,
    )
    if promoted:
        save_model(spark, candidate, model_location, metrics=report)
    return report


def _split_at_random(examples: DataFrame) -> DataFrame:
    return with_random_split(materialize(examples), HISTORY_KEY)


def _log_and_materialize(title: str, summary: DataFrame) -> DataFrame:
    """Collect and log a small summary, and return it as a literal table to avoid recomputation."""
    rows = summary.collect()
    for row in rows:
        values = row.asDict()
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in values.items()),
        )
        if values.get("examples") == 0:
            log.warning("No example was held out, so the model's accuracy is unknown")
    return literal_table(summary.sparkSession, rows, summary.schema)
