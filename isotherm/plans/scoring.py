"""Queries that apply the pretrained model in the `model_terms` table without refitting it."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.jobs import scoring
from isotherm.models import evaluation, outlook
from isotherm.models.polynomial import Polynomial
from isotherm.operators.features import training_examples
from isotherm.sources.tables import Tables
from isotherm.workspace import make_temp_path


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next hour's temperature for the whole history."""
    tables = Tables(spark, data_dir)
    return scoring.score_history(_load_shipped_model(tables), tables["grid_history"])


def preview_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten scored rows of the history as a model sanity check."""
    return evaluation.preview(score_history(spark, data_dir))


def backfill_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill one-hour city forecasts, in Celsius, wherever there are enough observations."""
    tables = Tables(spark, data_dir)
    output = output_dir or make_temp_path(spark, "forecasts")
    return scoring.backfill(_load_shipped_model(tables), tables["observations"], output)


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's RMSE and R-squared on the history, per day and overall."""
    tables = Tables(spark, data_dir)
    examples = training_examples(tables["grid_history"])
    return evaluation.daily_metrics(_load_shipped_model(tables).score(examples))


def saved_model_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance as the error increase when each feature is held at its mean."""
    tables = Tables(spark, data_dir)
    examples = training_examples(tables["grid_history"])
    return evaluation.input_importance(_load_shipped_model(tables), examples)


def recursive_city_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each city's latest forecast to six hours by feeding predictions back as inputs."""
    tables = Tables(spark, data_dir)
    return outlook.city_outlooks(_load_shipped_model(tables), tables["observations"])


def error_growth_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recursive forecast error by lead time over the whole history."""
    tables = Tables(spark, data_dir)
    return outlook.error_by_lead_time(
        _load_shipped_model(tables), tables["grid_history"]
    )


def _load_shipped_model(tables: Tables) -> Polynomial:
    return Polynomial.from_table(tables["model_terms"])
