"""Queries that prepare examples and train models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.jobs import training
from isotherm.models import splits, zones
from isotherm.models.local import fit_per_point
from isotherm.models.regression import term_scales
from isotherm.models.store import load_model, model_versions, save_model
from isotherm.operators.drift import input_drift
from isotherm.operators.features import supervised_frame, training_examples
from isotherm.operators.grids import merge_grids
from isotherm.operators.history import merge_history
from isotherm.sources.tables import Tables
from isotherm.sources.versions import save_snapshot
from isotherm.workspace import materialize, make_temp_path


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's 18 features and its label from the history, using time-based lags."""
    return training_examples(Tables(spark, data_dir)["grid_history"])


def supervised_frame_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build examples using row-based lags, and flag those that span a gap."""
    return supervised_frame(Tables(spark, data_dir)["grid_history"])


def polynomial_term_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the 18 features to the 189 terms up to degree 2, and measure the scale of each."""
    return term_scales(training_features(spark, data_dir))


def split_examples_by_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the examples 80/20 at a single time cutoff, and summarize both splits per point.

    The examples are saved in the `train` and `test` output subdirectories.
    """
    output = output_dir or make_temp_path(spark, "examples")
    examples = materialize(training_features(spark, data_dir))
    cutoff = splits.time_cutoff(examples)
    examples = splits.with_time_split(examples, cutoff)
    for name, df in zip((splits.TRAIN, splits.TEST), splits.split_train_test(examples)):
        save_snapshot(df, f"{output}/{name}")
    return splits.split_summary(examples).withColumn(
        "cutoff_unix", F.lit(cutoff).cast("bigint")
    )


def train_serve_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weather feature's distribution between the history and the live readings."""
    tables = Tables(spark, data_dir)
    return input_drift(tables["grid_history"], tables["observations"])


def train_forecaster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the one-hour temperature model, evaluate it on held-out rows and save it."""
    examples = training_features(spark, data_dir)
    return training.train(examples, output_dir or make_temp_path(spark, "model"))


def tune_forecaster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune degree and regularization by three-fold cross-validation, and save the best model."""
    examples = training_features(spark, data_dir)
    return training.tune(examples, output_dir or make_temp_path(spark, "model"))


def export_portable_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and verify the pretrained, default and tuned models for other Spark applications."""
    model = load_model(spark, Tables(spark, data_dir).location("model_terms"))
    examples = training_features(spark, data_dir)
    return training.export_models(
        examples, model, output_dir or make_temp_path(spark, "exports")
    )


def train_mllib_forecaster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the forecaster as MLlib stages, for use in other Spark applications."""
    examples = training_features(spark, data_dir)
    return training.train_with_mllib(
        examples, output_dir or make_temp_path(spark, "model")
    )


def train_from_grids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model directly from grid files, for the monitored cities' bounding box."""
    tables = Tables(spark, data_dir)
    output = output_dir or make_temp_path(spark, "custom-model")
    return training.train_for_stations(
        tables["grid_messages"], tables["stations"], output
    )


def train_tree_forecaster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest challenger to the polynomial model, tested on a time-based holdout."""
    examples = training_features(spark, data_dir)
    return training.train_forest(
        examples, output_dir or make_temp_path(spark, "forest")
    )


def train_with_humidity_and_rain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare models trained on the live readings with and without humidity and rain features."""
    observations = Tables(spark, data_dir)["observations"]
    return training.train_with_moisture(
        observations, output_dir or make_temp_path(spark, "model")
    )


def train_model_per_point(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a small local model for every grid point, and save them all as one table."""
    models = fit_per_point(Tables(spark, data_dir)["grid_history"])
    return save_snapshot(models, output_dir or make_temp_path(spark, "local-models"))


def backtest_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a walk-forward backtest: refit on past data, then predict the next day."""
    examples = training_features(spark, data_dir)
    return training.backtest(examples, output_dir or make_temp_path(spark, "backtest"))


def transfer_to_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the gridded history, score the live readings and evaluate against actuals."""
    tables = Tables(spark, data_dir)
    output = output_dir or make_temp_path(spark, "transfer")
    examples = training_features(spark, data_dir)
    return training.transfer_to_stations(examples, tables["observations"], output)


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain with the new downloads, and promote the model only if it beats the current one.

    The current model is stored in `output_dir` and is initialized from the pretrained model.
    """
    tables = Tables(spark, data_dir)
    model_dir = output_dir or make_temp_path(spark, "model")
    if model_versions(spark, model_dir).latest() is None:
        save_model(spark, load_model(spark, tables.location("model_terms")), model_dir)
    history = merge_history(
        tables["grid_history"], merge_grids(tables["grid_messages"])
    )
    return training.retrain_and_promote(
        training_examples(history, is_clean=True), model_dir
    )


def cluster_climate_zones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster grid points by their daily temperature profile, and save the zone centroids."""
    assignments, centroids = zones.climate_zones(
        zones.daily_profiles(Tables(spark, data_dir)["grid_history"])
    )
    save_snapshot(centroids, output_dir or make_temp_path(spark, "zones"))
    return assignments
