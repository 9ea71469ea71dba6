"""Queries that verify issued forecasts against later observations."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import verification
from isotherm.sources.tables import Tables


def forecast_skill_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each city's forecast accuracy and skill relative to a persistence baseline."""
    return verification.skill_by_city(
        *_read_forecasts_and_observations(spark, data_dir)
    )


def forecast_error_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors by hour of day and cloud cover to show where the model underperforms."""
    return verification.errors_by_conditions(
        *_read_forecasts_and_observations(spark, data_dir)
    )


def forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate forecast error quantiles per hour of day, for use as uncertainty bands."""
    return verification.error_bands(*_read_forecasts_and_observations(spark, data_dir))


def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each forecast by its city's mean error over the previous 24 hours."""
    return verification.correct_bias(*_read_forecasts_and_observations(spark, data_dir))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile issued forecasts with those expected from the available observations."""
    return verification.coverage(*_read_forecasts_and_observations(spark, data_dir))


def _read_forecasts_and_observations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables["forecasts"], tables["observations"]
