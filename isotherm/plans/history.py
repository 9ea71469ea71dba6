"""Queries on the hourly grid history."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import climate, history
from isotherm.sources.tables import Tables


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing hours in each point's temperature series. Gaps reduce the training set."""
    return history.find_gaps(Tables(spark, data_dir)["grid_history"])


def fill_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each point's series to contiguous hours, interpolating gaps of up to three hours."""
    return history.fill_gaps(Tables(spark, data_dir)["grid_history"])


def wind_speed_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive wind speed, Cartesian angle and compass bearing from the wind components."""
    return history.compute_wind_metrics(Tables(spark, data_dir)["grid_history"])


def coarsen_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the hourly quarter-degree history to daily one-degree temperature maps."""
    return climate.daily_maps(Tables(spark, data_dir)["grid_history"])


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature anomalies against a baseline per location, month and hour of day."""
    return climate.anomalies(Tables(spark, data_dir)["grid_history"])


def heating_cooling_degree_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heating and cooling demand and frost exposure per point and month."""
    return climate.degree_hours(Tables(spark, data_dir)["grid_history"])


def temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cold, typical and hot thresholds per one-degree cell and month of the year."""
    return climate.temperature_thresholds(Tables(spark, data_dir)["grid_history"])
