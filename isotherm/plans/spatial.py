"""Spatial queries that relate cities to each other and to the grid."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.models.calibration import calibrate_cities
from isotherm.operators import drift, spatial
from isotherm.sources.tables import Tables


def nearest_grid_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each registry entry to its nearest grid point, flagging those outside the grid."""
    tables = Tables(spark, data_dir)
    return spatial.find_nearest_points(tables["stations"], tables["grid_history"])


def interpolate_grid_to_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each city's hourly temperature history from the four surrounding grid points."""
    tables = Tables(spark, data_dir)
    return spatial.grid_to_cities(tables["stations"], tables["grid_history"])


def interpolate_cities_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate hourly city temperatures onto the grid for live temperature maps."""
    return spatial.cities_to_grid(Tables(spark, data_dir)["observations"])


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading with the median of nearby cities to detect faulty stations."""
    tables = Tables(spark, data_dir)
    return spatial.neighbour_deviations(tables["observations"], tables["stations"])


def training_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby cities into regions, with the bounding box to request for each one's model."""
    return spatial.cluster_regions(Tables(spark, data_dir)["stations"])


def station_reanalysis_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias of each city's live readings relative to the gridded training data."""
    tables = Tables(spark, data_dir)
    return drift.station_bias(tables["observations"], tables["grid_history"])


def robust_city_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust linear regression of station on grid temperature for each city."""
    tables = Tables(spark, data_dir)
    return calibrate_cities(tables["observations"], tables["grid_history"])
