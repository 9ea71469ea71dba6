"""Queries for the dashboards."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions import all_not_null
from isotherm.operators import dashboards
from isotherm.schemas import POINT_COLUMNS
from isotherm.sources.tables import Tables


def city_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's weather per day."""
    return dashboards.daily_summaries(Tables(spark, data_dir)["observations"])


def country_temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up city temperatures by country and day, by country, and for the whole network."""
    tables = Tables(spark, data_dir)
    return dashboards.country_rollup(tables["observations"], tables["stations"])


def map_tile_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly city temperatures into map tiles at three zoom levels."""
    return dashboards.map_tiles(Tables(spark, data_dir)["observations"])


def daily_extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten warmest and the ten coldest cities of each day."""
    return dashboards.extreme_cities(Tables(spark, data_dir)["observations"])


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's wind frequency distribution by direction and speed."""
    return dashboards.wind_roses(Tables(spark, data_dir)["observations"])


def rolling_weather_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling temperature statistics and pressure tendency per city and hour."""
    return dashboards.rolling_trends(Tables(spark, data_dir)["observations"])


def search_nearby_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the last day's observations within 50 km of the first geocoded city, nearest first."""
    tables = Tables(spark, data_dir)
    centre = (
        tables["stations"]
        .filter(all_not_null(*POINT_COLUMNS))
        .orderBy("seq")
        .select(*POINT_COLUMNS)
        .first()
    )
    return dashboards.search_nearby(tables["observations"], centre)
