"""Queries on the registry of monitored cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.jobs.registry import update_registry
from isotherm.operators import registry
from isotherm.sources.tables import Tables
from isotherm.workspace import make_temp_path


def show_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registry in order, with its size and coordinate bounds."""
    return registry.list_stations(Tables(spark, data_dir)["stations"])


def maintain_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the pending add and remove commands in order, and save the new registry."""
    tables = Tables(spark, data_dir)
    inputs = [
        tables[name]
        for name in ("stations", "station_commands", "gazetteer", "elevations")
    ]
    return update_registry(*inputs, output_dir or make_temp_path(spark, "registry"))


def geocode_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the cities to be added, and show where matching on country changes the result."""
    tables = Tables(spark, data_dir)
    return registry.compare_geocoding(tables["station_commands"], tables["gazetteer"])


def attach_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the terrain elevation of every entry, and fill in missing altitudes with it."""
    tables = Tables(spark, data_dir)
    stations = registry.with_elevation(tables["stations"], tables["elevations"])
    altitude = F.coalesce("altitude", "elevation").alias("altitude")
    return stations.select("seq", "sample_id", "elevation", altitude)


def find_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first registry entry for each name referenced by a command."""
    tables = Tables(spark, data_dir)
    return registry.find_entries(tables["stations"], tables["station_commands"])


def registry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate city entries, including spelling variants, which cause redundant polling."""
    return registry.duplicate_entries(Tables(spark, data_dir)["stations"])
