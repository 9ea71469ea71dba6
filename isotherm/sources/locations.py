"""Read inputs by detecting their storage format."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators.history import clean_history
from isotherm.sources.history_csv import has_csv_files, read_history_csv
from isotherm.sources.history_table import HistoryTable
from isotherm.sources.registry_json import read_stations
from isotherm.sources.tables import read_table


def open_history(spark: SparkSession, location: str) -> DataFrame:
    """Read the cleaned grid history from a `HistoryTable`, CSV exports or plain Parquet."""
    if (table := HistoryTable(spark, location)).exists():
        return table.read()
    if has_csv_files(spark, location):
        return clean_history(read_history_csv(spark, location))
    return clean_history(read_table(spark, "grid_history", location))


def open_registry(spark: SparkSession, location: str) -> DataFrame:
    """Read the city registry from a versioned directory, JSON array file or `.parquet` table."""
    if location.endswith(".parquet"):
        return read_table(spark, "stations", location)
    return read_stations(spark, location)
