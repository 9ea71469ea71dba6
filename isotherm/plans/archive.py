"""Queries on the archive of downloaded grids."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.jobs import archive
from isotherm.operators import grids
from isotherm.operators.moisture import city_moisture
from isotherm.operators.registry import get_city_locations
from isotherm.plans import registry
from isotherm.sources.history_table import HistoryTable
from isotherm.sources.requests import describe_extracts
from isotherm.sources.tables import Tables
from isotherm.workspace import make_temp_path


def explode_grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid grid messages into one row per value, with its time and variable."""
    return _read_grid_points(spark, data_dir).drop("precedence")


def convert_grids_to_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge grid files into the wide hourly history and export it. Later files take precedence."""
    messages = Tables(spark, data_dir)["grid_messages"]
    return archive.export_history(
        messages, output_dir or make_temp_path(spark, "export")
    )


def extract_grid_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all extract requests against the archive, writing each to its own directory."""
    tables = Tables(spark, data_dir)
    output = output_dir or make_temp_path(spark, "extracts")
    return archive.fulfil_requests(
        tables["extract_requests"], tables["grid_messages"], output
    )


def find_extracts_by_filename(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all extract requests and describe the extract that each filename resolves to."""
    output = output_dir or make_temp_path(spark, "extracts")
    extract_grid_requests(spark, data_dir, output)
    return describe_extracts(spark, output)


def plan_history_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the download requests needed to backfill the history around the monitored cities."""
    tables = Tables(spark, data_dir)
    output = output_dir or make_temp_path(spark, "requests")
    return archive.plan_downloads(tables["grid_history"], tables["stations"], output)


def extend_history_variables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all downloaded variables to CSV and load them into the history table."""
    tables = Tables(spark, data_dir)
    output = output_dir or make_temp_path(spark, "extended")
    history = HistoryTable(spark, f"{output}/stored")
    if not history.exists():
        history.merge(tables["grid_history"])
    archive.export_history(tables["grid_messages"], f"{output}/export")
    return archive.load_export(spark, f"{output}/export/history", history)


def city_humidity_from_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's gridded precipitation and the humidity of the level at its altitude."""
    altitudes = registry.attach_elevation(spark, data_dir).select("seq", "altitude")
    cities = get_city_locations(Tables(spark, data_dir)["stations"]).join(
        altitudes, "seq"
    )
    return city_moisture(cities, _read_grid_points(spark, data_dir))


def upsert_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new downloads into the history table and return each row with its change type."""
    tables = Tables(spark, data_dir)
    history = HistoryTable(spark, output_dir or make_temp_path(spark, "history"))
    if not history.exists():
        history.merge(tables["grid_history"])
    history.merge(grids.merge_grids(tables["grid_messages"]))
    return history.read_with_changes()


def grid_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each file later messages overwrite, and the size of the revisions."""
    return grids.overwrite_audit(_read_grid_points(spark, data_dir))


def _read_grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.explode_grid(
        grids.intact_messages(Tables(spark, data_dir)["grid_messages"])
    )
