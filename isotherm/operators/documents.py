"""Typed dashboard documents with Celsius temperatures, a geo point and 32-bit measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import HOUR, as_timestamp, hour_start, parse_iso
from isotherm.functions.geo import geo_point
from isotherm.functions.names import city_key
from isotherm.functions.units import kelvin_to_celsius
from isotherm.schemas import (
    CURRENT_DOCUMENT_SCHEMA,
    FORECAST_DOCUMENT_SCHEMA,
    LABEL_COLUMN,
    POINT_COLUMNS,
    conform_to_schema,
)


def add_event_time(observations: DataFrame) -> DataFrame:
    """Replace `acquisition_timestamp` with a parsed `event_time`, falling back to `received_at`."""
    event_time = F.coalesce(parse_iso("acquisition_timestamp"), "received_at")
    return observations.withColumn("event_time", event_time).drop(
        "acquisition_timestamp"
    )


def current_documents(observations: DataFrame) -> DataFrame:
    """Build one current-weather document per observation."""
    documents = add_event_time(observations).withColumns(
        {"location": geo_point(*POINT_COLUMNS), "t2m_celsius": kelvin_to_celsius("t2m")}
    )
    return conform_to_schema(documents, CURRENT_DOCUMENT_SCHEMA)


def project_forecast(forecasts: DataFrame) -> DataFrame:
    """Add each forecast's key columns, issue time, valid time and Celsius value."""
    return forecasts.withColumns(
        {
            "city": city_key(),
            "hour_unix": hour_start("date_unix"),
            "event_time": as_timestamp("date_unix"),
            "valid_unix": F.try_add("date_unix", F.lit(HOUR)),
            "forecast_celsius": kelvin_to_celsius(LABEL_COLUMN),
        }
    )


def forecast_documents(
    forecasts: DataFrame, schema: str = FORECAST_DOCUMENT_SCHEMA
) -> DataFrame:
    """Build one document per forecast, conformed to `schema`."""
    return conform_to_schema(
        project_forecast(forecasts).withColumn("location", geo_point(*POINT_COLUMNS)),
        schema,
    )


def flatten_location(documents: DataFrame) -> DataFrame:
    """Flatten `location` into `location_lat` and `location_lon` for tools without nested types."""
    flattened_cols = [
        F.col(f"location.{field}").alias(f"location_{field}")
        for field in ("lat", "lon")
    ]
    columns = documents.columns
    position = columns.index("location")
    return documents.select(
        *columns[:position], *flattened_cols, *columns[position + 1 :]
    )
