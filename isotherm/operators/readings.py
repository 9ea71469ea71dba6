"""Deduplication of the observation and forecast streams to one record per city and hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.clock import (
    as_timestamp,
    clock_text,
    hour_start,
    iso_text,
    parse_iso,
    utc_hour,
)
from isotherm.functions.names import city_key
from isotherm.functions.units import per_ten_thousand
from isotherm.functions.wind import wind_components
from isotherm.operators.picks import first_by, last_by
from isotherm.schemas import CITY_HOUR_KEY, LABEL_COLUMN, MEASURES, POINT_COLUMNS

# Keep the earliest measurement in each hour, breaking ties by arrival order.
READING_ORDER = ("date_unix", "record_id")


def hourly_readings(observations: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the earliest temperature per city and hour, with that record's `extra_cols`."""
    return first_by(
        _select_with_city_hour(observations, "t2m", *extra_cols),
        CITY_HOUR_KEY,
        READING_ORDER,
    )


def hourly_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast revision per city and issue hour."""
    return last_by(
        _select_with_city_hour(forecasts, LABEL_COLUMN).drop("date_unix"),
        CITY_HOUR_KEY,
        ["record_id"],
    )


def event_unix() -> Column:
    """Return a record's measurement time in Unix seconds, falling back to its arrival time."""
    return F.coalesce("date_unix", F.unix_seconds("received_at"))


def event_times(observations: DataFrame) -> DataFrame:
    """Return each record's stream key, event time and sender timestamp offset from `date_unix`."""
    acquisition_unix = F.unix_seconds(parse_iso("acquisition_timestamp"))
    return observations.select(
        "record_id",
        city_key().alias("city_key"),
        F.coalesce(as_timestamp("date_unix"), "received_at").alias("event_time"),
        F.coalesce(utc_hour("date_unix"), F.lit(-1)).alias("utc_hour"),
        iso_text("date_unix").alias("iso_text"),
        clock_text("date_unix").alias("clock_text"),
        F.try_subtract(acquisition_unix, "date_unix").alias("stamp_offset_seconds"),
    )


def readings_as_history(observations: DataFrame) -> DataFrame:
    """Convert readings with coordinates to the grid history's variables so they can be appended."""
    extra_cols = (
        *POINT_COLUMNS,
        "wind_speed",
        "wind_deg",
        "msl",
        "sp",
        "ssrd",
        "tcc",
        "humidity",
    )
    return (
        hourly_readings(observations, *extra_cols)
        .filter(all_not_null(*POINT_COLUMNS))
        .withColumns(wind_components("wind_speed", "wind_deg"))
        .select(
            *CITY_HOUR_KEY,
            *POINT_COLUMNS,
            *MEASURES,
            per_ten_thousand("humidity").alias("humidity_scaled")
        )
    )


def _select_with_city_hour(
    records: DataFrame, required_col: str, *extra_cols: str
) -> DataFrame:
    return records.filter(all_not_null("city", "date_unix", required_col)).select(
        "city",
        hour_start("date_unix").alias("hour_unix"),
        *READING_ORDER,
        required_col,
        *extra_cols
    )
