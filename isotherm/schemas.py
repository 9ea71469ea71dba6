"""Shared schema definitions for all tables and messages.

Temperatures are kelvin unless a name says Celsius, pressures are Pa, wind is m/s, solar energy
is J/m^2 per hour, cloud cover is a fraction, and `*_unix` columns are UTC epoch seconds.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

POINT_COLUMNS = ("latitude", "longitude")
HISTORY_KEY = ("date_unix", *POINT_COLUMNS)
CITY_HOUR_KEY = ("city", "hour_unix")
MEASURES = ("u10", "v10", "t2m", "msl", "sp", "ssrd", "tcc")
# Map column for variables not in MEASURES, keyed by their names in the grid files.
EXTRA_COLUMN = "extra"
LAG_COLUMNS = ("t2m_lag_1h", "t2m_lag_2h", "t2m_lag_3h")
LABEL_COLUMN = "t2m_future_1h"

# External column names used in grid files, CSV headers and JSON messages, where they differ.
WIRE_NAMES = {
    "u10": "10u",
    "v10": "10v",
    "t2m": "2t",
    "t2m_lag_1h": "2t_lag_1h",
    "t2m_lag_2h": "2t_lag_2h",
    "t2m_lag_3h": "2t_lag_3h",
    "t2m_future_1h": "2t_future_1h",
}

TABLE_SCHEMAS = {
    "grid_messages": """
        path string, message_no int, short_name string, level int, data_date int, data_time int,
        step_range string, latitudes array<double>, longitudes array<double>,
        grid_values array<double>""",
    "grid_history": """
        date_unix bigint, latitude double, longitude double, u10 double, v10 double, t2m double,
        msl double, sp double, ssrd double, tcc double""",
    "extract_requests": """
        request_id bigint, filename string, variables array<string>, years array<string>,
        months array<string>, days array<string>, times array<string>, area array<double>""",
    "stations": """
        seq bigint, name string, country string, latitude double, longitude double,
        altitude double""",
    "station_commands": """
        command_id bigint, issued_at timestamp, command string, name string, country string""",
    "gazetteer": """
        place_id bigint, name string, country string, match_rank int, lat double, lon double""",
    "elevations": """
        sample_id bigint, latitude double, longitude double, elevation double""",
    "responses": """
        response_id bigint, received_at timestamp, request_lat double, request_lon double,
        body string""",
    "observations": """
        record_id bigint, received_at timestamp, longitude double, latitude double,
        wind_speed double, wind_deg double, t2m double, msl double, sp double, humidity double,
        tcc double, tp double, ssrd double, date_unix bigint, acquisition_timestamp string,
        city string""",
    "feature_messages": """
        record_id bigint, received_at timestamp, record_key string, record_value string""",
    "forecasts": """
        record_id bigint, received_at timestamp, latitude double, longitude double,
        date_unix bigint, city string, timestamp_text string, t2m_future_1h double""",
    "model_terms": """
        term_no bigint, factor_a string, factor_b string, factor_c string, std_dev double,
        coefficient double""",
}

FULL_HISTORY_SCHEMA = (
    f"{TABLE_SCHEMAS['grid_history']}, {EXTRA_COLUMN} map<string, double>"
)
TOPIC_RECORD_SCHEMA = TABLE_SCHEMAS["feature_messages"]

CURRENT_DOCUMENT_SCHEMA = """
    record_id bigint, event_time timestamp, date_unix bigint, city string,
    location struct<lat: double, lon: double>, wind_speed float, wind_deg float,
    t2m_celsius float, msl float, sp float, humidity float, tcc float, tp float, ssrd float"""

FORECAST_DOCUMENT_SCHEMA = """
    city string, hour_unix bigint, record_id bigint, event_time timestamp, date_unix bigint,
    valid_unix bigint, location struct<lat: double, lon: double>, forecast_celsius float"""


def wire_name(column: str) -> str:
    """Return the name used for `column` in files and messages."""
    return WIRE_NAMES.get(column, column)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select only the columns in `schema`, in order, and cast them to the declared types."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields]
    )
