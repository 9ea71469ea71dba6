"""Queries on live station data: raw responses, observations and feature records."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import messages, quality, readings, responses, windows
from isotherm.session import repartition_small_input
from isotherm.sources.tables import Tables
from isotherm.sources.versions import save_snapshot
from isotherm.workspace import materialize, make_temp_path


def validate_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each response's validation status and missing required fields.

    Valid responses are saved as observations in the `valid` output subdirectory. Invalid ones
    are saved with their body in `rejected`.
    """
    tables = Tables(spark, data_dir)
    output = output_dir or make_temp_path(spark, "responses")
    raw_responses = repartition_small_input(tables["responses"], "response_id")
    classified = materialize(
        responses.classify_responses(raw_responses, tables["stations"])
    )
    for name, df in zip(("valid", "rejected"), responses.split_invalid(classified)):
        save_snapshot(df, f"{output}/{name}")
    return classified.select("response_id", "status", "missing_fields")


def estimate_solar_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each response's hourly solar energy from latitude, local time and cloud cover."""
    raw_responses = repartition_small_input(
        Tables(spark, data_dir)["responses"], "response_id"
    )
    return responses.solar_estimates(raw_responses)


def observation_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each observation's key and event time, and flag mismatched timestamp strings."""
    return readings.event_times(Tables(spark, data_dir)["observations"])


def observations_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert live readings to the history's variables so they can be added to it."""
    return readings.readings_as_history(Tables(spark, data_dir)["observations"])


def flag_suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range temperatures, one-hour spikes and stuck sensors."""
    return quality.find_suspect_readings(Tables(spark, data_dir)["observations"])


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's periods without observations, including ongoing outages."""
    return quality.find_outages(Tables(spark, data_dir)["observations"])


def warmup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each registered city as ready for forecasting, warming up or not reporting."""
    tables = Tables(spark, data_dir)
    return quality.classify_readiness(tables["stations"], tables["observations"])


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate observation delivery delay quantiles, to tune the streams' allowed lateness."""
    return quality.delivery_delays(Tables(spark, data_dir)["observations"])


def active_network_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting cities and locations per day and trailing week."""
    return quality.estimate_network_size(Tables(spark, data_dir)["observations"])


def replay_arrival_order_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay arrival-order warm-up to show duplicates, spanned gaps and no post-midnight output."""
    return windows.arrival_order_warmup(Tables(spark, data_dir)["observations"])


def feature_message_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields in feature records with the scorer's declared schema."""
    records = repartition_small_input(
        Tables(spark, data_dir)["feature_messages"], "record_id"
    )
    return messages.audit_schema(records)
