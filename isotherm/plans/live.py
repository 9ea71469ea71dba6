"""Queries that run a streaming job over the available records and return its stored output.

Rerunning a query with the same `output_dir` resumes the job and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.clock import HOUR, as_timestamp, hour_start
from isotherm.models.store import load_model
from isotherm.operators import messages
from isotherm.operators.documents import flatten_location
from isotherm.operators.picks import last_by
from isotherm.schemas import CITY_HOUR_KEY, LABEL_COLUMN, LAG_COLUMNS, POINT_COLUMNS
from isotherm.sources.tables import Tables
from isotherm.sources.topics import FolderTopic
from isotherm.streaming import alerts, forecasting, monitoring, serving
from isotherm.workspace import make_temp_path


def ingest_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw provider responses into validated, normalized observations labelled by city."""
    tables = Tables(spark, data_dir)
    output = output_dir or make_temp_path(spark, "ingest")
    topic = FolderTopic(spark, f"{output}/topic")
    forecasting.Ingest(spark, output).run(
        tables.stream("responses"), lambda: tables["stations"], topic
    )
    measures = (
        "wind_speed",
        "wind_deg",
        "t2m",
        "msl",
        "sp",
        "humidity",
        "tcc",
        "tp",
        "ssrd",
    )
    return messages.decode_observations(topic.read()).select(
        F.col("record_id").alias("response_id"),
        "city",
        "longitude",
        "latitude",
        *measures,
        "date_unix",
        as_timestamp("date_unix").alias("event_time"),
    )


def stream_warmup_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each city's latest hour with three temperature lags once all four hours exist."""
    tables = Tables(spark, data_dir)
    output = output_dir or make_temp_path(spark, "warm-up")
    topic = FolderTopic(spark, f"{output}/topic")
    forecasting.WarmUp(spark, output).run(tables.stream("observations"), topic)
    measures = (
        "wind_speed",
        "msl",
        "tcc",
        "tp",
        "sp",
        "ssrd",
        "humidity",
        "t2m",
        *LAG_COLUMNS,
    )
    features = messages.decode_message(topic.read(), messages.FEATURE_FIELDS).select(
        "city",
        hour_start("date_unix").alias("hour_unix"),
        "batch_id",
        "date_unix",
        *POINT_COLUMNS,
        *measures,
    )
    return last_by(features, CITY_HOUR_KEY, ["batch_id"]).drop("batch_id")


def stream_score_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    console: bool = False,
) -> DataFrame:
    """Score the JSON feature records with the pretrained model and publish one-hour forecasts."""
    tables = Tables(spark, data_dir)
    output = output_dir or make_temp_path(spark, "scorer")
    topic = FolderTopic(spark, f"{output}/topic")
    records = tables.stream("feature_messages")
    model_path = tables.location("model_terms")
    forecasting.Scorer(spark, output, console=console).run(records, model_path, topic)
    return messages.decode_forecasts(topic.read()).select(
        "record_id",
        "city",
        *POINT_COLUMNS,
        "date_unix",
        F.try_add("date_unix", F.lit(HOUR)).alias("valid_unix"),
        as_timestamp("date_unix").alias("event_time"),
        LABEL_COLUMN,
    )


def stream_print_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scorer and print the first forecasts of each batch, to monitor a new deployment."""
    return stream_score_features(spark, data_dir, output_dir, console=True)


def serve_current(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a typed dashboard document, in Celsius, for every observation."""
    job = serving.ServeCurrent(spark, output_dir or make_temp_path(spark, "current"))
    job.run(Tables(spark, data_dir).stream("observations"))
    return flatten_location(job.current.read())


def serve_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the forecasts as dashboard documents, keyed by city and hour."""
    job = serving.ServeForecasts(
        spark, output_dir or make_temp_path(spark, "forecasts")
    )
    job.run(Tables(spark, data_dir).stream("forecasts"))
    return flatten_location(job.forecasts.read())


def stream_forecast_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the streaming pipeline as one job, from raw responses to both dashboard tables."""
    tables = Tables(spark, data_dir)
    job = serving.LiveSystem(spark, output_dir or make_temp_path(spark, "live"))
    model = load_model(spark, tables.location("model_terms"))
    job.run(tables.stream("responses"), lambda: tables["stations"], model)
    forecasts = job.forecasts.read().select(
        *CITY_HOUR_KEY,
        "date_unix",
        "valid_unix",
        "location",
        "t2m_celsius",
        "forecast_celsius",
    )
    return flatten_location(forecasts)


def stream_follow_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backdate_hours: int = 72,
) -> DataFrame:
    """Run the streaming pipeline while cities are added and removed, and report hours per city.

    A command takes effect `backdate_hours` before it was issued.
    """
    tables = Tables(spark, data_dir)
    job = serving.EditedLiveSystem(spark, output_dir or make_temp_path(spark, "live"))
    effective_at = F.timestamp_micros(
        F.unix_micros("issued_at") - backdate_hours * HOUR * 10**6
    )
    commands = tables.stream("station_commands").withColumn("issued_at", effective_at)
    model = load_model(spark, tables.location("model_terms"))
    job.run(
        tables.stream("responses"),
        commands,
        tables["stations"],
        tables["gazetteer"],
        model,
    )
    return job.hours()


def stream_forecast_via_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the streaming pipeline as five jobs connected by topics, as if deployed separately."""
    tables = Tables(spark, data_dir)
    output = output_dir or make_temp_path(spark, "topics")
    observation_topic = FolderTopic(spark, f"{output}/topics/observations")
    feature_topic = FolderTopic(spark, f"{output}/topics/features")
    forecast_topic = FolderTopic(spark, f"{output}/topics/forecasts")

    ingest_job = forecasting.Ingest(spark, f"{output}/ingest")
    ingest_job.run(
        tables.stream("responses"), lambda: tables["stations"], observation_topic
    )
    observations = messages.decode_observations(observation_topic.subscribe())
    serving.ServeCurrent(spark, f"{output}/serve-current").run(observations)
    forecasting.WarmUp(spark, f"{output}/warm-up").run(observations, feature_topic)
    scoring_job = forecasting.Scorer(spark, f"{output}/scorer")
    scoring_job.run(
        feature_topic.subscribe(), tables.location("model_terms"), forecast_topic
    )
    serving_job = serving.ServeForecasts(spark, f"{output}/serve-forecasts")
    serving_job.run(messages.decode_forecasts(forecast_topic.subscribe()))
    return flatten_location(
        serving_job.forecasts.read().drop("record_id", "event_time")
    )


def stream_hourly_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate observations by city and hour, dropping redeliveries and extra polls."""
    job = monitoring.HourlySamples(
        spark, output_dir or make_temp_path(spark, "samples")
    )
    return job.run(Tables(spark, data_dir).stream("observations")).samples.read()


def stream_hopping_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each city's observations over 280-minute windows with a one-hour slide."""
    job = monitoring.WindowSummaries(
        spark, output_dir or make_temp_path(spark, "windows")
    )
    return job.run(Tables(spark, data_dir).stream("observations")).summaries.read()


def stream_late_record_drops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the late records that windows without a grace period would drop."""
    job = monitoring.LateRecords(spark, output_dir or make_temp_path(spark, "late"))
    return job.run(Tables(spark, data_dir).stream("observations")).dropped.read()


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each city's latest temperature and latest forecast."""
    tables = Tables(spark, data_dir)
    job = monitoring.LatestConditions(
        spark, output_dir or make_temp_path(spark, "board")
    )
    return job.run(
        tables.stream("observations"), tables.stream("forecasts")
    ).board.read()


def stream_verify_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each forecast to the temperature observed in the next hour, as both streams arrive."""
    tables = Tables(spark, data_dir)
    job = monitoring.VerifyForecasts(
        spark, output_dir or make_temp_path(spark, "verify")
    )
    return job.run(
        tables.stream("forecasts"), tables.stream("observations")
    ).pairs.read()


def stream_heating_switches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive on/off events for each city's frost-protection heating from the forecasts."""
    job = alerts.HeatingSwitches(spark, output_dir or make_temp_path(spark, "heating"))
    return job.run(Tables(spark, data_dir).stream("forecasts")).switches.read()


def stream_precipitation_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each city's hours of precipitation into spells with a duration and amount."""
    job = alerts.PrecipitationSpells(
        spark, output_dir or make_temp_path(spark, "spells")
    )
    return job.run(Tables(spark, data_dir).stream("observations")).spells.read()
