"""Batch scoring with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import utc_day
from isotherm.models.polynomial import Polynomial
from isotherm.operators.documents import project_forecast
from isotherm.operators.features import history_inputs, reading_inputs
from isotherm.schemas import CITY_HOUR_KEY, HISTORY_KEY, LABEL_COLUMN, POINT_COLUMNS
from isotherm.sources import filesystem
from isotherm.workspace import materialize


def score_history(model: Polynomial, history: DataFrame) -> DataFrame:
    """Return the prediction and label for every grid point and hour with complete features."""
    return model.score(history_inputs(history)).select(
        *HISTORY_KEY, "t2m", "prediction", LABEL_COLUMN
    )


def city_forecasts(model: Polynomial, observations: DataFrame) -> DataFrame:
    """Compute one-hour forecasts in Celsius for every city and hour with enough observations."""
    forecasts = project_forecast(
        model.score(reading_inputs(observations, horizon=0), LABEL_COLUMN)
    )
    return forecasts.select(
        *CITY_HOUR_KEY, "date_unix", "valid_unix", *POINT_COLUMNS, "forecast_celsius"
    )


def backfill(model: Polynomial, observations: DataFrame, location: str) -> DataFrame:
    """Upsert the forecasts by city and hour into the table at `location`, and return the table.

    Only the `utc_day` partitions that receive new forecasts are overwritten.
    """
    spark = observations.sparkSession
    forecasts = city_forecasts(model, observations).withColumn(
        "utc_day", utc_day("hour_unix")
    )
    reader = spark.read.schema(forecasts.schema)
    if filesystem.exists(spark, location):
        forecasts = materialize(forecasts)
        partition_key = F.coalesce(F.col("utc_day").cast("string"), F.lit(""))
        affected_days = [
            day for (day,) in forecasts.select(partition_key).distinct().collect()
        ]
        existing_df = reader.parquet(location).filter(partition_key.isin(affected_days))
        forecasts = forecasts.unionByName(
            existing_df.join(forecasts, list(CITY_HOUR_KEY), "left_anti")
        )
    writer = forecasts.hint("rebalance", "utc_day").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(location, mode="overwrite", partitionBy="utc_day")
    return reader.parquet(location).drop("utc_day")
