"""Verify issued forecasts against subsequent observations."""

from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.clock import DAY, HOUR, floor_to, utc_day, utc_hour
from isotherm.functions.errors import mae, rmse
from isotherm.functions.quantiles import quantiles
from isotherm.operators.presence import hour_bit
from isotherm.operators.readings import hourly_forecasts, hourly_readings
from isotherm.operators.series import hour_range_frame, with_time_window_columns
from isotherm.operators.totals import IS_DATA_ROW_COLUMN, aggregate_with_subtotals
from isotherm.schemas import CITY_HOUR_KEY, LABEL_COLUMN, LAG_COLUMNS

# Cloud cover thresholds for classifying the sky as clear or overcast.
CLEAR_BELOW, OVERCAST_ABOVE = 0.25, 0.75


def forecast_errors(
    forecasts: DataFrame,
    observations: DataFrame,
    *extra_columns: str,
    how: str = "inner"
) -> DataFrame:
    """Join hourly forecasts to the next hour's `observed` and `extra_columns`, and add `error`.

    Observations are shifted back an hour before deduplication, so both sides are co-partitioned
    after aggregation and the join needs no shuffle.
    """
    shifted = observations.withColumn("date_unix", F.col("date_unix") - HOUR)
    actuals = hourly_readings(shifted, *extra_columns).select(
        *CITY_HOUR_KEY, F.col("t2m").alias("observed"), *extra_columns
    )
    joined = hourly_forecasts(forecasts).join(
        actuals.hint("merge"), list(CITY_HOUR_KEY), how
    )
    return joined.withColumn("error", F.col(LABEL_COLUMN) - F.col("observed"))


def skill_by_city(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute each city's error metrics and skill score against a persistence baseline."""
    baseline = hourly_readings(observations).select(
        *CITY_HOUR_KEY, F.col("t2m").alias("start")
    )
    cases = forecast_errors(forecasts, observations).join(
        baseline.hint("merge"), list(CITY_HOUR_KEY)
    )
    return (
        cases.groupBy("city")
        .agg(
            F.count("*").alias("cases"),
            *_error_metrics(),
            rmse(F.col("start") - F.col("observed")).alias("baseline_rmse"),
        )
        .withColumn("skill", 1 - F.try_divide("rmse", "baseline_rmse"))
    )


def errors_by_conditions(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Aggregate errors by UTC hour and sky condition at the valid time, with all subtotals."""
    cloud_cover = F.col("tcc")
    sky = (
        F.when(cloud_cover.isNull(), "unknown")
        .when(cloud_cover < CLEAR_BELOW, "clear")
        .when(cloud_cover > OVERCAST_ABOVE, "overcast")
        .otherwise("mixed")
    )
    hour = F.lpad(utc_hour(F.col("hour_unix") + HOUR).cast("string"), 2, "0")
    dimensions = {"utc_hour": hour, "sky": sky}
    pairs = forecast_errors(forecasts, observations, "tcc").withColumns(dimensions)
    metrics = F.count(IS_DATA_ROW_COLUMN).alias("pairs"), *_error_metrics()
    return aggregate_with_subtotals(pairs, "cube", list(dimensions), *metrics).fillna(
        "all", list(dimensions)
    )


def error_bands(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute error quantiles by the UTC hour of day at which the forecast was issued."""
    return (
        forecast_errors(forecasts, observations)
        .groupBy(utc_hour("hour_unix").alias("utc_hour"))
        .agg(
            F.count("*").alias("pairs"),
            *quantiles("error", p05=0.05, p50=0.5, p95=0.95),
        )
    )


def correct_bias(
    forecasts: DataFrame, observations: DataFrame, lookback_hours: int = 24
) -> DataFrame:
    """Subtract the city's mean error over the previous `lookback_hours` from each forecast."""

    def build_bias_columns(window: WindowSpec) -> dict[str, Column]:
        lookback_frame = hour_range_frame(window, -lookback_hours, -1)
        return {
            "recent_pairs": F.count("error").over(lookback_frame).cast("int"),
            "correction": F.coalesce(F.avg("error").over(lookback_frame), F.lit(0.0)),
        }

    errors = forecast_errors(forecasts, observations, how="left")
    return with_time_window_columns(
        errors, ["city"], "hour_unix", build_bias_columns, back=lookback_hours
    ).select(
        *CITY_HOUR_KEY,
        "recent_pairs",
        "correction",
        (F.col(LABEL_COLUMN) - F.col("correction")).alias("corrected_t2m"),
    )


def coverage(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Count due, issued, missed, unexpected and duplicate forecasts per city and day.

    A day's hours and the three preceding hours are encoded as a bitmask. An hour is due if its bit
    and the three below are set, so a single aggregation replaces windows and joins.
    """
    lookback = len(LAG_COLUMNS) * HOUR
    event_time = F.col("date_unix")
    is_forecast = F.col("is_forecast")
    records = observations.select(
        "city", event_time, F.lit(False).alias("is_forecast")
    ).union(forecasts.select("city", event_time, F.lit(True)))
    days = F.sequence(
        floor_to(event_time, DAY), floor_to(event_time + lookback, DAY), F.lit(DAY)
    )
    observed_bit = F.when(
        ~is_forecast, hour_bit(event_time, F.col("day") - lookback)
    ).otherwise(0)
    is_same_day_forecast = is_forecast & (event_time >= F.col("day"))
    masks = (
        records.filter(all_not_null("city", event_time))
        .withColumn("day", F.explode(days))
        .groupBy("city", "day")
        .agg(
            F.bit_or(observed_bit).alias("observed"),
            F.bit_or(
                F.when(is_same_day_forecast, hour_bit(event_time, "day")).otherwise(0)
            ).alias("issued"),
            F.count_if(is_same_day_forecast).alias("records"),
        )
    )
    shifted_masks = [
        F.shiftright("observed", offset) for offset in range(len(LAG_COLUMNS) + 1)
    ]
    due = reduce(lambda left, right: left.bitwiseAND(right), shifted_masks)
    issued = F.col("issued")
    hour_masks = {
        "due_hours": due,
        "issued_hours": issued,
        "missed_hours": due.bitwiseAND(F.bitwise_not(issued)),
        "unexpected_hours": issued.bitwiseAND(F.bitwise_not(due)),
    }
    return masks.filter(due.bitwiseOR(issued) != 0).select(
        "city",
        utc_day("day").alias("utc_day"),
        *[
            F.bit_count(mask).cast("bigint").alias(name)
            for name, mask in hour_masks.items()
        ],
        (F.col("records") - F.bit_count(issued)).alias("repeats"),
    )


def _error_metrics() -> list[Column]:
    return [
        F.avg("error").alias("bias"),
        mae("error").alias("mae"),
        rmse("error").alias("rmse"),
    ]
