"""Multi-hour event detection: frost-protection heating switches and precipitation spells."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.clock import hour_start
from isotherm.operators.series import runs, with_row_window_columns
from isotherm.schemas import CITY_HOUR_KEY

# Maximum gap between the starts of consecutive wet hours in the same spell.
SPELL_STEP_HOURS = 2


@dataclass(frozen=True)
class Thermostat:
    """Hysteresis thresholds for switching heating on and off, in kelvin."""

    on_below: float = 278.15
    off_above: float = 280.15


def heating_switches(
    forecasts: DataFrame,
    thermostat: Thermostat = Thermostat(),
    heated_cities: DataFrame | None = None,
) -> DataFrame:
    """Return each city's heating state transitions, based on its hourly `forecast_t2m`.

    Heating is initially off, except in `heated_cities`. A forecast outside the deadband sets the
    state regardless of its previous value, so only consecutive such forecasts need comparing.
    """
    forecast = F.col("forecast_t2m")
    target_state = F.when(forecast < thermostat.on_below, "on").when(
        forecast > thermostat.off_above, "off"
    )
    hourly_targets = forecasts.select(
        *CITY_HOUR_KEY, target_state.alias("switch_to"), forecast
    )
    with_prev_state = with_row_window_columns(
        hourly_targets.filter(all_not_null("switch_to")),
        ["city"],
        "hour_unix",
        lambda window: {"state": F.lag("switch_to").over(window)},
        back=1,
    )
    if heated_cities is not None:
        with_prev_state = with_prev_state.join(
            heated_cities.select("city", F.lit("on").alias("start")), "city", "left"
        )
        with_prev_state = with_prev_state.withColumn(
            "state", F.coalesce("state", "start")
        )
    return with_prev_state.filter(
        F.col("switch_to") != F.coalesce("state", F.lit("off"))
    ).select(*hourly_targets.columns)


def apply_heating_switches(heated_cities: DataFrame, switches: DataFrame) -> DataFrame:
    """Return the heated cities after applying or, equivalently, reverting `switches`."""
    toggle_counts = (
        heated_cities.select("city")
        .union(switches.select("city"))
        .groupBy("city")
        .count()
    )
    return toggle_counts.filter(F.col("count").bitwiseAND(1) == 1).select("city")


def wet_hours(observations: DataFrame) -> DataFrame:
    """Return each city's hours with precipitation and the maximum `tp` reported in each hour."""
    return (
        observations.filter(all_not_null("city", "date_unix") & (F.col("tp") > 0))
        .groupBy("city", hour_start("date_unix").alias("hour_unix"))
        .agg(F.max("tp").alias("tp"))
    )


def precipitation_spells(hourly_precipitation: DataFrame) -> DataFrame:
    """Sessionize the output of `wet_hours` into spells with their duration and amount."""
    amounts = hourly_precipitation.withColumns(
        {"wet_hours": F.lit(1), "total_mm": F.col("tp"), "peak_mm": F.col("tp")}
    )
    aggregations = {"wet_hours": F.sum, "total_mm": F.sum, "peak_mm": F.max}
    return runs(
        amounts, ["city"], "hour_unix", SPELL_STEP_HOURS, aggregations
    ).withColumnsRenamed(
        {"first_unix": "first_hour_unix", "last_unix": "last_hour_unix"}
    )
