"""Climate statistics of the grid history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.clock import HOUR, utc_day, utc_hour
from isotherm.functions.geo import cell_index
from isotherm.functions.quantiles import quantiles
from isotherm.functions.units import FREEZING_KELVIN
from isotherm.operators.history import hourly_temperatures
from isotherm.schemas import HISTORY_KEY, POINT_COLUMNS

# Outdoor temperature (18 degrees Celsius) at which buildings need neither heating nor cooling.
BASE_TEMPERATURE_KELVIN = 291.15


def daily_maps(history: DataFrame) -> DataFrame:
    """Aggregate daily temperatures per one-degree cell, using an area-weighted mean."""
    area_weight = F.cos(F.radians("latitude"))
    point_days = (
        hourly_temperatures(history)
        .groupBy(*POINT_COLUMNS, utc_day("date_unix").alias("utc_day"))
        .agg(
            F.count("*").alias("samples"),
            F.sum("t2m").alias("total"),
            F.min("t2m").alias("lowest"),
            F.max("t2m").alias("highest"),
        )
    )
    return point_days.groupBy(*_degree_cell(), "utc_day").agg(
        F.count("*").alias("points"),
        F.sum("samples").alias("samples"),
        (
            F.sum(area_weight * F.col("total")) / F.sum(area_weight * F.col("samples"))
        ).alias("mean_t2m"),
        F.min("lowest").alias("min_t2m"),
        F.max("highest").alias("max_t2m"),
    )


def anomalies(history: DataFrame) -> DataFrame:
    """Compute temperature anomalies and z-scores per point, month and hour of day.

    Each window partition has one row per day of that month, so at most 31 per year of history.
    """
    window = Window.partitionBy(*POINT_COLUMNS, "month", "hour")
    anomaly = F.col("t2m") - F.col("normal_t2m")
    std_dev = F.when(
        F.min("t2m").over(window) < F.max("t2m").over(window),
        F.stddev("t2m").over(window),
    )
    return (
        hourly_temperatures(history)
        .withColumns(
            {"month": F.month(utc_day("date_unix")), "hour": utc_hour("date_unix")}
        )
        .withColumns(
            {
                "peers": F.count("*").over(window),
                "normal_t2m": F.avg("t2m").over(window),
                "spread": std_dev,
            }
        )
        .select(
            *HISTORY_KEY,
            "peers",
            "normal_t2m",
            anomaly.alias("anomaly"),
            F.try_divide(anomaly, "spread").alias("z_score"),
        )
    )


def degree_hours(
    history: DataFrame, base_kelvin: float = BASE_TEMPERATURE_KELVIN
) -> DataFrame:
    """Compute heating and cooling degree hours and frost exposure per point and month."""
    keys = (*POINT_COLUMNS, "utc_month")
    excess = F.col("t2m") - base_kelvin
    is_frost = F.col("t2m") < FREEZING_KELVIN
    monthly_stats = (
        hourly_temperatures(history)
        .withColumn(
            "utc_month", F.substring_index(utc_day("date_unix").cast("string"), "-", 2)
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("hours"),
            F.sum(F.greatest(-excess, F.lit(0.0))).alias("heating_degree_hours"),
            F.sum(F.greatest(excess, F.lit(0.0))).alias("cooling_degree_hours"),
            F.count_if(is_frost).alias("frost_hours"),
            # The collected array is bounded, since a month has at most 744 hours.
            F.sort_array(F.collect_list(F.when(is_frost, F.col("date_unix")))).alias(
                "frosts"
            ),
        )
    )
    return monthly_stats.withColumn(
        "longest_frost_hours", _longest_run(F.col("frosts"))
    ).drop("frosts")


def temperature_thresholds(history: DataFrame) -> DataFrame:
    """Compute the 1st, 50th and 99th temperature percentiles per one-degree cell and month of year."""
    return (
        hourly_temperatures(history)
        .groupBy(*_degree_cell(), F.month(utc_day("date_unix")).alias("month_of_year"))
        .agg(
            F.count("*").alias("samples"),
            *quantiles("t2m", p01=0.01, p50=0.5, p99=0.99),
        )
    )


def _degree_cell() -> list[Column]:
    return [
        cell_index("latitude").alias("cell_south"),
        cell_index("longitude").alias("cell_west"),
    ]


def _longest_run(sorted_hours: Column) -> Column:
    def build_state(last: Column, current: Column, longest: Column) -> Column:
        fields = {"last": last, "current": current, "longest": longest}
        return F.struct(
            *[field.cast("bigint").alias(name) for name, field in fields.items()]
        )

    def update_state(acc: Column, hour: Column) -> Column:
        current = F.when(hour == acc["last"] + HOUR, acc["current"] + 1).otherwise(1)
        return build_state(hour, current, F.greatest(acc["longest"], current))

    return F.aggregate(
        sorted_hours, build_state(F.lit(None), F.lit(0), F.lit(0)), update_state
    )["longest"]
