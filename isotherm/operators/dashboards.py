"""Dashboard aggregations and queries over the live observations."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.clock import HOUR, utc_day, utc_hour
from isotherm.functions.geo import EARTH_RADIUS_KM, cell_index, distance_km
from isotherm.functions.names import UNKNOWN
from isotherm.functions.units import kelvin_to_celsius
from isotherm.operators.ordering import with_row_number
from isotherm.operators.picks import first_by
from isotherm.operators.readings import hourly_readings
from isotherm.operators.series import (
    hour_range_frame,
    value_at_hour_offset,
    with_time_window_columns,
)
from isotherm.operators.totals import aggregate_with_subtotals
from isotherm.schemas import CITY_HOUR_KEY, POINT_COLUMNS

COMPASS_SECTORS = 16

# The lower bounds, in m/s, of the wind classes above calm.
WIND_CLASSES = (0.5, 2.0, 5.0, 10.0)


def daily_summaries(observations: DataFrame) -> DataFrame:
    """Aggregate temperature, precipitation, wind and humidity per city and day."""
    warmest = F.min(F.struct(-F.col("t2m"), utc_hour("hour_unix").alias("hour")))
    return (
        hourly_readings(observations, "tp", "wind_speed", "humidity")
        .groupBy("city", _day())
        .agg(
            F.count("*").cast("int").alias("hours"),
            kelvin_to_celsius(F.min("t2m")).alias("min_celsius"),
            kelvin_to_celsius(F.max("t2m")).alias("max_celsius"),
            kelvin_to_celsius(F.avg("t2m")).alias("mean_celsius"),
            warmest.hour.alias("warmest_hour"),
            F.sum("tp").alias("precipitation_mm"),
            F.max("wind_speed").alias("max_wind_speed"),
            F.avg("humidity").alias("mean_humidity"),
        )
    )


def country_rollup(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up temperatures per country and day, per country, and for the whole network."""
    country_lookup = stations.select(F.col("name").alias("city"), "seq", "country")
    grain = (
        F.when(F.grouping("country") == 1, "total")
        .when(F.grouping("utc_day") == 1, "country")
        .otherwise("country_day")
    )
    city_days = _aggregate_by_city_day(observations).join(
        first_by(country_lookup, ["city"], ["seq"]), "city", "left"
    )
    rollup = aggregate_with_subtotals(
        city_days.fillna({"country": UNKNOWN}),
        "rollup",
        ["country", "utc_day"],
        grain.alias("grain"),
        F.count_distinct("city").alias("cities"),
        F.zeroifnull(F.sum("hours")).alias("readings"),
        (F.sum("total") / F.sum("hours")).alias("mean_t2m"),
        F.min("lowest").alias("min_t2m"),
        F.max("highest").alias("max_t2m"),
    )
    return rollup.select("grain", *rollup.drop("grain").columns)


def map_tiles(
    observations: DataFrame, tile_sizes: Sequence[float] = (4.0, 1.0, 0.25)
) -> DataFrame:
    """Aggregate hourly temperatures per map tile for each tile size, given in degrees."""
    tile_size = F.col("tile_degrees")
    return (
        hourly_readings(observations, *POINT_COLUMNS)
        .filter(all_not_null(*POINT_COLUMNS))
        .withColumn("tile_degrees", F.explode(F.lit(list(map(float, tile_sizes)))))
        .groupBy(
            tile_size,
            cell_index("latitude", tile_size).alias("tile_row"),
            cell_index("longitude", tile_size).alias("tile_column"),
            "hour_unix",
        )
        .agg(
            F.count("*").alias("cities"),
            kelvin_to_celsius(F.avg("t2m")).alias("mean_celsius"),
            kelvin_to_celsius(F.min("t2m")).alias("min_celsius"),
            kelvin_to_celsius(F.max("t2m")).alias("max_celsius"),
        )
    )


def extreme_cities(observations: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's warmest and coldest cities. Only each partition's top rows are shuffled."""

    def build_entry(ranking: str, score: Column, kelvin_col: str) -> Column:
        return F.struct(
            F.lit(ranking).alias("ranking"),
            score.alias("score"),
            kelvin_to_celsius(kelvin_col).alias("t2m_celsius"),
        )

    entries = F.array(
        build_entry("warmest", -F.col("highest"), "highest"),
        build_entry("coldest", F.col("lowest"), "lowest"),
    )
    window = Window.partitionBy("utc_day", "ranking").orderBy("score", "city")
    return (
        _aggregate_by_city_day(observations)
        .select("utc_day", "city", F.inline(entries))
        .select(
            "utc_day",
            "ranking",
            F.row_number().over(window).alias("place"),
            "city",
            "t2m_celsius",
        )
        .filter(F.col("place") <= top_n)
    )


def wind_roses(observations: DataFrame) -> DataFrame:
    """Compute each city's wind frequency by compass sector and speed class. Calm is sector -1."""
    sector_width = 360 / COMPASS_SECTORS
    speed_class = sum(
        (F.col("wind_speed") >= bound).cast("int") for bound in WIND_CLASSES
    )
    sector = cell_index(
        F.pmod(F.col("wind_deg") + sector_width / 2, F.lit(360.0)), sector_width
    )
    return (
        hourly_readings(observations, "wind_speed", "wind_deg")
        .filter(all_not_null("wind_speed", "wind_deg"))
        .groupBy(
            "city",
            F.when(speed_class == 0, -1).otherwise(sector).alias("sector"),
            speed_class.alias("speed_class"),
        )
        .agg(F.count("*").alias("hours"))
        .withColumn(
            "share", F.col("hours") / F.sum("hours").over(Window.partitionBy("city"))
        )
    )


def rolling_trends(observations: DataFrame) -> DataFrame:
    """Compute trailing 24-hour statistics, day-on-day change and pressure tendency per reading."""

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_24h = hour_range_frame(window, -23, 0)
        return {
            "hours": F.count("*").over(trailing_24h).cast("int"),
            "mean_t2m": F.avg("t2m").over(trailing_24h),
            "min_t2m": F.min("t2m").over(trailing_24h),
            "max_t2m": F.max("t2m").over(trailing_24h),
            "t2m_change_24h": F.col("t2m") - value_at_hour_offset("t2m", -24, window),
            "msl_change_3h": F.col("msl") - value_at_hour_offset("msl", -3, window),
        }

    readings = hourly_readings(observations, "msl").select(*CITY_HOUR_KEY, "t2m", "msl")
    return with_time_window_columns(
        readings, ["city"], "hour_unix", build_trend_columns, back=24
    ).drop("t2m", "msl")


def search_nearby(
    observations: DataFrame,
    centre: tuple[float, float] | None,
    radius_km: float = 50.0,
    lookback_hours: int = 24,
) -> DataFrame:
    """Return recent records within `radius_km` of a latitude and longitude, ranked by distance.

    `lookback_hours` is measured from the latest observation. The time and latitude bounds are
    literals, so those filters are pushed down to the file scan.
    """
    latitude, longitude = (
        F.lit(degrees).cast("double") for degrees in centre or (None, None)
    )
    latest_unix = F.lit(observations.agg(F.max("date_unix")).first()[0]).cast("bigint")
    lat_margin = math.degrees(radius_km / EARTH_RADIUS_KM) * 1.001
    hits = (
        observations.filter(F.col("date_unix") > latest_unix - lookback_hours * HOUR)
        .filter(F.col("latitude").between(latitude - lat_margin, latitude + lat_margin))
        .select(
            "record_id",
            "city",
            "date_unix",
            distance_km(latitude, longitude, *POINT_COLUMNS).alias("distance_km"),
            kelvin_to_celsius("t2m").alias("t2m_celsius"),
        )
        .filter(F.col("distance_km") <= radius_km)
    )
    with_metres = hits.withColumn("metres", F.round(F.col("distance_km") * 1000))
    ranked = with_row_number(
        with_metres, ["metres", F.desc("date_unix"), "record_id"], "hit_no"
    )
    return ranked.select("record_id", "hit_no", *hits.columns[1:])


def _aggregate_by_city_day(observations: DataFrame) -> DataFrame:
    return (
        hourly_readings(observations)
        .groupBy("city", _day())
        .agg(
            F.count("*").alias("hours"),
            F.sum("t2m").alias("total"),
            F.min("t2m").alias("lowest"),
            F.max("t2m").alias("highest"),
        )
    )


def _day() -> Column:
    return utc_day("hour_unix").alias("utc_day")
