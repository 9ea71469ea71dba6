"""City-level humidity and precipitation derived from gridded pressure-level data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.geo import grid_nearest
from isotherm.operators.grids import winning_cells
from isotherm.operators.joins import Lookup
from isotherm.schemas import HISTORY_KEY, POINT_COLUMNS

# Standard-atmosphere barometric formula: sea-level pressure (hPa), altitude limit (m), exponent.
_SEA_LEVEL_HPA = 1013.25
_TOP_METRES = 44330
_EXPONENT = 5.255


def standard_pressure_hpa(altitude: Column) -> Column:
    pressure = _SEA_LEVEL_HPA * F.pow(1 - altitude / _TOP_METRES, _EXPONENT)
    return F.when(altitude < _TOP_METRES, pressure)


def city_moisture(cities: DataFrame, grid_points: DataFrame) -> DataFrame:
    """Return precipitation and the nearest pressure level's humidity for each city and time.

    `cities` must have coordinates and an `altitude`; `grid_points` comes from `grids.explode_grid`.
    If two levels are equally close to a city's pressure, the one nearer the ground is used.
    """
    snapped_cities = cities.withColumns(
        {axis: grid_nearest(axis) for axis in POINT_COLUMNS}
    )
    snapped_cities = Lookup.of(
        snapped_cities.withColumn(
            "pressure_hpa", standard_pressure_hpa(F.col("altitude"))
        )
    )
    level = F.regexp_extract("variable", r"\Aq_level_([1-9]\d*)\z", 1).try_cast("int")
    is_precip = F.col("variable") == "tp"
    value = F.col("grid_value")
    city_cells = Lookup.of(snapped_cities.rows.select(*POINT_COLUMNS).distinct())
    matched = city_cells.attach_to(
        grid_points.filter(is_precip | all_not_null(level)),
        POINT_COLUMNS,
        ["date_unix"],
    )
    humidity = F.when(
        all_not_null(level), F.struct(level.alias("hpa"), value.alias("humidity"))
    )
    profiles = (
        winning_cells(matched)
        .groupBy(*HISTORY_KEY)
        .agg(
            F.collect_list(humidity).alias("levels"),
            F.max(F.when(is_precip, value)).alias("metres"),
        )
    )

    def level_sort_key(entry: Column) -> Column:
        pressure_diff = F.abs(entry.hpa - F.col("pressure_hpa"))
        return F.when(
            all_not_null(pressure_diff),
            F.struct(pressure_diff, -entry.hpa, entry.alias("level")),
        )

    nearest = F.array_min(F.transform("levels", level_sort_key))["level"]
    return (
        snapped_cities.attach_to(profiles, POINT_COLUMNS, ["date_unix"])
        .withColumn("nearest", nearest)
        .select(
            "city",
            "date_unix",
            "altitude",
            "pressure_hpa",
            F.col("nearest.hpa").alias("level_hpa"),
            F.col("nearest.humidity").alias("specific_humidity"),
            (F.col("metres") * 1000).alias("tp_mm"),
        )
    )
