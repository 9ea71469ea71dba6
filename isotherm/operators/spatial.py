"""Spatial operations on cities and grid points: neighbour search, interpolation and clustering."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.geo import EARTH_RADIUS_KM, GRID_STEP, distance_km, grid_floor
from isotherm.functions.units import nan_to_null
from isotherm.operators.joins import Lookup
from isotherm.operators.medians import with_median_values
from isotherm.operators.proximity import (
    build_neighbourhoods,
    nested_cubes,
    join_within_distance,
    with_cluster,
)
from isotherm.operators.readings import hourly_readings
from isotherm.operators.registry import grid_bbox_aggregates, get_city_locations
from isotherm.schemas import CITY_HOUR_KEY, POINT_COLUMNS
from isotherm.workspace import materialize

# Distances that differ by less than this are ties.
TIE_TOLERANCE_KM = 1e-6

# The corners of a grid cell, as steps north and east of its south-west corner.
_CORNER_OFFSETS = {
    "south_west": (0, 0),
    "south_east": (0, 1),
    "north_west": (1, 0),
    "north_east": (1, 1),
}
_CELL_KEY = ("cell_south", "cell_west")
_NUM_GRID_COLUMNS = round(360 / GRID_STEP)


def find_nearest_points(
    stations: DataFrame, history: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Find each registry entry's nearest grid point with history within `radius_km`, if any."""
    locations = (
        stations.select(*POINT_COLUMNS).filter(all_not_null(*POINT_COLUMNS)).distinct()
    )
    # The grid spacing bounds the number of candidates per location.
    min_distance = F.min("distance_km").over(Window.partitionBy(*POINT_COLUMNS))
    nearest = (
        join_within_distance(
            locations, history.select(*POINT_COLUMNS).distinct(), radius_km
        )
        .withColumn(
            "is_nearest", F.col("distance_km") <= min_distance + TIE_TOLERANCE_KM
        )
        .filter("is_nearest")
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.min(F.struct("other_latitude", "other_longitude", "distance_km")).alias(
                "nearest"
            )
        )
    )
    return stations.join(nearest, list(POINT_COLUMNS), "left").select(
        "seq",
        F.col("nearest.other_latitude").alias("grid_latitude"),
        F.col("nearest.other_longitude").alias("grid_longitude"),
        "nearest.distance_km",
    )


def grid_to_cities(stations: DataFrame, history: DataFrame) -> DataFrame:
    """Bilinearly interpolate each city's hourly temperature from its four surrounding grid points.

    Corner values are aggregated once per cell and hour, however many cities share the cell.
    """
    city_lookup = Lookup.of(
        get_city_locations(stations).withColumns(
            dict(zip(_CELL_KEY, map(grid_floor, POINT_COLUMNS)))
        )
    )
    south, west = map(F.col, _CELL_KEY)
    corners = [
        F.struct(
            F.lit(name).alias("corner"),
            (south + lat_offset * GRID_STEP).alias("latitude"),
            (west + lon_offset * GRID_STEP).alias("longitude"),
        )
        for name, (lat_offset, lon_offset) in _CORNER_OFFSETS.items()
    ]
    corner_lookup = Lookup.of(
        city_lookup.rows.select(*_CELL_KEY)
        .distinct()
        .select("*", F.inline(F.array(*corners)))
    )
    cell_hours = (
        corner_lookup.attach_to(history, POINT_COLUMNS, ["date_unix"])
        .groupBy(*_CELL_KEY, "date_unix")
        .agg(
            *[
                F.max(F.when(F.col("corner") == name, nan_to_null("t2m"))).alias(name)
                for name in _CORNER_OFFSETS
            ]
        )
        .filter(all_not_null(*_CORNER_OFFSETS))
    )
    lat_frac = (F.col("latitude") - south) / GRID_STEP
    lon_frac = (F.col("longitude") - west) / GRID_STEP
    interpolated = sum(
        (lat_frac if lat_offset else 1 - lat_frac)
        * (lon_frac if lon_offset else 1 - lon_frac)
        * F.col(name)
        for name, (lat_offset, lon_offset) in _CORNER_OFFSETS.items()
    )
    return city_lookup.attach_to(cell_hours, _CELL_KEY, ["date_unix"]).select(
        "city", "date_unix", interpolated.alias("t2m")
    )


def cities_to_grid(observations: DataFrame, radius_km: float = 30.0) -> DataFrame:
    """Interpolate hourly temperatures onto grid nodes by inverse distance weighting.

    The grid is regular, so each reading is exploded to the nodes within `radius_km` without a join.
    """
    angular_radius = radius_km / EARTH_RADIUS_KM
    latitude, longitude = map(F.col, POINT_COLUMNS)
    covers_pole = F.abs(latitude) + math.degrees(angular_radius) >= 90
    half_width = F.when(covers_pole, 180.0).otherwise(
        F.degrees(F.asin(math.sin(angular_radius) / F.cos(F.radians(latitude))))
    )
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), 2)
    return (
        hourly_readings(observations, *POINT_COLUMNS)
        .filter(all_not_null(*POINT_COLUMNS))
        .withColumn(
            "row", F.explode(_grid_lines(latitude, F.lit(math.degrees(angular_radius))))
        )
        .withColumn("column", F.explode(_grid_lines(longitude, half_width)))
        .withColumns(
            {
                "node_latitude": F.col("row") * GRID_STEP,
                "node_longitude": F.pmod(
                    F.col("column") * GRID_STEP + 180, F.lit(360.0)
                )
                - 180,
            }
        )
        .withColumn(
            "km", distance_km(*POINT_COLUMNS, "node_latitude", "node_longitude")
        )
        .filter((F.abs("node_latitude") <= 90) & (F.col("km") <= radius_km))
        .groupBy(
            "hour_unix", *[F.col(f"node_{axis}").alias(axis) for axis in POINT_COLUMNS]
        )
        .agg(
            F.count("*").alias("cities"),
            (F.sum(weight * F.col("t2m")) / F.sum(weight)).alias("t2m"),
        )
    )


def neighbour_deviations(
    observations: DataFrame,
    stations: DataFrame,
    radius_km: float = 25.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Compare each reading with the exact same-hour median of other cities within `radius_km`.

    This avoids a pairwise join. Cities with the same neighbourhood share a pool of readings,
    including their own, and each derives its leave-one-out median from the pool's middle values.
    """
    cities, cover = build_neighbourhoods(get_city_locations(stations), "seq", radius_km)
    readings = hourly_readings(observations).select(*CITY_HOUR_KEY, "t2m")
    pooled = with_median_values(
        readings, cities.withColumn("cubes", nested_cubes(radius_km)), cover
    )

    city_t2m = F.col("t2m")
    low = F.col("low")
    middle = F.col("middle")
    high = F.col("high")
    lower = F.when(city_t2m > low, low).otherwise(middle)
    upper = F.when(city_t2m > middle, middle).otherwise(high)
    median = F.when(F.col("neighbours") % 2 == 1, lower).otherwise((lower + upper) / 2)
    return (
        pooled.withColumn("neighbours", F.col("size") - 1)
        .filter(F.col("neighbours") >= min_neighbours)
        .select(
            *CITY_HOUR_KEY,
            "neighbours",
            median.alias("median_t2m"),
            (city_t2m - median).alias("departure"),
        )
    )


def cluster_regions(stations: DataFrame, radius_km: float = 15.0) -> DataFrame:
    """Find connected components of cities linked within `radius_km`, with grid bounding boxes."""
    cities = materialize(
        with_cluster(get_city_locations(stations), "seq", radius_km, "region_seq")
    )
    bboxes = cities.groupBy("region_seq").agg(
        F.count("*").alias("region_cities"), *grid_bbox_aggregates()
    )
    return (
        Lookup.of(bboxes)
        .attach_to(cities, ["region_seq"], ["city"])
        .select("city", *bboxes.columns)
    )


def _grid_lines(centre: Column, radius_deg: Column) -> Column:
    """Return the grid line indices within `radius_deg`, wrapping around the Earth at most once."""
    first = F.ceil((centre - radius_deg) / GRID_STEP - 1e-9)
    last = F.floor((centre + radius_deg) / GRID_STEP + 1e-9)
    return F.when(
        first <= last, F.sequence(first, F.least(last, first + _NUM_GRID_COLUMNS - 1))
    )
