"""Geospatial expressions for a spherical Earth and the quarter-degree grid."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
GRID_STEP = 0.25


def distance_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(
        F.radians(as_column(other_latitude) - as_column(latitude)) / 2
    )
    sin_half_dlon = F.sin(
        F.radians(as_column(other_longitude) - as_column(longitude)) / 2
    )
    cos_lat_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )


def cartesian_km(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y`, `z`, avoiding edge cases at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }


def cell_index(degrees: ColumnOrName, cell_size: Column | float = 1.0) -> Column:
    """Return a coordinate's cell index on a grid of `cell_size` degrees; cell 0 starts at 0."""
    return F.floor(as_column(degrees) / cell_size).cast("int")


def nearest_index(degrees: ColumnOrName, lines_per_degree: float) -> Column:
    """Return the index of the nearest grid line; ties round to the higher index."""
    return F.floor(as_column(degrees) * lines_per_degree + 0.5)


def grid_floor(degrees: ColumnOrName) -> Column:
    return F.floor(as_column(degrees) / GRID_STEP) * GRID_STEP


def grid_ceiling(degrees: ColumnOrName) -> Column:
    return F.ceil(as_column(degrees) / GRID_STEP) * GRID_STEP


def grid_nearest(degrees: ColumnOrName) -> Column:
    return nearest_index(degrees, 1 / GRID_STEP) * GRID_STEP


def geo_point(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return a struct of `lat` and `lon`, or null unless both are numeric."""
    lat = as_column(latitude).try_cast("double")
    lon = as_column(longitude).try_cast("double")
    return F.when(
        lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon"))
    )
