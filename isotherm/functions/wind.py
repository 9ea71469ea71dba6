"""Conversions between eastward/northward wind components and wind speed/direction."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName, as_column


def wind_speed(east: ColumnOrName = "u10", north: ColumnOrName = "v10") -> Column:
    east, north = as_column(east), as_column(north)
    return F.sqrt(east * east + north * north)


def wind_direction(
    east: ColumnOrName = "u10",
    north: ColumnOrName = "v10",
    convention: Literal["cartesian", "compass"] = "cartesian",
) -> Column:
    """Return the direction the wind blows from, in degrees within [0, 360), or 180 when calm.

    A Cartesian angle is measured anticlockwise from east, a compass bearing clockwise from north.
    """
    east, north = as_column(east), as_column(north)
    heading = {"cartesian": F.atan2(north, east), "compass": F.atan2(east, north)}[
        convention
    ]
    is_calm = (east == 0) & (north == 0)
    return F.when(is_calm, 180.0).otherwise(
        F.pmod(F.degrees(heading) + 180, F.lit(360.0))
    )


def wind_components(speed: ColumnOrName, bearing: ColumnOrName) -> dict[str, Column]:
    """Compute `u10` and `v10` given the wind speed and the compass bearing it blows from."""
    speed = as_column(speed)
    angle = F.radians(bearing)
    return {"u10": -speed * F.sin(angle), "v10": -speed * F.cos(angle)}
