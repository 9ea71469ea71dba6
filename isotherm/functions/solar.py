"""Estimate solar radiation, which is present in the history but missing from live observations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName, as_column
from isotherm.functions.clock import HOUR
from isotherm.functions.units import percent_to_fraction

# The solar constant in W/m², the Earth's axial tilt in degrees, and the fraction of sunlight
# blocked by a fully overcast sky.
SOLAR_CONSTANT = 1366.9
AXIAL_TILT = 23.45
OVERCAST_LOSS = 0.75


def declination(day_of_year: ColumnOrName) -> Column:
    """Compute the solar declination in degrees using Cooper's equation."""
    return AXIAL_TILT * F.sin(F.radians(360 / 365 * (284 + as_column(day_of_year))))


def zenith_cosine(
    latitude: ColumnOrName, day_of_year: ColumnOrName, hour: ColumnOrName
) -> Column:
    """Compute the cosine of the solar zenith angle, treating civil time as solar time."""
    lat_rad = F.radians(latitude)
    declination_rad = F.radians(declination(day_of_year))
    hour_angle = F.radians(15 * (as_column(hour) - 12))
    return F.sin(lat_rad) * F.sin(declination_rad) + F.cos(lat_rad) * F.cos(
        declination_rad
    ) * F.cos(hour_angle)


def solar_radiation(
    cloud_percent: ColumnOrName,
    latitude: ColumnOrName,
    day_of_year: ColumnOrName,
    hour: ColumnOrName,
) -> Column:
    """Estimate hourly surface solar radiation in J/m²: 0 at night, null if any input is null."""
    transmittance = 1 - OVERCAST_LOSS * F.pow(percent_to_fraction(cloud_percent), 3)
    energy = (
        HOUR
        * SOLAR_CONSTANT
        * transmittance
        * zenith_cosine(latitude, day_of_year, hour)
    )
    return F.when(energy < 0, 0.0).otherwise(energy)
