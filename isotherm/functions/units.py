"""Unit conversions between the provider, the history and the dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName, as_column

FREEZING_KELVIN = 273.15

# Air temperatures outside this range, in kelvin, indicate a faulty sensor or a wrong unit.
PLAUSIBLE_KELVIN = (180.0, 340.0)


def kelvin_to_celsius(kelvin: ColumnOrName) -> Column:
    return as_column(kelvin) - FREEZING_KELVIN


def hpa_to_pa(hectopascals: ColumnOrName) -> Column:
    return as_column(hectopascals) * 100


def percent_to_fraction(percent: ColumnOrName) -> Column:
    return as_column(percent) / 100


def per_ten_thousand(value: ColumnOrName) -> Column:
    """Scale a humidity percentage to the order of magnitude of specific humidity."""
    return as_column(value) / 10_000


def total_precipitation(rain: ColumnOrName, snow: ColumnOrName) -> Column:
    """Sum rain and snow in mm, treating null as 0 because the provider omits zero amounts."""
    return F.coalesce(rain, F.lit(0.0)) + F.coalesce(snow, F.lit(0.0))


def nan_to_null(value: ColumnOrName) -> Column:
    return F.nanvl(value, F.lit(None))
