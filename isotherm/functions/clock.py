"""Date and time arithmetic on UTC epoch seconds."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 24 * HOUR

# Periods of the model's cyclical time features. The year is fixed at 365 days, counted from 1970.
CYCLES = {"day": DAY, "year": 365 * DAY}

_TIMESTAMP_RANGE_SECONDS = 9 * 10**12
_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def floor_to(seconds: ColumnOrName, step: int) -> Column:
    """Round epoch seconds down to a multiple of `step`, including for times before 1970."""
    return as_column(seconds) - F.pmod(seconds, F.lit(step))


def hour_start(seconds: ColumnOrName) -> Column:
    """Round epoch seconds down to the start of the hour."""
    return floor_to(seconds, HOUR)


def utc_hour(seconds: ColumnOrName) -> Column:
    """Return the UTC hour of day (0-23)."""
    return (F.pmod(seconds, F.lit(DAY)) / HOUR).cast("int")


def utc_day(seconds: ColumnOrName) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(F.floor(as_column(seconds) / DAY).try_cast("int"))


def as_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return F.timestamp_seconds(_null_if_out_of_range(seconds))


def iso_text(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as yyyy-MM-ddTHH:mm:ss."""
    return F.replace(_format_wall_clock_time(seconds), F.lit(" "), F.lit("T"))


def clock_text(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as HH:mm:ss."""
    return F.substring_index(_format_wall_clock_time(seconds), " ", -1)


def parse_iso(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss with an optional Z or offset (default UTC); null if invalid."""
    text = as_column(text)
    text_with_zone = F.when(text.rlike(_ISO_TIME + r"\z"), F.concat(text, F.lit("Z")))
    text_with_zone = text_with_zone.when(
        text.rlike(_ISO_TIME + r"(Z|[+-]\d\d:\d\d)\z"), text
    )
    return text_with_zone.try_cast("timestamp")


def local_day_of_year(seconds: ColumnOrName, utc_offset: ColumnOrName) -> Column:
    """Return the day of year (1-366) in a time zone `utc_offset` seconds ahead of UTC."""
    return F.dayofyear(utc_day(F.try_add(seconds, utc_offset)))


def local_decimal_hour(seconds: ColumnOrName, utc_offset: ColumnOrName) -> Column:
    """Return fractional hours since midnight in a time zone `utc_offset` seconds ahead of UTC."""
    return F.pmod(F.try_add(seconds, utc_offset), F.lit(DAY)) / HOUR


def cyclic_encode(seconds: ColumnOrName, cycle: str, period: int) -> dict[str, Column]:
    """Return the position within a cycle in seconds, along with its sine and cosine encoding."""
    position = F.pmod(seconds, F.lit(period))
    angle = position * math.tau / period
    return {
        f"time_of_{cycle}": position,
        f"sine_{cycle}": F.sin(angle),
        f"cosine_{cycle}": F.cos(angle),
    }


def time_features(seconds: ColumnOrName = "date_unix") -> dict[str, Column]:
    """Return the model's six time features as a mapping for `DataFrame.withColumns`."""
    return {
        name: column
        for cycle, period in CYCLES.items()
        for name, column in cyclic_encode(seconds, cycle, period).items()
    }


def _null_if_out_of_range(seconds: ColumnOrName) -> Column:
    seconds = as_column(seconds)
    return F.when(
        seconds.between(-_TIMESTAMP_RANGE_SECONDS, _TIMESTAMP_RANGE_SECONDS), seconds
    )


def _format_wall_clock_time(seconds: ColumnOrName) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _null_if_out_of_range(seconds), epoch).cast(
        "string"
    )
