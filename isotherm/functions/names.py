"""City name normalization and grouping keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName, all_not_null

UNKNOWN = "unknown"


def city_key(city: ColumnOrName = "city") -> Column:
    """Return the grouping key for streams: the exact city name, or 'unknown' if it is null."""
    return F.coalesce(city, F.lit(UNKNOWN))


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to Unicode NFC, then trim and lowercase it."""
    # Spark has no built-in NFC normalization, so call its bundled ICU library.
    compose_method = (F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"))
    return F.when(
        all_not_null(name),
        F.lower(F.trim(F.java_method(*compose_method, name, F.lit(False)))),
    )
