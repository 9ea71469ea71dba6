"""Edit the city registry and save the result."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.operators.registry import geocode_additions, apply_commands
from isotherm.sources.registry_json import write_stations
from isotherm.sources.tables import literal_table
from isotherm.sources.versions import save_snapshot

log = logging.getLogger(__name__)


def update_registry(
    stations: DataFrame,
    commands: DataFrame,
    gazetteer: DataFrame,
    elevations: DataFrame,
    location: str,
) -> DataFrame:
    """Apply the commands, save the new registry at `location` and return it.

    Add commands that fail geocoding are written to `location/rejected_adds`.
    """
    unmatched_df = geocode_additions(commands, gazetteer).filter(
        ~all_not_null("place_id")
    )
    rejected_df = save_snapshot(
        unmatched_df.select("command_id", "name", "country"),
        f"{location}/rejected_adds",
    )
    if count := rejected_df.count():
        log.warning(
            "%d cities could not be geocoded; see %s/rejected_adds", count, location
        )
    registry = apply_commands(stations, commands, gazetteer, elevations)
    write_stations(registry.withColumn("seq", F.col("list_position")), location)
    return registry


def build_registry_commands(
    spark: SparkSession, command: str, names: Sequence[str], country: str | None = None
) -> DataFrame:
    """Build a DataFrame of 'add' or 'remove' commands from a short list of city names."""
    rows = [
        (command_id, command, name, country)
        for command_id, name in enumerate(names, start=1)
    ]
    return literal_table(
        spark, rows, "command_id bigint, command string, name string, country string"
    )
