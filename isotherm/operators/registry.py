"""The ordered registry of monitored cities, with its geocoding and elevation lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.geo import grid_ceiling, grid_floor, nearest_index
from isotherm.functions.names import normalize_name
from isotherm.operators.joins import prepare_for_skew_join
from isotherm.operators.ordering import with_row_number
from isotherm.operators.picks import first_by
from isotherm.schemas import POINT_COLUMNS

ENTRY_COLUMNS = ("name", "country", *POINT_COLUMNS, "altitude")
ELEVATION_SAMPLES_PER_DEGREE = 100

# Each key's commands are processed in blocks of this many consecutive ids.
_COMMAND_BLOCK_SIZE = 2**16


def registry_summary(stations: DataFrame) -> DataFrame:
    """Return one row with the entry count and coordinate bounds. Unknown bounds default to 0."""
    bounds = [
        F.coalesce(agg_func(axis), F.lit(0.0)).alias(f"{prefix}_{axis}")
        for axis in POINT_COLUMNS
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    return stations.agg(F.count("*").alias("station_count"), *bounds)


def list_stations(stations: DataFrame) -> DataFrame:
    """Return each entry with its `list_position` and the registry summary columns."""
    summary = registry_summary(stations).select(F.struct("*")).scalar()
    numbered = with_row_number(stations, ["seq"], "list_position").withColumn(
        "summary", summary
    )
    return numbered.select("seq", "list_position", *ENTRY_COLUMNS, "summary.*")


def grid_bbox_aggregates() -> list[Column]:
    """Return aggregates for the smallest grid-aligned bounding box of a group of places."""
    return [
        grid_ceiling(F.max("latitude")).alias("north"),
        grid_floor(F.min("longitude")).alias("west"),
        grid_floor(F.min("latitude")).alias("south"),
        grid_ceiling(F.max("longitude")).alias("east"),
    ]


def get_city_locations(stations: DataFrame) -> DataFrame:
    """Return each named `city` with the `seq` and position of its first entry with coordinates."""
    valid_stations = stations.filter(
        (F.col("name") != "") & all_not_null(*POINT_COLUMNS)
    )
    return first_by(
        valid_stations.select(F.col("name").alias("city"), "seq", *POINT_COLUMNS),
        ["city"],
        ["seq"],
    )


def find_entries(stations: DataFrame, names: DataFrame) -> DataFrame:
    """Return the match count and first matching entry for each distinct `name`."""
    first_entries = first_by(stations, ["name"], ["seq"], F.count("*").alias("entries"))
    joined = (
        names.select("name")
        .filter(all_not_null("name"))
        .distinct()
        .join(first_entries, "name", "left")
    )
    return joined.fillna({"entries": 0}).select(
        "name", "entries", "seq", *ENTRY_COLUMNS[1:]
    )


def duplicate_entries(stations: DataFrame) -> DataFrame:
    """Return the entries whose normalized name is registered more than once."""
    keyed = stations.select(
        "seq", "name", *POINT_COLUMNS, normalize_name("name").alias("name_key")
    )
    keyed = keyed.filter(F.trim("name") != "")
    groups = keyed.groupBy("name_key").agg(
        F.count("*").alias("entries"),
        F.min(F.struct("seq", "name", *POINT_COLUMNS)).alias("first"),
    )
    first = F.col("first")
    same_place = (F.col("latitude") == first.latitude) & (
        F.col("longitude") == first.longitude
    )
    return keyed.join(
        prepare_for_skew_join(groups.filter(F.col("entries") > 1)), "name_key"
    ).select(
        "seq",
        "name_key",
        "entries",
        first.seq.alias("first_seq"),
        (F.col("name") == first["name"]).alias("same_spelling"),
        same_place.eqNullSafe(True).alias("same_place"),
    )


def geocode(
    places: DataFrame, gazetteer: DataFrame, on: Sequence[str] = ("name",)
) -> DataFrame:
    """Add the count of `candidates` with coordinates that match `on`, and the top-ranked match."""
    rank_cols = ["match_rank", "place_id"]
    coordinates = [F.col("lat").alias("latitude"), F.col("lon").alias("longitude")]
    candidates = gazetteer.filter(all_not_null("lat", "lon")).select(
        *on, *rank_cols, *coordinates
    )
    best_matches = first_by(
        candidates, on, rank_cols, F.count("*").alias("candidates")
    ).drop("match_rank")
    return places.join(prepare_for_skew_join(best_matches), list(on), "left").fillna(
        {"candidates": 0}
    )


def compare_geocoding(commands: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the `geocode_additions` results alongside the place matched on name and country."""
    geocoded_by_country = geocode(commands, gazetteer, on=("name", "country"))
    country_matches = geocoded_by_country.select(
        "command_id", "command", "name", F.col("place_id").alias("country_place_id")
    )
    return geocode_additions(country_matches, gazetteer).select(
        "command_id",
        "name",
        "candidates",
        "place_id",
        *POINT_COLUMNS,
        "country_place_id",
    )


def with_elevation(places: DataFrame, elevations: DataFrame) -> DataFrame:
    """Add `sample_id` and `elevation` of the first terrain sample in each place's cell."""
    cell_keys = {
        f"{axis}_cell": nearest_index(axis, ELEVATION_SAMPLES_PER_DEGREE)
        for axis in POINT_COLUMNS
    }
    samples = elevations.withColumns(cell_keys).select(
        *cell_keys, "sample_id", "elevation"
    )
    first_samples = prepare_for_skew_join(
        first_by(samples, list(cell_keys), ["sample_id"])
    )
    return (
        places.withColumns(cell_keys)
        .join(first_samples, list(cell_keys), "left")
        .drop(*cell_keys)
    )


def geocode_additions(commands: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Geocode the 'add' commands. Those with a null `place_id` cannot be applied."""
    return geocode(commands.filter(F.col("command") == "add"), gazetteer)


def apply_commands(
    stations: DataFrame,
    commands: DataFrame,
    gazetteer: DataFrame,
    elevations: DataFrame,
) -> DataFrame:
    """Apply all 'add' and 'remove' commands to the registry and assign each `list_position`.

    No sequential replay is needed: an entry is kept iff there is no later 'remove' for its name.
    """
    added = with_elevation(
        geocode_additions(commands, gazetteer).filter(all_not_null("place_id")),
        elevations,
    )
    entries = stations.select("seq", *ENTRY_COLUMNS).unionByName(
        added.withColumnRenamed("elevation", "altitude").select(
            "command_id", *ENTRY_COLUMNS
        ),
        allowMissingColumns=True,
    )
    removals = (
        commands.filter(F.col("command") == "remove")
        .groupBy("name")
        .agg(F.max("command_id").alias("last_removal"))
    )
    is_active = F.col("last_removal").isNull() | (
        F.col("command_id") > F.col("last_removal")
    )
    active_entries = entries.join(
        prepare_for_skew_join(removals), "name", "left"
    ).filter(is_active)
    numbered = with_row_number(
        active_entries, [F.asc_nulls_last("seq"), "command_id"], "list_position"
    )
    return numbered.select("list_position", "seq", "command_id", *ENTRY_COLUMNS)


def entry_validity_periods(
    stations: DataFrame, commands: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return validity periods (`since`, `until`) of entries that can be first at their coordinates.

    An entry is valid from the `issued_at` of its 'add' to that of the earliest later 'remove' for
    its name; null means unbounded. Existing entries have a `seq`; added ones have a `command_id`.
    """
    removed_at = F.when(F.col("command") == "remove", F.col("issued_at"))
    named_commands = commands.filter(all_not_null("name")).withColumn(
        "removed_at", removed_at
    )
    first_removals = named_commands.groupBy("name").agg(
        F.min("removed_at").alias("until")
    )
    existing = stations.filter(all_not_null(*POINT_COLUMNS)).join(
        prepare_for_skew_join(first_removals), "name", "left"
    )
    existing = first_by(
        existing.select("seq", "name", *POINT_COLUMNS, "until"),
        [*POINT_COLUMNS, "until"],
        ["seq"],
    )

    commands_with_end = _with_preceding_min(
        named_commands, ["name"], -F.col("command_id"), "removed_at", "until"
    )
    added = geocode_additions(commands_with_end, gazetteer).filter(
        all_not_null("place_id")
    )
    added = added.select(
        "command_id", "name", *POINT_COLUMNS, F.col("issued_at").alias("since"), "until"
    )
    added = _with_preceding_min(
        added, [*POINT_COLUMNS, "until"], F.col("command_id"), "since", "covered"
    )
    extends_coverage = F.col("covered").isNull() | (F.col("since") < F.col("covered"))
    return existing.unionByName(
        added.filter(extends_coverage).drop("covered"), allowMissingColumns=True
    )


def _with_preceding_min(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the minimum `value_col` over a key's preceding rows, sorted by the integer `order_by`."""
    blocks = df.withColumns(
        {"_key": F.struct(*keys), "_block": F.floor(order_by / _COMMAND_BLOCK_SIZE)}
    )

    def min_over_preceding(column: str, *partition_by: str, order_by: Column) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return F.min(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    preceding_block_mins = (
        blocks.groupBy("_key", "_block")
        .agg(F.min(value_col).alias("_least"))
        .withColumn(
            "_least", min_over_preceding("_least", "_key", order_by=F.col("_block"))
        )
    )
    preceding_min = F.least(
        "_least", min_over_preceding(value_col, "_key", "_block", order_by=order_by)
    )
    joined = blocks.join(preceding_block_mins, ["_key", "_block"]).withColumn(
        output_col, preceding_min
    )
    return joined.drop("_key", "_block", "_least")
