"""Process many extract requests in a single pass over the grid archive.

Requests are matched in two steps. Their date and time filters prune messages before decoding. Their
bounding boxes are indexed by a few tiles each, which turns the spatial match into an equi-join.

The matched rows are then shuffled once, by request. That partitioning is used both to deduplicate
cells by precedence and to write each request's files.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName, all_not_null
from isotherm.functions.clock import HOUR, MINUTE, utc_day, utc_hour
from isotherm.functions.geo import cell_index
from isotherm.functions.grid_codes import grid_valid_time, variable_name
from isotherm.operators.grids import CELL, explode_grid, winning_cells
from isotherm.operators.joins import Lookup
from isotherm.schemas import POINT_COLUMNS
from isotherm.session import partition_bytes
from isotherm.workspace import materialize

# Maps the archive's long variable names, used in requests, to the short names used in its files.
SHORT_NAMES = {
    "10m_u_component_of_wind": "10u",
    "10m_v_component_of_wind": "10v",
    "2m_temperature": "2t",
    "mean_sea_level_pressure": "msl",
    "surface_pressure": "sp",
    "surface_solar_radiation_downwards": "ssrd",
    "total_cloud_cover": "tcc",
}

# Tile sizes in degrees are powers of this factor. An area's extent is at most this many tiles.
_TILE_GROWTH_FACTOR = 4

# Estimated in-memory size of a matched row: ten fields, a variable name and a filename.
_ROW_BYTES = 128

_BBOX_COLUMNS = ("north", "west", "south", "east")
_TILE_KEY = ("tile_degrees", "tile_row", "tile_column")
_VARIABLE_MONTH_KEY = ("variable", "year", "month")
_REQUEST_COLUMNS = ("request_id", "filename")
_GRID_ROW_KEY = ("date_unix", "variable", "latitude")


def subset_grid(
    valid_messages: DataFrame, requests: DataFrame, *, blank_rows: bool = False
) -> DataFrame:
    """Return one row per request and matching cell of `valid_messages`.

    A request filters by variable, date, time of day and area. Its rows are in one partition, or in
    several if it is large. `blank_rows` adds a placeholder row with a null cell for every request.
    """
    # Add a surrogate key so that requests with the same ID each keep their own cells.
    numbered_requests = requests.withColumn(
        "request_no", F.monotonically_increasing_id()
    )
    request_index = Lookup.of(index_requests_by_tile(numbered_requests))
    points = _assign_requested_tiles(
        explode_grid(filter_requested_messages(valid_messages, requests)), request_index
    )
    location_counts = materialize(_count_by_location(points))
    sizes = materialize(_estimate_request_sizes(location_counts, request_index))
    size = F.col("points")
    if _sum_column(sizes, F.col("points") - F.col("cells")) > _sum_column(
        location_counts, "points"
    ):
        # Deduplicate first: shuffling all points is cheaper than joining superseded ones to requests.
        points = winning_cells(points, *_TILE_KEY)
        size = F.col("cells")
    matches = _match_points_to_requests(points, request_index)
    if blank_rows:
        matches = matches.unionByName(
            requests.select(*_REQUEST_COLUMNS), allowMissingColumns=True
        )
    matches = _repartition_by_request(
        matches, sizes.select("request_id", size.alias("size"))
    )
    cells = winning_cells(matches, *_REQUEST_COLUMNS, "request_no", "part")
    return cells.select(*_REQUEST_COLUMNS, *CELL, "grid_value")


def filter_requested_messages(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep the messages whose day and hour are requested for their variable and month."""
    hours = F.transform("times", lambda time: (time / 100).cast("int"))
    request_masks = (
        _normalize_requests(requests)
        .withColumns({"days": _to_bitmask(F.col("days")), "hours": _to_bitmask(hours)})
        .withColumn("variable", F.explode("variables"))
        .withColumn("year", F.explode("years"))
        .withColumn("month", F.explode("months"))
        .groupBy(*_VARIABLE_MONTH_KEY)
        .agg(F.bit_or("days").alias("days"), F.bit_or("hours").alias("hours"))
    )
    enriched = messages.withColumns(
        {"variable": variable_name(), "valid": grid_valid_time()}
    )
    # Fill nulls so the join does not re-parse the time for each nullable field. -1 never matches.
    enriched = enriched.withColumns(_calendar_columns("valid")).fillna(
        -1, ["valid", "year", "month", "day"]
    )
    return (
        Lookup.of(request_masks)
        .attach_to(enriched, _VARIABLE_MONTH_KEY, ["path", "message_no"])
        .filter(
            F.getbit("days", F.col("day")) + F.getbit("hours", utc_hour("valid")) == 2
        )
        .select(*messages.columns)
    )


def index_requests_by_tile(requests: DataFrame) -> DataFrame:
    """Explode each valid request into one row per tile its area intersects (at most 25)."""
    north, west, south, east = (_clamp_degrees(edge) for edge in _BBOX_COLUMNS)
    extent = F.greatest(north - south, east - west, F.lit(_TILE_GROWTH_FACTOR))
    tile_size = F.pow(
        _TILE_GROWTH_FACTOR, F.ceil(F.log(float(_TILE_GROWTH_FACTOR), extent)) - 1
    )
    return (
        _normalize_requests(requests)
        .withColumn("tile_degrees", tile_size)
        .withColumn(
            "tile_row", F.explode(F.sequence(_tile_index(south), _tile_index(north)))
        )
        .withColumn(
            "tile_column", F.explode(F.sequence(_tile_index(west), _tile_index(east)))
        )
    )


def _assign_requested_tiles(points: DataFrame, request_index: Lookup) -> DataFrame:
    """Return one row per point and requested tile that contains it."""
    # Safe to broadcast: there are under 600,000 tiles across all sizes, regardless of request count.
    requested_tiles = F.broadcast(request_index.rows.select(*_TILE_KEY).distinct())
    tile_sizes = [
        size
        for (size,) in request_index.rows.select("tile_degrees").distinct().collect()
    ]
    return (
        points.withColumn(
            "tile_degrees", F.explode(F.lit(tile_sizes).cast("array<double>"))
        )
        .withColumns(
            {
                "tile_row": _tile_index("latitude"),
                "tile_column": _tile_index("longitude"),
            }
        )
        .join(requested_tiles, list(_TILE_KEY), "left_semi")
    )


def _match_points_to_requests(points: DataFrame, request_index: Lookup) -> DataFrame:
    """Return one row per request and matching point."""
    is_match = _in_area()
    for name, value in {
        "variable": F.col("variable"),
        **_calendar_columns("date_unix"),
    }.items():
        is_match &= F.array_contains(f"{name}s", value)
    # Salt by time and variable to keep a message's points together, which compresses well.
    matches = request_index.attach_to(
        points, _TILE_KEY, ["date_unix", "variable"]
    ).filter(is_match)
    return matches.select(
        *_REQUEST_COLUMNS, "request_no", *CELL, "grid_value", "precedence"
    )


def _count_by_location(points: DataFrame) -> DataFrame:
    """Count the `points` and approximate distinct `cells` per latitude and longitude."""
    n_cells = F.approx_count_distinct(F.xxhash64(*CELL), rsd=0.2)
    return points.groupBy(*_TILE_KEY, *POINT_COLUMNS).agg(
        F.count("*").alias("points"), n_cells.alias("cells")
    )


def _estimate_request_sizes(
    location_counts: DataFrame, request_index: Lookup
) -> DataFrame:
    """Estimate an upper bound on each request's `points` and `cells`. Only affects performance.

    At each location in a request's area, the cell count is capped at the number of variable, date
    and time combinations requested.
    """
    filter_columns = ("variables", "years", "months", "days", "times")
    n_combinations = math.prod(
        F.array_size(name).cast("double") for name in filter_columns
    )
    selectivity = F.least(n_combinations / F.col("cells"), F.lit(1.0))
    return (
        request_index.attach_to(location_counts, _TILE_KEY, POINT_COLUMNS)
        .filter(_in_area())
        .groupBy("request_id")
        .agg(
            *[
                F.sum(selectivity * F.col(name)).alias(name)
                for name in ("points", "cells")
            ]
        )
    )


def _repartition_by_request(df: DataFrame, sizes: DataFrame) -> DataFrame:
    """Repartition by request and `part`, given each request's `size` in rows.

    The partition count scales with the row count to keep partition size bounded. A request too
    large for one partition is split by grid row, so all points of a cell stay in the same partition.
    """
    spark = df.sparkSession
    partitions_needed = F.col("size") * _ROW_BYTES / partition_bytes(spark)
    n_partitions = max(
        math.ceil(_sum_column(sizes, partitions_needed)),
        spark.sparkContext.defaultParallelism,
    )
    oversized = Lookup.of(
        sizes.filter(partitions_needed > 1).select(
            "request_id", F.ceil(partitions_needed).alias("parts")
        )
    )
    return (
        oversized.attach_to(df, ["request_id"], _GRID_ROW_KEY, "left")
        .withColumn(
            "part", F.pmod(F.hash(*_GRID_ROW_KEY), F.coalesce("parts", F.lit(1)))
        )
        .repartition(n_partitions, "request_id", "part")
    )


def _sum_column(df: DataFrame, column: ColumnOrName) -> float:
    return df.agg(F.sum(column)).first()[0] or 0


def _in_area() -> Column:
    north, west, south, east = map(F.col, _BBOX_COLUMNS)
    return F.col("latitude").between(south, north) & F.col("longitude").between(
        west, east
    )


def _normalize_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with a valid area, map variables to short names and parse dates and times."""
    north, west, south, east = map(F.col, _BBOX_COLUMNS)
    short_names = F.create_map(
        *[F.lit(name) for pair in SHORT_NAMES.items() for name in pair]
    )
    variables = F.array_distinct(
        F.transform("variables", lambda name: short_names[name])
    )
    patterns = {
        "years": r"\d{4}",
        "months": r"\d\d",
        "days": r"\d\d",
        "times": r"\d\d:\d\d",
    }
    return (
        requests.filter(F.array_size("area") == len(_BBOX_COLUMNS))
        .withColumns(
            {
                edge: F.get("area", position)
                for position, edge in enumerate(_BBOX_COLUMNS)
            }
        )
        .filter(all_not_null(*_BBOX_COLUMNS) & (south <= north) & (west <= east))
        .withColumn("variables", variables)
        .withColumns(
            {name: _parse_integers(name, pattern) for name, pattern in patterns.items()}
        )
        .drop("area")
    )


def _parse_integers(array_column: str, pattern: str) -> Column:
    """Parse the entries that fully match `pattern` into distinct integers; 06:30 becomes 630."""
    valid_entries = F.filter(array_column, lambda text: text.rlike(rf"\A{pattern}\z"))
    return F.array_distinct(
        F.transform(valid_entries, lambda text: F.replace(text, F.lit(":")).cast("int"))
    )


def _to_bitmask(positions: Column) -> Column:
    def set_bit(mask: Column, position: Column) -> Column:
        return mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        )

    return F.aggregate(positions, F.lit(0).cast("bigint"), set_bit)


def _calendar_columns(time_column: str) -> dict[str, Column]:
    day = utc_day(time_column)
    time = utc_hour(time_column) * 100 + (
        F.pmod(time_column, F.lit(HOUR)) / MINUTE
    ).cast("int")
    return {"year": F.year(day), "month": F.month(day), "day": F.day(day), "time": time}


def _tile_index(degrees: ColumnOrName) -> Column:
    return cell_index(_clamp_degrees(degrees), F.col("tile_degrees"))


def _clamp_degrees(degrees: ColumnOrName) -> Column:
    """Clamp to [-360, 360] so that out-of-range coordinates fall into the outermost tile."""
    return F.greatest(F.lit(-360.0), F.least(degrees, F.lit(360.0)))
