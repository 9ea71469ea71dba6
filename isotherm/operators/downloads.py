"""Plan the downloads needed to backfill the history of an area."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.clock import DAY, HOUR, floor_to, utc_day
from isotherm.functions.geo import GRID_STEP, cell_index, grid_floor
from isotherm.functions.units import nan_to_null
from isotherm.operators.extracts import SHORT_NAMES
from isotherm.operators.grids import Box
from isotherm.operators.presence import hour_bit
from isotherm.operators.registry import station_box
from isotherm.schemas import (
    MEASURES,
    POINT_COLUMNS,
    TABLE_SCHEMAS,
    conform_to_schema,
    wire_name,
)
from isotherm.sources.tables import literal_table

_PLAN_SCHEMA = """
    tile_lat int, tile_lon int, utc_month string, missing_values bigint, north double, west double,
    south double, east double, days string, variables string"""

_TILE_MONTH_KEY = ["tile_lat", "tile_lon", "month"]
_POINTS_PER_SIDE = round(1 / GRID_STEP)
_POINT_INDICES = range(_POINTS_PER_SIDE * _POINTS_PER_SIDE)
_DAY_INDICES = range(31)
_LONG_NAMES = {short: long for long, short in SHORT_NAMES.items()}


def find_missing_history(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the count, bounds, days and variables of missing values per one-degree tile and month.

    Every measure is expected at every grid point in the stations' bounding box, for every hour the
    history spans. Expected values are counted rather than enumerated, so empty areas are cheap.
    """
    spark = history.sparkSession
    min_time, max_time = history.agg(F.min("date_unix"), F.max("date_unix")).first()
    if min_time is None or stations.filter(all_not_null(*POINT_COLUMNS)).isEmpty():
        return literal_table(spark, [], _PLAN_SCHEMA)
    bbox = station_box(stations)

    def filter_incomplete(
        entries: Column, counts_column: str, expected_count
    ) -> Column:
        """Return the entries whose count in `counts_column` is below `expected_count(entry)`."""
        return F.filter(
            entries,
            lambda entry, i: F.zeroifnull(F.get(counts_column, i))
            < expected_count(entry),
        )

    n_points = F.col("point_count")
    n_hours = F.col("hour_count")
    n_measures = len(MEASURES)
    variable_names = F.lit([_LONG_NAMES[wire_name(name)] for name in MEASURES])
    missing_variables = filter_incomplete(
        variable_names, "by_measure", lambda _: n_points * n_hours
    )
    missing_days = filter_incomplete(
        F.col("days"), "by_day", lambda day: day.hours * n_points * n_measures
    )
    missing_points = F.array_compact(
        filter_incomplete(F.col("points"), "by_spot", lambda _: n_hours * n_measures)
    )
    latitudes, longitudes = (F.col("places")[axis] for axis in POINT_COLUMNS)
    plan = (
        _expected_coverage(spark, bbox, min_time, max_time)
        .join(_actual_coverage(history, bbox), _TILE_MONTH_KEY, "left")
        .withColumn("places", missing_points)
        .withColumns(
            {
                "utc_month": F.regexp_replace(
                    F.col("month").cast("string"), "-01$", ""
                ),
                "missing_values": n_points * n_hours * n_measures
                - F.zeroifnull(_array_sum("by_measure")),
                "north": F.array_max(latitudes),
                "west": F.array_min(longitudes),
                "south": F.array_min(latitudes),
                "east": F.array_max(longitudes),
                "days": F.array_join(missing_days["label"], ","),
                "variables": F.array_join(F.sort_array(missing_variables), ","),
            }
        )
    )
    return conform_to_schema(plan.filter(F.col("missing_values") > 0), _PLAN_SCHEMA)


def to_extract_requests(plan: DataFrame) -> DataFrame:
    """Convert `find_missing_history` rows to `extract_requests`, with IDs hashed from filenames."""
    filename = F.format_string(
        "history_%+03d_%+04d_%s.grib", "tile_lat", "tile_lon", "utc_month"
    )
    columns = {
        "request_id": F.shiftrightunsigned(F.xxhash64(filename), 1),
        "filename": filename,
        "variables": F.split("variables", ","),
        "years": F.array(F.substring_index("utc_month", "-", 1)),
        "months": F.array(F.substring_index("utc_month", "-", -1)),
        "days": F.split("days", ","),
        "times": F.lit([f"{hour:02d}:00" for hour in range(DAY // HOUR)]),
        "area": F.array("north", "west", "south", "east"),
    }
    return conform_to_schema(
        plan.withColumns(columns), TABLE_SCHEMAS["extract_requests"]
    )


def _expected_coverage(
    spark: SparkSession, bbox: Box, min_time: int, max_time: int
) -> DataFrame:
    """Return each tile and month with its `points` (null outside `bbox`) and hours per day."""
    south = math.floor(bbox.south)
    west = math.floor(bbox.west)
    n_rows = math.floor(bbox.north) - south + 1
    n_columns = math.floor(bbox.east) - west + 1
    month_bounds = (
        F.trunc(utc_day(F.lit(time)), "month") for time in (min_time, max_time)
    )

    def build_point(point_index: Column) -> Column:
        latitude = (
            F.col("tile_lat") + F.floor(point_index / _POINTS_PER_SIDE) * GRID_STEP
        )
        longitude = F.col("tile_lon") + point_index % _POINTS_PER_SIDE * GRID_STEP
        is_inside = latitude.between(bbox.south, bbox.north) & longitude.between(
            bbox.west, bbox.east
        )
        return F.when(
            is_inside,
            F.struct(latitude.alias("latitude"), longitude.alias("longitude")),
        )

    def build_day(day_index: Column) -> Column:
        day_start = (F.unix_date("month") + day_index).cast("bigint") * DAY
        end = F.least(day_start + DAY - 1, F.lit(max_time))
        start = F.greatest(day_start, F.lit(min_time))
        n_hours = F.greatest(F.floor(end / HOUR) - F.ceil(start / HOUR) + 1, F.lit(0))
        n_hours = F.when(day_index < F.day(F.last_day("month")), n_hours).otherwise(0)
        return F.struct(
            F.lpad(day_index + 1, 2, "0").alias("label"), n_hours.alias("hours")
        )

    tiles = spark.range(n_rows * n_columns).select(
        (F.floor(F.col("id") / n_columns) + south).cast("int").alias("tile_lat"),
        (F.col("id") % n_columns + west).cast("int").alias("tile_lon"),
    )
    return (
        tiles.withColumn(
            "points", F.transform(F.lit(list(_POINT_INDICES)), build_point)
        )
        .withColumn("point_count", F.size(F.array_compact("points")))
        .withColumn(
            "month", F.explode(F.sequence(*month_bounds, F.expr("INTERVAL 1 MONTH")))
        )
        .withColumn("days", F.transform(F.lit(list(_DAY_INDICES)), build_day))
        .withColumn("hour_count", _array_sum("days.hours"))
    )


def _actual_coverage(history: DataFrame, bbox: Box) -> DataFrame:
    """Count the stored values of each tile and month by measure, by grid point and by day."""
    on_grid = bbox.holds_point() & (F.col("date_unix") % HOUR == 0)
    for axis in POINT_COLUMNS:
        on_grid &= F.col(axis) == grid_floor(axis)
    hour_bits = [
        F.when(all_not_null(nan_to_null(name)), hour_bit("date_unix", "start"))
        for name in MEASURES
    ]
    counts = [F.bit_count(F.bit_or(bit.otherwise(0))) for bit in hour_bits]
    row, column = (
        F.pmod(cell_index(axis, GRID_STEP), _POINTS_PER_SIDE) for axis in POINT_COLUMNS
    )

    def pivot_counts(key: str, indices: range) -> Column:
        sums = (
            F.sum(F.when(F.col(key) == index, F.col("values"))) for index in indices
        )
        return F.array(*sums).alias(f"by_{key}")

    return (
        history.filter(on_grid)
        .withColumn("start", floor_to("date_unix", DAY))
        .groupBy(*POINT_COLUMNS, "start")
        .agg(*map(Column.alias, counts, MEASURES))
        .select(
            *MEASURES,
            cell_index("latitude").alias("tile_lat"),
            cell_index("longitude").alias("tile_lon"),
            F.trunc(utc_day("start"), "month").alias("month"),
            (row * _POINTS_PER_SIDE + column).alias("spot"),
            (F.day(utc_day("start")) - 1).alias("day"),
            sum(map(F.col, MEASURES)).alias("values"),
        )
        .groupBy(*_TILE_MONTH_KEY)
        .agg(
            F.array(*map(F.sum, MEASURES)).alias("by_measure"),
            pivot_counts("spot", _POINT_INDICES),
            pivot_counts("day", _DAY_INDICES),
        )
    )


def _array_sum(array_column: str) -> Column:
    return F.aggregate(array_column, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
