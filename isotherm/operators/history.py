"""Maintain the hourly grid history: deduplication, gap filling and upserts."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.clock import HOUR
from isotherm.functions.units import nan_to_null
from isotherm.functions.wind import wind_direction, wind_speed
from isotherm.operators.presence import find_gap_starts
from isotherm.operators.series import BLOCK_HOURS, with_row_window_columns
from isotherm.schemas import EXTRA_COLUMN, HISTORY_KEY, MEASURES, POINT_COLUMNS


def clean_history(history: DataFrame) -> DataFrame:
    """Deduplicate by point and hour, replacing NaN with null. Unused measures are never read."""
    return history.groupBy(*HISTORY_KEY).agg(
        *[F.max(nan_to_null(name)).alias(name) for name in MEASURES]
    )


def known_hours(history: DataFrame) -> DataFrame:
    """Return the deduplicated rows that have a temperature."""
    return clean_history(history.filter(all_not_null("t2m") & ~F.isnan("t2m")))


def hourly_temperatures(history: DataFrame) -> DataFrame:
    """Return the temperature per point and hour, excluding missing values."""
    return known_hours(history).select(*HISTORY_KEY, "t2m")


def sort_history(history: DataFrame) -> DataFrame:
    return history.orderBy(*HISTORY_KEY)


def compute_wind_metrics(history: DataFrame) -> DataFrame:
    """Compute wind speed and direction (in both conventions) for every point and hour."""
    return clean_history(history).select(
        *HISTORY_KEY,
        wind_speed().alias("wind_speed"),
        wind_direction().alias("wind_deg"),
        wind_direction(convention="compass").alias("compass_deg"),
    )


def find_gaps(history: DataFrame) -> DataFrame:
    """Find each run of missing hourly temperatures between two known values at a point."""
    first_missing = F.col("last_known_unix") + HOUR
    return (
        find_gap_starts(
            history, POINT_COLUMNS, "date_unix", known=all_not_null(nan_to_null("t2m"))
        )
        .filter(all_not_null("next_known_unix"))
        .select(
            *POINT_COLUMNS,
            first_missing.alias("first_missing_unix"),
            F.floor((F.col("next_known_unix") - first_missing) / HOUR).alias(
                "hours_missing"
            ),
            F.col("blank_hours").alias("rows_without_t2m"),
        )
    )


def fill_gaps(history: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Resample each point hourly, linearly interpolating short gaps and leaving long ones null."""
    intervals = with_row_window_columns(
        hourly_temperatures(history).withColumnsRenamed(
            {"date_unix": "until", "t2m": "after"}
        ),
        POINT_COLUMNS,
        "until",
        lambda window: {
            "since": F.lag("until").over(window),
            "before": F.lag("after").over(window),
        },
        back=1,
    )
    hour = F.col("date_unix")
    start = F.col("since")
    end = F.col("until")
    start_value = F.col("before")
    end_value = F.col("after")
    is_stored = hour == end
    is_short_gap = end - start <= (max_gap_hours + 1) * HOUR
    interpolated = start_value + (end_value - start_value) * (hour - start) / (
        end - start
    )
    # Explode gaps in blocks so that the arrays of hours stay bounded for long gaps.
    block_start = F.col("block")
    block_seconds = BLOCK_HOURS * HOUR
    block_starts = F.sequence(F.least(start + HOUR, end), end, F.lit(block_seconds))
    hours = F.sequence(
        block_start, F.least(block_start + block_seconds - 1, end), F.lit(HOUR)
    )
    blocks = intervals.withColumn("block", F.explode(block_starts))
    return blocks.withColumn("date_unix", F.explode(hours)).select(
        *HISTORY_KEY,
        F.when(is_stored, end_value).when(is_short_gap, interpolated).alias("t2m"),
        F.when(is_stored, "stored")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
        .alias("origin"),
    )


def merge_history(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `existing` per measure; a null or NaN never overwrites a value.

    `change_type` is 'inserted', 'updated' or 'unchanged'. A single aggregation over both inputs
    deduplicates them and matches them by key.
    """
    existing, updates = (
        df.select(*HISTORY_KEY, *MEASURES) for df in (existing, updates)
    )
    combined = existing.withColumn("is_new", F.lit(False)).union(
        updates.withColumn("is_new", F.lit(True))
    )
    is_new = F.col("is_new")
    old_values = {name: F.max(F.when(~is_new, nan_to_null(name))) for name in MEASURES}
    merged_values = {
        name: F.coalesce(F.max(F.when(is_new, nan_to_null(name))), old_values[name])
        for name in MEASURES
    }
    has_changed = reduce(
        or_, [~merged_values[name].eqNullSafe(old_values[name]) for name in MEASURES]
    )
    change_type = (
        F.when(F.every(is_new), "inserted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    return combined.groupBy(*HISTORY_KEY).agg(
        *[value.alias(name) for name, value in merged_values.items()],
        change_type.alias("change_type"),
    )


def merge_extras(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the `extra` map entries, returning one row per time and point with a non-empty map."""

    def select_extras(history: DataFrame, alias: str) -> DataFrame:
        non_empty = history.filter(F.size(EXTRA_COLUMN) > 0)
        return non_empty.groupBy(*HISTORY_KEY).agg(
            F.any_value(EXTRA_COLUMN).alias(alias)
        )

    merged_map = F.map_zip_with("old", "new", lambda _, old, new: F.coalesce(new, old))
    joined = select_extras(existing, "old").join(
        select_extras(updates, "new"), list(HISTORY_KEY), "full"
    )
    return joined.select(
        *HISTORY_KEY, F.coalesce(merged_map, "new", "old").alias(EXTRA_COLUMN)
    )
