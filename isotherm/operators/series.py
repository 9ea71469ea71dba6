"""Skew-resistant window operations over hourly time series.

A series has at most one row per key and hour. It is partitioned into blocks of `BLOCK_HOURS`, which
bounds window partition size regardless of series length or key skew and lets a few long series use
every core. The operators differ in how they handle dependencies across block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName, as_column
from isotherm.functions.clock import HOUR

BLOCK_HOURS = 720

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]
AggregateFn = Callable[[str], Column]


def with_time_window_columns(
    series: DataFrame,
    keys: Sequence[str],
    time_column: str,
    build_columns: WindowColumns,
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns that look at most `back` hours back and `ahead` hours ahead.

    Rows are replicated to every block that needs them, and the copies are dropped afterwards.
    """
    row_time = F.col(time_column)
    target_blocks = F.sequence(
        _block(row_time - ahead * HOUR), _block(row_time + back * HOUR)
    )
    window = Window.partitionBy(*keys, "_block").orderBy(time_column)
    return (
        series.withColumn("_block", F.explode(target_blocks))
        .withColumns(dict(build_columns(window)))
        .filter(F.col("_block") == _block(row_time))
        .drop("_block")
    )


def value_at_hour_offset(value: ColumnOrName, hours: int, window: WindowSpec) -> Column:
    """Return the value exactly `hours` later (earlier if negative), or null if there is no row."""
    return F.max(value).over(hour_range_frame(window, hours, hours))


def hour_range_frame(window: WindowSpec, start: int, end: int) -> WindowSpec:
    """Return a time-based range frame from `start` to `end` hours after the current row."""
    return window.rangeBetween(start * HOUR, end * HOUR)


def with_row_window_columns(
    series: DataFrame,
    keys: Sequence[str],
    time_column: str,
    build_columns: WindowColumns,
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns that look `back` rows back and `ahead` rows ahead, over gaps of any size.

    Most rows are computed within their own block. Only the few rows near block boundaries go
    through a second window, partitioned by the keys alone.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_column)

    def has_neighbours(before: int, after: int) -> Column:
        earlier = F.lag(time_column, before).over(block_window)
        later = F.lead(time_column, after).over(block_window)
        return earlier.isNotNull() & later.isNotNull()

    margin = back + ahead
    flagged = series.withColumn("_block", _block(time_column)).withColumns(
        {
            "_settled": has_neighbours(back, ahead),
            "_deep": has_neighbours(margin, margin),
            **build_columns(block_window),
        }
    )
    boundary_rows = flagged.filter(~F.col("_deep")).withColumns(
        dict(build_columns(Window.partitionBy(*keys).orderBy(time_column)))
    )
    combined = flagged.filter("_settled").unionByName(
        boundary_rows.filter(~F.col("_settled"))
    )
    return combined.drop("_block", "_settled", "_deep")


def runs(
    series: DataFrame,
    keys: Sequence[str],
    time_column: str,
    max_step_hours: int,
    aggregates: Mapping[str, AggregateFn],
) -> DataFrame:
    """Sessionize the series into maximal runs of consecutive rows at most `max_step_hours` apart.

    Returns one row per run with the keys, `first_unix`, `last_unix` and the `aggregates` columns.
    Each aggregate function must be associative, like sum or max. Runs are first found within each
    block; those at a block boundary, at most two per block, are then merged across blocks.
    """
    max_step = max_step_hours * HOUR
    run_start = F.col("first_unix")
    run_end = F.col("last_unix")
    single_row_runs = series.withColumns(
        {"first_unix": F.col(time_column), "last_unix": F.col(time_column)}
    )
    segments = _merge_run_segments(
        single_row_runs, keys, _block(run_start), max_step, aggregates
    )
    is_interior = _block(run_start - max_step) == _block(run_end + max_step)
    return _merge_run_segments(
        segments, keys, F.when(is_interior, _block(run_start)), max_step, aggregates
    )


def _merge_run_segments(
    segments: DataFrame,
    keys: Sequence[str],
    scope: Column,
    max_step: int,
    aggregates: Mapping[str, AggregateFn],
) -> DataFrame:
    window = Window.partitionBy(*keys, "_scope").orderBy("first_unix")
    starts_new_run = F.col("first_unix") - F.lag("last_unix").over(window) > max_step
    return (
        segments.withColumn("_scope", scope)
        .withColumn("_run", F.count_if(starts_new_run).over(window))
        .groupBy(*keys, "_scope", "_run")
        .agg(
            F.min("first_unix").alias("first_unix"),
            F.max("last_unix").alias("last_unix"),
            *[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()],
        )
        .drop("_scope", "_run")
    )


def _block(seconds: ColumnOrName) -> Column:
    return F.floor(as_column(seconds) / (BLOCK_HOURS * HOUR))
