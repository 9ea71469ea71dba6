"""Deduplication that keeps the first or last row per key in a given sort order.

These operators use aggregations rather than windows: partial aggregation leaves one row per key
and task before the shuffle, so skewed keys cost no more than others. They also work on streams.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, plus `extra_aggs` computed per key."""
    return _select_row_per_key(F.min, df, keys, order_by, extra_aggs)


def last_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, plus `extra_aggs` computed per key."""
    return _select_row_per_key(F.max, df, keys, order_by, extra_aggs)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *value_cols)).alias("_row"), *extra_aggs
    )
    return aggregated.select("*", "_row.*").drop("_row")
