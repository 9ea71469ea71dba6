"""Rollup and cube aggregations that return a grand total even for empty input."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Set on input rows and null on the placeholder row. Count this column instead of using count(*).
IS_DATA_ROW_COLUMN = "_counted"


def aggregate_with_subtotals(
    df: DataFrame,
    grouping: Literal["rollup", "cube"],
    keys: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Aggregate over a rollup or cube of the keys. The aggregates must ignore nulls.

    Spark returns no grand total for empty input, so an all-null placeholder row is added. Groups
    containing only that row are dropped, except for the grand total.
    """
    placeholder = df.sparkSession.range(1, numPartitions=1).drop("id")
    padded = df.withColumn(IS_DATA_ROW_COLUMN, F.lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )
    keep_group = (F.count(IS_DATA_ROW_COLUMN) > 0) | (
        F.grouping_id() == 2 ** len(keys) - 1
    )
    groups = getattr(padded, grouping)(*keys).agg(
        *aggregates, keep_group.alias("_is_wanted")
    )
    return groups.filter("_is_wanted").drop("_is_wanted")
