"""Global row numbers and running aggregates without a single-partition window.

The table is range-partitioned. Each partition is processed independently and then offset by the
aggregate of the preceding partitions, which requires collecting one value per partition.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName
from isotherm.workspace import materialize

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
_POSITION_BITS = 33
_MIN_BIGINT = -(2**63)


def position_in_partition() -> Column:
    """Return a row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by `order_by`."""
    local_row_number = position_in_partition() + 1
    partitioned = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), output_col: local_row_number}
        )
    )
    [sizes] = _collect_partition_aggregates(partitioned, [F.count("*")], 0)
    return partitioned.withColumn(
        output_col,
        F.col(output_col) + _lookup_partition_value(accumulate(sizes, initial=0)),
    ).drop("_range")


def with_running_sums(
    df: DataFrame, order_by: Sequence[ColumnOrName], sums: Mapping[str, str]
) -> DataFrame:
    """Add running sums through the current row. `sums` maps output names to integer columns."""
    partitioned = _range_partition(df, order_by)
    totals = _collect_partition_aggregates(
        partitioned, [F.sum(column) for column in sums.values()], 0
    )
    running_sums = {
        name: F.sum(column).over(_so_far(order_by))
        + _lookup_partition_value(accumulate(total, initial=0))
        for (name, column), total in zip(sums.items(), totals)
    }
    return (
        partitioned.repartitionById(len(totals[0]), "_range")
        .withColumns(running_sums)
        .drop("_range")
    )


def with_running_max(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
    start: int | None = None,
) -> DataFrame:
    """Add an integer column's running maximum through the current row, seeded with `start`."""
    partitioned = _range_partition(df, order_by)
    [maxima] = _collect_partition_aggregates(
        partitioned, [F.max(value_col)], _MIN_BIGINT
    )
    preceding_max = _lookup_partition_value(
        accumulate(maxima, max, initial=_MIN_BIGINT if start is None else start)
    )
    running_max = F.greatest(F.max(value_col).over(_so_far(order_by)), preceding_max)
    return (
        partitioned.repartitionById(len(maxima), "_range")
        .withColumn(output_col, running_max)
        .drop("_range")
    )


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and checkpoint `df` so that the sampled bounds stay fixed on reuse."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def _collect_partition_aggregates(
    partitioned: DataFrame, aggregates: Sequence[Column], default: int
) -> list[list[int]]:
    """Collect each aggregate's per-partition values, in partition order."""
    summaries = partitioned.groupBy("_range").agg(*aggregates).collect()
    num_partitions = max((summary[0] for summary in summaries), default=0) + 1
    columns = [[default] * num_partitions for _ in aggregates]
    for partition_id, *values in summaries:
        for column, value in zip(columns, values):
            column[partition_id] = default if value is None else value
    return columns


def _lookup_partition_value(partition_values: Iterable[int]) -> Column:
    """Look up the value for the row's partition in a single constant array."""
    return F.get(
        F.from_json(F.lit(json.dumps(list(partition_values))), "array<bigint>"),
        "_range",
    )


def _so_far(order_by: Sequence[ColumnOrName]) -> WindowSpec:
    window = Window.partitionBy("_range").orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
