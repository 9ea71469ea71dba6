"""Means and cross-products of polynomial terms, computed in a single pass over the examples.

These are sufficient statistics for fitting least squares, with or without regularization, and for
evaluating a fit on held-out rows. They can also be merged across groups of rows. Folds, degrees,
penalties and training periods therefore share one scan, and executor output scales with the size
of the model rather than the data.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.models.polynomial import Factors
from isotherm.session import task_count

# Approximate number of partial results merged at each node of the tree aggregation.
FAN_IN = 16

PACKED_MOMENTS_SCHEMA = "part int, count bigint, numbers binary"

_CHUNK_ROWS = 4096


@dataclass(frozen=True)
class Moments:
    """Row count, per-term means and scatter matrix (sums of centered cross-products)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        """Build from a matrix with one row per term. A constant term has exactly zero scatter."""
        deviations = values - values[:, :1]
        offset = deviations.mean(axis=1)
        deviations -= offset[:, None]
        return cls(values.shape[1], values[:, 0] + offset, deviations @ deviations.T)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge using the Chan-Golub-LeVeque pairwise update, which is stable for large means."""
        count = self.count + other.count
        delta = other.mean - self.mean
        scatter = np.outer(delta, delta * (self.count * other.count / count))
        scatter += self.scatter
        scatter += other.scatter
        return Moments(count, self.mean + delta * (other.count / count), scatter)

    def subset(self, indices: Sequence[int]) -> "Moments":
        return Moments(
            self.count, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )

    @property
    def std_dev(self) -> np.ndarray:
        """Sample standard deviations; 0 for a single row."""
        return np.sqrt(np.diag(self.scatter) / max(self.count - 1, 1))


def compute_moments(
    rows: DataFrame, terms: Sequence[Factors], part: Column | None = None
) -> dict[int, Moments]:
    """Compute the moments of `terms` grouped by `part`, a low-cardinality column of small integers.

    If `part` is omitted, all rows belong to part 0. Each term must be listed after its prefix, the
    same term without its last factor.
    """
    return collect_moments(moment_table(rows, terms, part), len(terms))


def moment_table(
    rows: DataFrame, terms: Sequence[Factors], part: Column | None = None
) -> DataFrame:
    """Return the serialized, storable rows that `compute_moments` collects, one per `part` value.

    If `part` is omitted, the result may contain several partial rows for part 0.
    """
    inputs = list(dict.fromkeys(name for factors in terms for name in factors))
    part_id = F.lit(0) if part is None else part.cast("int")
    input_df = rows.select(
        part_id.alias("_part"), *[F.col(name).cast("double") for name in inputs]
    )
    num_partitions = task_count(rows.sparkSession)
    merge = partial(_merge, len(terms))
    partials = input_df.coalesce(num_partitions).mapInArrow(
        partial(_accumulate, terms), PACKED_MOMENTS_SCHEMA
    )
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        # Unlike round-robin partitioning, this sends a retried task's rows to the same partition.
        partials = partials.repartition(
            num_partitions, F.spark_partition_id()
        ).mapInArrow(merge, PACKED_MOMENTS_SCHEMA)
    return (
        partials
        if part is None
        else partials.repartition("part").mapInArrow(merge, PACKED_MOMENTS_SCHEMA)
    )


def collect_moments(table: DataFrame, size: int) -> dict[int, Moments]:
    """Collect a `moment_table` of `size` terms to the driver and merge the moments by part."""
    return _merge_moments_by_part(_unpack(size, table.toArrow().to_batches()))


def pooled_moments(table: DataFrame, size: int) -> Moments | None:
    """Merge the moments of all parts of a `moment_table`, or return None if it is empty."""
    single_part = table.withColumn("part", F.lit(0)).coalesce(FAN_IN)
    return collect_moments(
        single_part.mapInArrow(partial(_merge, size), PACKED_MOMENTS_SCHEMA), size
    ).get(0)


def _accumulate(
    terms: Sequence[Factors], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_chunk_moments() -> Iterator[tuple[int, Moments]]:
        for batch in batches:
            parts, *columns = [column.to_numpy() for column in batch.columns]
            inputs = dict(zip(batch.schema.names[1:], columns))
            for part in np.unique(parts):
                row_indices = np.flatnonzero(parts == part)
                for chunk in np.array_split(
                    row_indices, math.ceil(len(row_indices) / _CHUNK_ROWS)
                ):
                    yield int(part), Moments.of(_evaluate_terms(terms, inputs, chunk))

    return _pack(_merge_moments_by_part(iter_chunk_moments()))


def _evaluate_terms(
    terms: Sequence[Factors], inputs: dict[str, np.ndarray], row_indices: np.ndarray
) -> np.ndarray:
    inputs = {name: column[row_indices] for name, column in inputs.items()}
    values = np.empty((len(terms), len(row_indices)))
    term_values = {(): 1.0, **dict(zip(terms, values))}
    for factors in terms:
        np.multiply(
            term_values[factors[:-1]], inputs[factors[-1]], out=term_values[factors]
        )
    return values


def _merge(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _pack(_merge_moments_by_part(_unpack(size, batches)))


def _merge_moments_by_part(
    partials: Iterable[tuple[int, Moments]],
) -> dict[int, Moments]:
    totals = {}
    for part, moments in partials:
        totals[part] = totals[part] + moments if part in totals else moments
    return totals


def _pack(totals: dict[int, Moments]) -> Iterator[pa.RecordBatch]:
    for part, moments in totals.items():
        lower_triangle = moments.scatter[np.tri(len(moments.mean), dtype=bool)]
        payload = np.concatenate([moments.mean, lower_triangle]).tobytes()
        yield pa.record_batch(
            {
                "part": pa.array([part], pa.int32()),
                "count": [moments.count],
                "numbers": [payload],
            }
        )


def _unpack(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, Moments]]:
    lower_mask = np.tri(size, dtype=bool)
    for row in (row for batch in batches for row in batch.to_pylist()):
        mean, lower_triangle = np.split(np.frombuffer(row["numbers"]), [size])
        scatter = np.empty((size, size))
        scatter[lower_mask] = scatter.T[lower_mask] = lower_triangle
        yield row["part"], Moments(row["count"], mean, scatter)
