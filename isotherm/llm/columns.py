"""Helpers for converting text between Spark columns and Arrow or NumPy arrays."""

import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Intermediate arrays are much larger than the input text, so process this many bytes at a time.
SLICE_BYTES = 2**20

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size to a few megabytes and return `df` unchanged.

    The default batch is 10,000 rows, and both the JVM and the Python worker hold several off-heap
    copies of it. A limit already set on the session is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, str(4 * SLICE_BYTES))
    return df


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def text_bytes(name: str = "text") -> Column:
    return text_or_empty(name).cast("binary")


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add each of its fields as a column."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of about `target_bytes` each. A single text is never split."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES)[
        :-1
    ]
    return pairwise([*run_starts(starts // target_bytes).tolist(), len(texts)])


def iter_slices(
    batches: Iterable[pa.Array], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    for texts in batches:
        for start, end in slice_bounds(texts, target_bytes):
            yield texts[start:end]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one flat byte array, along with the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `values` at `offsets` (in elements, not bytes)."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concatenate_lists(lists: pa.ListArray, indices: pa.ListArray) -> pa.ListArray:
    """For each row of `indices`, concatenate the entries of `lists` at those indices."""
    selected = lists.take(indices.values)
    return pa.ListArray.from_arrays(
        selected.offsets.take(indices.offsets), selected.values
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and zero-based position within its group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(counts)[group_indices],
    )
