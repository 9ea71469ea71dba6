"""Fingerprint and diff documents using invertible Bloom lookup tables (IBLTs) of paragraphs.

Each paragraph's digest is added to a few cells of a table. Subtracting the tables of two versions
cancels their shared paragraphs, regardless of document length. A digest can be recovered from a
pure cell (one with a single entry), and removing it can make other cells pure. If this peeling
fails to decode the difference, both sketches are rebuilt at twice the size
(Eppstein et al., "What's the difference?", 2011).
"""

import base64
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.columns import (
    list_array,
    slice_bounds,
    iter_slices,
    text_bytes,
    with_fields,
)

SKETCH_CELLS = 24

# Each line is a paragraph. Long lines are split at a sentence boundary, or else after 1,000 bytes,
# so that texts without line breaks can still match partially.
_PARAGRAPH = re.compile(rb"\S.{0,120}[^.!?\n]{0,878}[.!?]?")

_CELLS_PER_DIGEST = 3
_CHANGES_SCHEMA = "array<struct<digest: bigint, n_bytes: bigint>>"
_COMPARISON_SCHEMA = (
    "old_fingerprint string, new_fingerprint string, likeness double,"
    f" removed {_CHANGES_SCHEMA}, added {_CHANGES_SCHEMA}, cells bigint"
)

# One paragraph: `text` is the index of its text, and `sign` is 1 if added or -1 if removed.
ENTRY_DTYPE = np.dtype(
    [("text", "i8"), ("digest", "i8"), ("size", "i8"), ("sign", "i8")]
)


def hash_paragraphs(texts: Iterable[bytes]) -> np.ndarray:
    """Return an `ENTRY_DTYPE` record per paragraph. Repeats within a text get distinct digests."""
    entries = (
        (text_index, xxhash.xxh64_intdigest(paragraph, occurrence), len(paragraph), 1)
        for text_index, text in enumerate(texts)
        for paragraph, count in Counter(
            map(bytes.rstrip, _PARAGRAPH.findall(text))
        ).items()
        for occurrence in range(count)
    )
    return np.fromiter(chain.from_iterable(entries), np.uint64).view(ENTRY_DTYPE)


@dataclass(frozen=True)
class Sketches:
    """A batch of equal-sized IBLTs, stored as an array of shape (3, texts, cells).

    Each cell holds three sums that wrap on overflow: digests, checksums, and packed values with
    the paragraph size in the upper 32 bits and a count of 1 in the lower 32 bits.
    """

    sums: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray, num_texts: int, num_cells: int) -> "Sketches":
        sketches = cls(np.zeros((3, num_texts, num_cells), "<i8"))
        sketches._add(entries, 1)
        return sketches

    @classmethod
    def from_strings(cls, fingerprints: Sequence[str]) -> "Sketches":
        tables = (
            np.frombuffer(base64.b64decode(encoded), "<i8") for encoded in fingerprints
        )
        return cls(np.stack([table.reshape(3, -1) for table in tables], axis=1))

    def to_strings(self) -> pa.Array:
        tables = self.sums.swapaxes(0, 1)
        return pa.array(
            [base64.b64encode(table.tobytes()) for table in tables], pa.string()
        )

    def difference(self, other: "Sketches") -> tuple[np.ndarray, np.ndarray]:
        """Return the changes from `other` to `self` and a mask of texts that failed to decode."""
        residual = Sketches(self.sums - other.sums)
        decoded = [np.empty(0, ENTRY_DTYPE)]
        while len(pure_entries := residual._lone_entries()):
            residual._add(pure_entries, -1)
            decoded.append(pure_entries)
        entries = np.concatenate(decoded)
        decode_failed = residual.sums.any(axis=(0, 2))
        return entries[~decode_failed[entries["text"]]], decode_failed

    def _lone_entries(self) -> np.ndarray:
        """Return the distinct entries found in pure cells."""
        sums = self.sums.reshape(3, -1)
        counts = sums[2].astype(np.int32)
        candidate_cells = np.flatnonzero(np.abs(counts) == 1)
        signs = counts[candidate_cells]
        text_indices = candidate_cells // self.sums.shape[2]
        digests, checksums, packed_sizes = sums[:, candidate_cells] * signs
        pure = np.flatnonzero(checksums == _splitmix_hash(digests, 0))
        pure = pure[np.unique(digests[pure] + text_indices[pure], return_index=True)[1]]
        return (
            np.column_stack([text_indices, digests, packed_sizes >> 32, signs])[pure]
            .ravel()
            .view(ENTRY_DTYPE)
        )

    def _add(self, entries: np.ndarray, multiplier: int) -> None:
        """Add each entry, scaled by `multiplier`, to one cell in each of its text's subtables."""
        num_cells = self.sums.shape[2]
        digests = entries["digest"]
        values = np.stack(
            [digests, _splitmix_hash(digests, 0), entries["size"] << 32 | 1]
        )
        values *= entries["sign"] * multiplier
        subtable_size = num_cells // _CELLS_PER_DIGEST
        for i in range(_CELLS_PER_DIGEST):
            indices = (
                entries["text"] * num_cells
                + i * subtable_size
                + _splitmix_hash(digests, i + 1) % subtable_size
            )
            for sums, deltas in zip(self.sums.reshape(3, -1), values):
                np.add.at(sums, indices, deltas)


def with_fingerprint(docs: DataFrame, num_cells: int = SKETCH_CELLS) -> DataFrame:
    """Add a fixed-size `fingerprint` column.

    The fingerprint ignores paragraph order and surrounding whitespace, so it is the same for null,
    empty and blank texts. Deserialize it with `Sketches.from_strings`.
    """
    _validate_cell_count(num_cells)

    @F.arrow_udf("string")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            yield Sketches.of(
                hash_paragraphs(texts.to_pylist()), len(texts), num_cells
            ).to_strings()

    return docs.withColumn("fingerprint", compute_fingerprints(text_bytes()))


def compare_versions(
    df: DataFrame, old_col: str, new_col: str, num_cells: int = SKETCH_CELLS
) -> DataFrame:
    """Compare two text columns and add the fields of `comparison_struct` to `df`."""
    return with_fields(df, comparison_struct(old_col, new_col, num_cells))


def comparison_struct(
    old_col: str, new_col: str, num_cells: int = SKETCH_CELLS
) -> Column:
    """Build a struct column describing how the text in `new_col` differs from `old_col`.

    The fields are `old_fingerprint`, `new_fingerprint`, `removed` and `added` (paragraphs by
    digest), `cells` (the sketch size needed to decode them) and `likeness` (the fraction of
    paragraph bytes across both texts that are unchanged). Null text is treated as empty, and two
    texts without paragraphs have a `likeness` of 1.
    """
    _validate_cell_count(num_cells)

    @F.arrow_udf(_COMPARISON_SCHEMA)
    def compare_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for old_texts, new_texts in batches:
            for start, end in slice_bounds(old_texts):
                yield _compare(old_texts[start:end], new_texts[start:end], num_cells)

    return compare_batches(text_bytes(old_col), text_bytes(new_col))


def _compare(
    old_texts: pa.Array, new_texts: pa.Array, num_cells: int
) -> pa.StructArray:
    num_texts, versions = len(old_texts), [
        hash_paragraphs(texts.to_pylist()) for texts in (old_texts, new_texts)
    ]
    total_bytes = sum(
        np.bincount(entries["text"], entries["size"], num_texts) for entries in versions
    )
    pending, cells_needed, changes, fields = (
        np.arange(num_texts),
        np.empty(num_texts, int),
        [],
        {},
    )
    while len(pending):
        old, new = (
            Sketches.of(entries, len(pending), num_cells) for entries in versions
        )
        if not fields:
            fields = {
                "old_fingerprint": old.to_strings(),
                "new_fingerprint": new.to_strings(),
            }
        decoded, decode_failed = new.difference(old)
        changes.append(_renumber_entries(decoded, pending))
        retry_indices = np.cumsum(decode_failed) - 1
        versions = [
            _renumber_entries(entries[decode_failed[entries["text"]]], retry_indices)
            for entries in versions
        ]
        cells_needed[pending] = num_cells
        pending, num_cells = pending[decode_failed], 2 * num_cells

    changes = np.concatenate(changes)
    changes = changes[np.lexsort([changes["digest"], changes["text"]])]
    fields["likeness"] = 1 - np.bincount(
        changes["text"], changes["size"], num_texts
    ) / total_bytes.clip(1)
    for name, sign in (("removed", -1), ("added", 1)):
        subset = changes[changes["sign"] == sign]
        items = pa.StructArray.from_arrays(
            [subset["digest"], subset["size"]], ["digest", "n_bytes"]
        )
        fields[name] = list_array(
            items, np.searchsorted(subset["text"], np.arange(num_texts + 1))
        )
    return pa.StructArray.from_arrays(
        [*fields.values(), cells_needed], [*fields, "cells"]
    )


def _renumber_entries(entries: np.ndarray, index_map: np.ndarray) -> np.ndarray:
    entries["text"] = index_map[entries["text"]]
    return entries


def _splitmix_hash(digests: np.ndarray, seed: int) -> np.ndarray:
    """Hash each digest using the SplitMix64 constants. Each `seed` gives an independent hash."""
    values = digests.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return (values ^ values >> 31).view(np.int64)


def _validate_cell_count(num_cells: int) -> None:
    if num_cells < _CELLS_PER_DIGEST:
        raise ValueError(f"A sketch needs at least {_CELLS_PER_DIGEST} cells")
