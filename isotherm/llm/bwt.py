"""Column-wise construction of the Burrows-Wheeler transform and LCP array of string collections.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation
sequencing datasets" (2012). Strings are scanned from the last column to the first. Each pass
inserts one more suffix of every string into the sorted order and updates only the longest common
prefix (LCP) values adjacent to the new rows. The BWT and LCP arrays are spilled between passes:
each pass reads them sequentially from one file and writes them sequentially to the next.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyarrow import NativeFile, fs

from isotherm.sources.task_files import TaskFolder


class StringCollection:
    """BWT construction state for strings stored as byte matrix rows, each valid up to its length.

    Every string has a unique end marker that sorts before all bytes, so common prefixes never
    cross string boundaries. A string is first inserted in the pass that reaches its end marker.
    """

    def __init__(self, strings: np.ndarray, lengths: np.ndarray):
        self.strings, self.lengths = strings, lengths
        self.lcp_type = np.min_scalar_type(strings.shape[1])
        self.suffixes = 0
        # Row indices (ascending) and string ids of the most recently inserted suffixes.
        self.rows = self.owners = np.empty(0, np.intp)

    def read(self, source: NativeFile) -> tuple[np.ndarray, np.ndarray]:
        """Read this collection's BWT and LCP array from the current position in `source`."""
        bwt = np.frombuffer(source.read(self.suffixes), np.uint8)
        lcp = np.frombuffer(
            source.read(self.suffixes * self.lcp_type.itemsize), self.lcp_type
        )
        return bwt, lcp

    def insert(
        self, column: int, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Insert the suffixes starting at `column` and return the updated BWT and LCP array."""
        new_string_ids = np.flatnonzero(self.lengths == column)
        num_markers = len(self.owners) + len(new_string_ids)

        # LF mapping property: the k-th smallest BWT symbol is the first symbol of the k-th suffix.
        inverse_lf = bwt.argsort(kind="stable")
        is_latest = np.zeros(len(bwt), bool)
        is_latest[self.rows] = True
        is_inserted = is_latest.take(inverse_lf)
        symbol_order = bwt[self.rows].argsort(kind="stable")
        marker_rows = np.arange(len(self.owners), num_markers)
        self.rows = np.concatenate(
            [marker_rows, num_markers + np.flatnonzero(is_inserted)]
        )
        self.owners = np.concatenate([new_string_ids, self.owners[symbol_order]])
        self.suffixes = num_markers + len(bwt)

        is_existing = np.ones(self.suffixes, bool)
        is_existing[self.rows] = False
        new_bwt = np.zeros(self.suffixes, np.uint8)
        new_lcp = np.zeros(self.suffixes, lcp.dtype)
        new_bwt[is_existing], new_lcp[is_existing] = bwt, lcp
        if column:
            new_bwt[self.rows] = self.strings[:, column - 1][self.owners]
        changed = np.flatnonzero(is_inserted[1:] | is_inserted[:-1])
        new_lcp[num_markers + 1 + changed] = _extend_lcp(
            bwt, lcp, inverse_lf[changed], inverse_lf[changed + 1]
        )
        return new_bwt, new_lcp

    def suffix_rows(self, bwt: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the ranks of each string's first `num_columns` suffixes, given the final BWT.

        Entries past the end of a string are undefined.
        """
        proper_suffix_rows = np.delete(np.arange(self.suffixes), self.rows)
        inverse_lf = np.concatenate(
            [
                self.rows,
                proper_suffix_rows[bwt[proper_suffix_rows].argsort(kind="stable")],
            ]
        )
        ranks = np.empty((num_columns, len(self.owners)), np.intp)
        ranks[0, self.owners] = self.rows
        for column in range(1, num_columns):
            ranks[column] = inverse_lf[ranks[column - 1]]
        return ranks.T


def build_bwt_and_lcp(
    collections: Sequence[StringCollection], spill_dir: TaskFolder
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the BWT and LCP array of each collection.

    Each pass processes all collections with one sequential read and one sequential write in
    `spill_dir`. Only one collection's arrays are in memory at a time.
    """
    width = max(collection.strings.shape[1] for collection in collections)
    with _task_temp_dir(spill_dir) as temp_fs:
        temp_fs.open_output_stream(str(width + 1)).close()
        for column in range(width, -1, -1):
            input_path, output_path = str(column + 1), str(column)
            with temp_fs.open_input_stream(input_path) as source:
                with temp_fs.open_output_stream(output_path) as target:
                    for collection in collections:
                        for array in collection.insert(
                            column, *collection.read(source)
                        ):
                            target.write(array)
            temp_fs.delete_file(input_path)
        with temp_fs.open_input_stream("0") as source:
            for collection in collections:
                yield collection.read(source)


def _extend_lcp(
    bwt: np.ndarray, lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
):
    """Return the LCP length of each suffix pair after prepending each suffix's BWT symbol."""
    same_symbol = bwt[start_rows] == bwt[end_rows]
    min_lcp = lcp[end_rows]
    # Use descending order so that `reduceat` does not also scan the gaps between ranges.
    non_adjacent = np.flatnonzero(same_symbol & (end_rows - start_rows > 1))[::-1]
    ranges = np.column_stack(
        [start_rows[non_adjacent] + 1, end_rows[non_adjacent]]
    ).ravel()
    min_lcp[non_adjacent] = np.minimum(
        min_lcp[non_adjacent], np.minimum.reduceat(lcp, ranges)[::2]
    )
    return (min_lcp + 1) * same_symbol


@contextmanager
def _task_temp_dir(parent: TaskFolder) -> Iterator[fs.FileSystem]:
    """Create a temporary directory per task attempt, so retries never see stale files."""
    filesystem = parent.open()
    temp_dir = uuid.uuid4().hex
    filesystem.create_dir(temp_dir)
    try:
        yield fs.SubTreeFileSystem(temp_dir, filesystem)
    finally:
        filesystem.delete_dir(temp_dir)
