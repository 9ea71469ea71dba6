"""Split texts into overlapping fragments so identical windows can be sent to the same partition.

A window is a fixed-length byte string. Its anchor, or minimizer, is the smallest hash among its
substrings of about half its length (Roberts et al., "Reducing storage requirements for biological
sequence comparison", 2004), so identical windows have the same anchor. Adjacent windows usually
share an anchor, and each such run forms a fragment. Every window belongs to exactly one fragment.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from isotherm.llm.columns import run_starts, expand_counts

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Hash in chunks so that intermediate arrays fit in the CPU cache.
_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class Fragments:
    """Runs of consecutive windows in a byte buffer of concatenated texts."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    texts: np.ndarray

    def __getitem__(self, indexer: np.ndarray) -> "Fragments":
        return Fragments(*(field[indexer] for field in vars(self).values()))

    def __add__(self, other: "Fragments") -> "Fragments":
        return Fragments(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )


@dataclass(frozen=True)
class Fragmenter:
    """Split texts into fragments using a sliding window of `window` bytes."""

    window: int

    @property
    def anchor_bytes(self) -> int:
        return self.window // 2 + 1

    @property
    def most_windows(self) -> int:
        """Maximum number of windows that can contain the same occurrence of an anchor."""
        return self.window - self.anchor_bytes + 1

    @property
    def most_bytes(self) -> int:
        return self.window + self.most_windows - 1

    def cut(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[Fragments, np.ndarray]:
        """Split the texts delimited by `offsets`, returning fragments and their content hashes."""
        hashes = _apply_rolling_in_chunks(_rolling_hashes, data, self.anchor_bytes)
        anchors = _apply_rolling_in_chunks(_rolling_minima, hashes, self.most_windows)
        window_ends = np.maximum(offsets[:-1], offsets[1:] - self.window + 1)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[run_starts(anchors)] = is_boundary[offsets] = is_boundary[
            window_ends
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        text_indices, _ = expand_counts(np.diff(np.searchsorted(boundaries, offsets)))
        run_lengths = np.diff(boundaries) * (
            boundaries[:-1] < window_ends[text_indices]
        )

        # Split long runs, since the same anchor can repeat indefinitely in periodic text.
        run_indices, part_indices = expand_counts(-(-run_lengths // self.most_windows))
        starts = boundaries[run_indices] + part_indices * self.most_windows
        window_counts = np.minimum(
            boundaries[run_indices + 1] - starts, self.most_windows
        )
        last_hashes = hashes[starts + window_counts + self.most_windows - 2]
        fragments = Fragments(
            starts, window_counts, _mix_bits(anchors[starts]), text_indices[run_indices]
        )
        return fragments, _mix_bits(_mix_bits(hashes[starts]) + last_hashes)

    def single_windows(self, data: np.ndarray, fragments: Fragments) -> Fragments:
        """Return one fragment per window, using the hash of the full window as its anchor."""
        fragment_indices, window_offsets = expand_counts(fragments.windows)
        if not len(fragment_indices):
            return fragments
        starts = fragments.starts[fragment_indices] + window_offsets
        anchors = _mix_bits(
            _apply_rolling_in_chunks(_rolling_hashes, data, self.window)[starts]
        )
        return Fragments(
            starts, np.ones_like(starts), anchors, fragments.texts[fragment_indices]
        )

    def strings(self, data: np.ndarray, fragments: Fragments) -> np.ndarray:
        """Return a zero-padded byte matrix with one row per fragment."""
        rows = sliding_window_view(np.pad(data, (0, self.most_bytes)), self.most_bytes)
        masks = np.tri(self.most_windows, self.most_bytes, self.window - 1, np.uint8)
        return rows[fragments.starts] * masks[fragments.windows - 1]


def _apply_rolling_in_chunks(rolling_fn, values: np.ndarray, width: int) -> np.ndarray:
    """Apply `rolling_fn` over sliding windows of `width` values, one chunk at a time."""
    result = np.empty(max(len(values) - width + 1, 0), np.uint64)
    for start in range(0, len(result), _CHUNK_SIZE):
        result[start : start + _CHUNK_SIZE] = rolling_fn(
            values[start : start + _CHUNK_SIZE + width - 1], width
        )
    return result


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    span = 8 if width >= 8 else 1
    words = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1)
    hashes = _mix_bits(words * np.uint64(_HASH_MULTIPLIER))
    while span < width:
        shift = min(span, width - span)
        hashes = (
            hashes[:-shift] * np.uint64(pow(_HASH_MULTIPLIER, span, 2**64))
            + hashes[shift:]
        )
        span += shift
    return hashes


def _rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        shift = min(span, width - span)
        values = np.minimum(values[:-shift], values[shift:])
        span += shift
    return values


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_MULTIPLIER)
