"""Extract language-agnostic features for each passage of a text."""

import string

import numpy as np
import pyarrow as pa

from isotherm.llm.columns import (
    flatten_bytes,
    sizes_to_offsets,
    run_starts,
    expand_counts,
)

PASSAGE_BYTES = 384

_CHAR_CLASSES = (
    " \t\r\v\f",
    "\n",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,",
)
_SYMBOL = len(_CHAR_CLASSES)
_NOT_ASCII = len(_CHAR_CLASSES) + 1
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 2
_MAX_WORD_LENGTH = 23
_WORD_BINS = 128
_PHRASE_WORDS = 4
_SUMMARY_FEATURE_COUNT = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

FEATURE_COUNT = (
    256
    + _CHAR_CLASS_COUNT**2
    + _MAX_WORD_LENGTH
    + 1
    + _WORD_BINS
    + _SUMMARY_FEATURE_COUNT
)


def describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return `FEATURE_COUNT` uint8 features per passage and the passage offsets of each text.

    Each text is split evenly into passages of at most `PASSAGE_BYTES`; an empty text yields one
    empty passage. Features are the square roots of the relative frequencies of bytes, character
    class bigrams, word lengths, hashed words, and repeated words and phrases.
    """
    data, offsets = flatten_bytes(texts)
    text_sizes = np.diff(offsets)
    passage_counts = np.maximum(-(-text_sizes // PASSAGE_BYTES), 1)
    text_idx, passage_idx = expand_counts(passage_counts)
    passage_sizes = np.diff(
        offsets[text_idx]
        + text_sizes[text_idx] * passage_idx // passage_counts[text_idx],
        append=len(data),
    )
    byte_to_passage = np.repeat(np.arange(len(text_idx)), passage_sizes)

    def compute_frequencies(
        passage_ids: np.ndarray, codes: np.ndarray, num_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            passage_ids * num_bins + codes, minlength=len(text_idx) * num_bins
        )
        histogram = histogram.reshape(-1, num_bins).astype(np.float32)
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    classes = _build_char_class_table()[data]
    prev_classes = np.roll(classes, 1)
    next_classes = np.roll(classes, -1)
    prev_classes[offsets[:-1][text_sizes > 0]] = next_classes[
        offsets[1:][text_sizes > 0] - 1
    ] = 1
    word_starts = np.flatnonzero((classes > 1) & (prev_classes <= 1))
    word_sizes = np.flatnonzero((classes > 1) & (next_classes <= 1)) + 1 - word_starts
    word_hashes = _hash_words(data, word_starts, word_sizes)
    word_to_passage = byte_to_passage[word_starts]
    repeat_masks = _detect_repetitions(
        word_hashes, word_to_passage, text_idx[word_to_passage]
    )

    features = np.column_stack(
        [
            compute_frequencies(byte_to_passage, data, 256),
            compute_frequencies(
                byte_to_passage,
                prev_classes * _CHAR_CLASS_COUNT + classes,
                _CHAR_CLASS_COUNT**2,
            ),
            compute_frequencies(
                word_to_passage,
                np.minimum(word_sizes, _MAX_WORD_LENGTH),
                _MAX_WORD_LENGTH + 1,
            ),
            compute_frequencies(
                word_to_passage,
                (word_hashes >> 48).astype(int) % _WORD_BINS,
                _WORD_BINS,
            ),
            *(
                compute_frequencies(word_to_passage, is_repeat, 2)[:, 1]
                for is_repeat in repeat_masks
            ),
            np.float32(passage_sizes / PASSAGE_BYTES),
            np.float32(1 / passage_counts[text_idx]),
            np.float32(1 / (1 + passage_sizes / 8)),
        ]
    )
    return np.rint(255 * np.sqrt(features)).astype(np.uint8), sizes_to_offsets(
        passage_counts
    )


def _build_char_class_table() -> np.ndarray:
    table = np.repeat(np.uint8([_SYMBOL, _NOT_ASCII]), 128)
    for char_class, characters in enumerate(_CHAR_CLASSES):
        table[list(characters.encode())] = char_class
    return table


def _hash_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each word from its length and its first and last eight bytes."""
    uint64_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    excess_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
    prefix, suffix = (
        uint64_windows[pos] << excess_bits >> excess_bits
        for pos in (starts, starts + (sizes - 8).clip(0))
    )
    return (
        (prefix * _HASH_MULTIPLIER + suffix) * _HASH_MULTIPLIER
        + sizes.astype(np.uint64)
    ) * _HASH_MULTIPLIER


def _detect_repetitions(
    word_hashes: np.ndarray, passage_ids: np.ndarray, text_ids: np.ndarray
) -> list[np.ndarray]:
    """Flag words that repeat the previous word, recur in a passage, or end a repeated phrase."""
    positions = np.arange(len(word_hashes)) - np.searchsorted(text_ids, text_ids)
    phrase_hashes = word_hashes
    for lag in range(1, _PHRASE_WORDS):
        phrase_hashes = phrase_hashes * _HASH_MULTIPLIER + np.roll(word_hashes, lag) * (
            positions >= lag
        )
    repeats_previous = (word_hashes == np.roll(word_hashes, 1)) & (positions > 0)
    return [
        repeats_previous,
        _is_duplicate_in_scope(word_hashes, passage_ids),
        _is_duplicate_in_scope(phrase_hashes, text_ids),
    ]


def _is_duplicate_in_scope(hashes: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
    keys = scope_ids.astype(np.uint64) << 40 | hashes >> 24
    order = keys.argsort()
    counts = np.diff(run_starts(keys[order]), append=len(keys))
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = np.repeat(counts > 1, counts)
    return is_duplicate
