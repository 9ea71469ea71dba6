"""Vectorized byte-level BPE encoding and decoding.

Words are encoded in batches. A task stores all distinct words in a batch as one linked list of
tokens and indexes the positions of each mergeable pair. It then applies the merges in rank order,
merging all occurrences of a pair at once and reindexing only the adjacent pairs. A word's tokens
do not depend on its context, so batches are independent and no shuffle is needed.
"""

import base64
import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName
from isotherm.llm.columns import (
    binary_array,
    concatenate_lists,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    run_starts,
    iter_slices,
    text_bytes,
)

# Pre-tokenization pattern used to build the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Target amount of text per merge batch. Bounds memory usage per task.
MERGE_BATCH_BYTES = 6 * 2**20

_NO_TOKEN = -1
_ROWS_PER_DECODE = 256


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by id. A merged token's id is its merge rank."""

    tokens: list[bytes | None]
    byte_ids: np.ndarray
    merges: dict[int, tuple[int, int]]
    pattern: str

    @classmethod
    def load(cls, rank_file: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        tokens = [None] * (max(ranks.values()) + 1)
        merges = {}
        for token, rank in ranks.items():
            tokens[rank] = token
            parts = _find_merge_parts(token, ranks)
            if len(parts) == 2:
                if any(len(part) > 1 and ranks[part] > rank for part in parts):
                    raise ValueError(
                        f"{token!r} ranks before a token that it is made of"
                    )
                merges[rank] = ranks[parts[0]], ranks[parts[1]]
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ids, merges, pattern)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids`, the token ids of the full text. Null or empty text yields an empty array.

    There are no special tokens. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _batch_pieces(iter_slices(batches)):
            yield from _encode_batch(batch, vocabulary)

    return docs.withColumn("ids", encode_texts(text_bytes()))


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes.

    Null arrays and null ids decode to empty bytes. An out-of-range id raises an error.
    """
    token_list = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(token_list, pa.large_binary())
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_DECODE):
                id_lists = batch[start : start + _ROWS_PER_DECODE]
                data, offsets = flatten_bytes(tokens.take(id_lists.flatten()))
                counts = id_lists.value_lengths().fill_null(0).to_numpy()
                yield binary_array(data, offsets[sizes_to_offsets(counts)])

    return decode_ids(ids)


def _find_merge_parts(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the unique pair that merges into `token`, or more parts if no merge produces it."""
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        pairs = ((ranks.get(parts[i] + parts[i + 1]), i) for i in range(len(parts) - 1))
        _, position = min(
            (pair for pair in pairs if pair[0] is not None), default=(None, None)
        )
        if position is None:
            break
        parts[position : position + 2] = [parts[position] + parts[position + 1]]
    return parts


def _batch_pieces(slices: Iterable[pa.Array]) -> Iterator[list[pa.Array]]:
    batch = []
    for texts in slices:
        batch.append(texts)
        if sum(texts.nbytes for texts in batch) >= MERGE_BATCH_BYTES:
            yield batch
            batch = []
    if batch:
        yield batch


def _encode_batch(batch: list[pa.Array], vocabulary: Vocabulary) -> Iterator[pa.Array]:
    pretokenize = regex.compile(vocabulary.pattern).findall
    word_arrays = [
        pa.array(
            [pretokenize(text.decode(errors="replace")) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )
        for texts in batch
    ]
    dict_encoded = pa.concat_arrays(
        [words.values for words in word_arrays]
    ).dictionary_encode()
    tokens = _BpeMerger(dict_encoded.dictionary, vocabulary).run()
    for words, start in zip(
        word_arrays, sizes_to_offsets([len(words.values) for words in word_arrays])
    ):
        word_indices = dict_encoded.indices[start : start + len(words.values)]
        yield concatenate_lists(
            tokens, pa.ListArray.from_arrays(words.offsets, word_indices)
        )


class _BpeMerger:
    """Applies BPE merges to a doubly linked list of tokens, with sentinels around each word."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = flatten_bytes(words)
        self.gaps = offsets + np.arange(len(offsets))
        self.tokens = np.insert(vocabulary.byte_ids[data], offsets, _NO_TOKEN)
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1

        self.merges = vocabulary.merges
        pair_table = sorted(
            (left << 32 | right, rank) for rank, (left, right) in self.merges.items()
        )
        self.pair_keys, self.pair_ranks = np.array(
            [*pair_table, (2**63 - 1, 0)]
        ).T.copy()
        self.places_by_rank: dict[int, list[np.ndarray]] = {}
        self.waiting_ranks: list[int] = []
        for chunk in np.array_split(positions[:-1], 16):
            self._index(chunk)

    def run(self) -> pa.ListArray:
        """Apply all merges in rank order and return the token ids of each word."""
        while self.waiting_ranks:
            self._merge(heapq.heappop(self.waiting_ranks))
        positions = np.flatnonzero(self.tokens != _NO_TOKEN)
        return list_array(self.tokens[positions], np.searchsorted(positions, self.gaps))

    def _index(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at `positions` by merge rank."""
        keys = (
            self.tokens[positions].astype(np.int64) << 32
            | self.tokens[self.after[positions]]
        )
        pair_indices = np.searchsorted(self.pair_keys, keys)
        is_mergeable = self.pair_keys[pair_indices] == keys
        ranks = self.pair_ranks[pair_indices[is_mergeable]]
        order = ranks.argsort()
        ranks = ranks[order]
        positions = positions[is_mergeable][order]
        starts = run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.places_by_rank:
                heapq.heappush(self.waiting_ranks, rank)
            self.places_by_rank.setdefault(rank, []).append(positions[start:end])

    def _merge(self, rank: int) -> None:
        left, right = self.merges[rank]
        positions = np.concatenate(self.places_by_rank.pop(rank))
        # Filter out stale index entries lazily so earlier merges don't have to search for them.
        positions = positions[
            (self.tokens[positions] == left)
            & (self.tokens[self.after[positions]] == right)
        ]
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self.after[positions]
        self.tokens[positions], self.tokens[right_positions] = rank, _NO_TOKEN
        self.after[positions] = self.after[right_positions]
        self.before[self.after[positions]] = positions
        previous = self.before[positions]
        self._index(
            np.concatenate([previous[self.tokens[previous] != rank], positions])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run of identical tokens, since merges apply left to right."""
        indices = np.arange(len(positions))
        continues_run = self.before[positions] == np.roll(positions, 1)
        run_start = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return positions[(indices - run_start) % 2 == 0]
