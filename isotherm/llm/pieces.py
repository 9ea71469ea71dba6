"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
import string
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from isotherm.llm.columns import (
    binary_array,
    concatenate_lists,
    flatten_bytes,
    with_small_arrow_batches,
    list_array,
    sizes_to_offsets,
    slice_bounds,
    text_bytes,
    expand_counts,
)

# Buffered words are deduplicated so each is tokenized once. This limit bounds task memory.
MAX_BUFFERED_WORDS = 7_000_000

_WORDS_PER_CALL = 512
_SEPARATOR = b"\x01"
_PUNCTUATION = string.punctuation.replace("'", "")
_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_PROBE_TEXT = " It's  two\tWORDS, 12 3\n\nand e\u0301 \u0301 more... " + "Ab".join(
    _PUNCTUATION
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and return one row per piece.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` as little-endian uint32
    values; other columns are dropped. Only documents over `capacity` tokens are split, into full
    pieces and a remainder. A null or empty text yields just `eos_id`. Duplicate rows produce
    duplicate pieces. `tokenizer_path` must point to a file in the `tokenizers` library format.
    """
    config = json.loads(Path(tokenizer_path).read_text("utf-8"))
    config = json.dumps(config | {"truncation": None, "padding": None})
    tokenize = (
        _tokenize_by_word
        if _supports_word_tokenization(Tokenizer.from_str(config))
        else _tokenize_by_text
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(config)
        pending_doc_ids = deque()

        def iter_text_slices() -> Iterator[pa.Array]:
            for batch in batches:
                for start, end in slice_bounds(batch["text"]):
                    # Copy the ids, because a slice would also keep the batch's texts in memory.
                    pending_doc_ids.append(batch["doc_id"].take(np.arange(start, end)))
                    yield batch["text"][start:end]

        for tokens in tokenize(tokenizer, iter_text_slices()):
            yield _split_into_pieces(
                pending_doc_ids.popleft(), tokens, capacity, eos_id
            )
        pa.default_memory_pool().release_unused()

    texts_df = with_small_arrow_batches(docs).select(
        "doc_id", text_bytes().alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        StructType([texts_df.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def _supports_word_tokenization(tokenizer: Tokenizer) -> bool:
    """Check for an end-of-word suffix and that per-word and full-text tokens match on a probe."""
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return False
    probe = pa.array([_PROBE_TEXT.encode()])
    return next(_tokenize_by_word(tokenizer, [probe])) == next(
        _tokenize_by_text(tokenizer, [probe])
    )


def _tokenize_by_text(
    tokenizer: Tokenizer, slices: Iterable[pa.Array]
) -> Iterator[pa.ListArray]:
    for texts in slices:
        yield pa.array(
            [_ids(tokenizer, text) for text in texts.to_pylist()], pa.list_(pa.uint32())
        )


def _tokenize_by_word(
    tokenizer: Tokenizer, slices: Iterable[pa.Array]
) -> Iterator[pa.ListArray]:
    """Tokenize word by word, buffering slices as dictionary-encoded word lists to save memory."""
    buffer = []
    for texts in slices:
        words = _split_words(tokenizer, texts)
        buffer.append(
            pa.ListArray.from_arrays(words.offsets, words.values.dictionary_encode())
        )
        if (
            sum(len(word_lists) + len(word_lists.values) for word_lists in buffer)
            >= MAX_BUFFERED_WORDS
        ):
            yield from _tokenize_buffered_slices(tokenizer, buffer)
            buffer = []
    if buffer:
        yield from _tokenize_buffered_slices(tokenizer, buffer)


def _tokenize_buffered_slices(
    tokenizer: Tokenizer, buffer: list[pa.ListArray]
) -> Iterator[pa.ListArray]:
    dictionaries = [word_lists.values.dictionary for word_lists in buffer]
    encoded = pa.concat_arrays(dictionaries).dictionary_encode()
    distinct_words = encoded.dictionary.view(pa.binary())
    word_batches = (
        distinct_words[i : i + _WORDS_PER_CALL]
        for i in range(0, len(distinct_words), _WORDS_PER_CALL)
    )
    tokens = pa.concat_arrays(
        [_encode_words(tokenizer, batch.to_pylist()) for batch in word_batches]
    )
    for word_lists, start in zip(
        buffer, sizes_to_offsets(list(map(len, dictionaries)))
    ):
        word_idx = encoded.indices[start:].take(word_lists.values.indices)
        yield concatenate_lists(
            tokens, pa.ListArray.from_arrays(word_lists.offsets, word_idx)
        )


def _split_words(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Split on whitespace and before punctuation that follows a letter, and lowercase A-Z.

    This lets "Word," reuse the tokens of "word". An uppercase letter is preserved if the next
    character may combine with it. Texts that may contain a special token are only split on
    whitespace.
    """
    data, offsets = flatten_bytes(texts)
    lowercased = data.tobytes().lower()
    special_tokens = (
        token.content.lower() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not any(token.encode() in lowercased for token in special_tokens):
        lowercased, next_bytes = np.frombuffer(lowercased, np.uint8), np.roll(data, -1)
        is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        is_punctuation = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
        split_points = np.flatnonzero(is_letter & is_punctuation[next_bytes]) + 1
        normalized = np.insert(
            np.where(next_bytes < 128, lowercased, data), split_points, ord(" ")
        )
        texts = binary_array(
            normalized, offsets + np.searchsorted(split_points, offsets)
        )
    return pc.ascii_split_whitespace(texts.view(pa.string()))


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> pa.ListArray:
    """Encode all words as one text, or individually if any word collides with the separator."""
    ids = _ids(tokenizer, (b" " + _SEPARATOR + b" ").join(words))
    separator_positions = np.flatnonzero(np.isin(ids, _ids(tokenizer, _SEPARATOR)))
    if len(separator_positions) != len(words) - 1:
        return pa.array(
            [_ids(tokenizer, word) for word in words], pa.list_(pa.uint32())
        )
    ends = np.append(separator_positions, len(ids)) - np.arange(len(words))
    return list_array(np.delete(ids, separator_positions), np.append(0, ends))


def _ids(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    texts = [text.decode(errors="replace")]
    return np.array(
        tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids, np.uint32
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    ids = np.insert(tokens.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
    token_counts = np.diff(offsets) + 1
    doc_idx, piece_idx = expand_counts(-(-token_counts // capacity))
    lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": binary_array(ids, sizes_to_offsets(lengths)),
        }
    )
