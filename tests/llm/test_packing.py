import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from isotherm.llm import queries
from isotherm.llm.packing import assemble_sequences, pack_pieces, plan_slots
from isotherm.llm.pieces import tokenize_into_pieces
from tests.llm.support import (
    assert_extra_columns_survive,
    documents,
    generate_text,
    get_tokenizer_path,
)

PIECE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "piece": pa.int32(), "length": pa.int64()}
)


def compute_expected_pieces(rows, tokenizer_name: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            pieces[doc_id, piece, start, len(chunk), chunk.tobytes()] += 1
    return pieces


def compute_best_fit_loads(lengths, capacity: int) -> list[int]:
    """Return the sorted token counts per sequence under best-fit-decreasing bin packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def assert_best_fit(packed_rows, capacity: int) -> None:
    loads = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == compute_best_fit_loads(
        [row.length for row in packed_rows], capacity
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize(
    "more", [["<|endoftext|>", "<|EndOfText|>"], [*"JST,!\u030c\x01\u0338<"]]
)
def test_pieces_match_reference_tokenizer(spark, name, more):
    rng = random.Random(0)
    alphabet = [*"aeΣİ  \n\t\v'sdl0.日😀\0\x1c\x85\xa0\u0301\u200b\u3000", *more]
    random_texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    texts = [
        None,
        "",
        " \n",
        "a " * 63,
        "a " * 64,
        generate_text(1, 200_000),
        *random_texts,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "a " * 63)]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(name), 64, 1
    )
    assert Counter(map(tuple, pieces_df.collect())) == compute_expected_pieces(
        rows, name, 64
    )


def test_whitespace_only_slice_does_not_shift_other_slices(spark):
    rows = [(1, " " * 2**21), (2, "two words"), (3, "\n" * 2**21)]
    tokenizer_name = "word_bpe_49k.json"
    docs_df = documents(spark, rows).repartition(1).sortWithinPartitions("doc_id")
    pieces_df = tokenize_into_pieces(docs_df, get_tokenizer_path(tokenizer_name), 64, 1)
    assert Counter(map(tuple, pieces_df.collect())) == compute_expected_pieces(
        rows, tokenizer_name, 64
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(n, generate_text(n, n)) for n in range(40)]]
)
def test_sequences_contain_every_token_exactly_once(spark, rows):
    tokenizer_name = "word_bpe_49k.json"
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(tokenizer_name), 32, 1
    )
    actual = Counter(
        (
            doc_id,
            piece,
            piece * 32,
            length,
            sequence.ids[4 * offset : 4 * (offset + length)],
        )
        for sequence in assemble_sequences(pack_pieces(pieces_df, 32)).collect()
        for offset, length, doc_id, piece in sequence.pieces
    )
    assert actual == compute_expected_pieces(rows, tokenizer_name, 32)


def test_packing_matches_best_fit_with_skewed_lengths_and_duplicate_rows(as_if_large):
    rng = random.Random(1)
    rows = [(n, 0, rng.choice([7, rng.randint(1, 100)])) for n in range(1500)]
    rows += [(None, None, 100), (1, 0, 33), (1, 0, 33)]
    packed_df = pack_pieces(documents(as_if_large, rows, PIECE_SCHEMA), 100)
    packed_rows = packed_df.collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(rows)
    assert_best_fit(packed_rows, 100)
    assert_extra_columns_survive(packed_df)


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(documents(spark, [(1, 0, length)], PIECE_SCHEMA), 100)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(2)
    histogram = {length: rng.randint(1, 10**12) // length for length in range(1, 4097)}
    plan = plan_slots(histogram, 4096)
    assert sum(slots.pieces for slots in plan) == sum(histogram.values())
    assert len(plan) < 20_000


def test_packed_pieces_query_matches_tokenizer_and_best_fit(tiny):
    rows = (
        tiny.spark.read.parquet(tiny.location("documents"))
        .select("doc_id", "text")
        .collect()
    )
    expected_pieces = compute_expected_pieces(rows, "word_bpe_49k.json", 4096)
    packed_rows = queries.packed_pieces(tiny.spark, tiny.folder).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected_pieces
    )
    assert_best_fit(packed_rows, 4096)
