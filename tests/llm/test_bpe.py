import random
from functools import cache

import pytest
import tiktoken

from isotherm.llm import bpe, queries
from tests.llm.support import (
    assert_extra_columns_survive,
    documents,
    plan,
    generate_text,
    sha256,
    get_tokenizer_path,
)


@cache
def both(name: str) -> tuple[bpe.Vocabulary, tiktoken.Encoding]:
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path(name))
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return vocabulary, tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    characters = "aab  \n\t\r'sdl0.=é日😀\0\x1c\x1f\x85\xa0\u0301\u200b\u2028\u3000²"
    random_texts = ["".join(rng.choices(characters, k=60)) for _ in range(300)]
    repetitive_texts = [
        unit * count
        for unit in ("a", "ab", " ", "=", "0", "\n")
        for count in range(1, 40)
    ]
    special_cases = [
        "<|endoftext|>",
        "I'll say it's 12345.",
        "a" * 5001,
        generate_text(1, 200_000),
    ]
    return [None, "", "same", "same", *special_cases, *repetitive_texts, *random_texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    vocabulary, reference_encoding = both(name)
    rows = [*enumerate(make_edge_case_texts()), (None, "no id"), (2, "same")]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary)
    results = (
        encoded_df.withColumn("back", bpe.decode("ids", vocabulary))
        .toArrow()
        .to_pylist()
    )
    assert len(results) == len(rows)
    for row in results:
        assert row["ids"] == reference_encoding.encode_ordinary(
            row["text"] or ""
        ), repr(row["text"][:80])
        assert row["back"] == (row["text"] or "").encode()
    assert_extra_columns_survive(encoded_df)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "x")]])
def test_encodes_input_without_byte_pairs(spark, rows):
    vocabulary, reference_encoding = both("byte_bpe_50k.tiktoken")
    encoded = bpe.encode(documents(spark, rows), vocabulary).collect()
    assert [row.ids for row in encoded] == [
        reference_encoding.encode_ordinary(t or "") for _, t in rows
    ]


def test_null_ids_decode_to_empty_bytes(spark):
    vocabulary, _ = both("byte_bpe_50k.tiktoken")
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, 65],)], "ids array<int>"
    )
    decoded = ids_df.select(bpe.decode("ids", vocabulary)).collect()
    assert [bytes(row[0]) for row in decoded] == [b"", b"", b"ab"]


def test_rejects_out_of_order_merge_ranks():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"ab": 257}
    with pytest.raises(ValueError, match="ranks before"):
        bpe.Vocabulary.of(ranks)


def test_report_matches_tiktoken_without_shuffle(tiny):
    _, reference_encoding = both("byte_bpe_50k.tiktoken")
    expected = []
    for row in tiny.spark.read.parquet(tiny.location("documents")).collect():
        ids = reference_encoding.encode_ordinary(row.text)
        expected.append(
            (row.doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(row.text))
        )
    report_df = queries.token_round_trip(tiny.spark, tiny.folder)
    assert sorted(report_df.collect()) == sorted(expected)
    assert "Exchange" not in plan(report_df)
