import os
import random
from collections import Counter

import numpy as np
import pytest

from isotherm.llm import bwt, queries
from isotherm.llm.repeats import remove_repeated_passages
from isotherm.sources.task_files import TaskFolder
from tests.llm.support import (
    assert_extra_columns_survive,
    documents,
    generate_text,
    sha256,
)


def brute_force_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Return the document ID, byte length, removed spans and retained bytes for each row."""
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(texts, reverse=True):
        min_rank_by_window.update(
            (data[i : i + window], rank) for i in range(len(data) - window + 1)
        )
    results = []
    for (doc_id, _), (rank, data) in zip(rows, texts):
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if min_rank_by_window[data[start : start + window]] < rank:
                duplicate_mask[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        spans = tuple(
            (start, end - start)
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        results.append(
            (
                doc_id,
                len(data),
                spans,
                np.frombuffer(data, "u1")[~duplicate_mask].tobytes(),
            )
        )
    return results


def make_edge_case_corpus() -> list[tuple]:
    passage = generate_text(1, 40)
    long_text = generate_text(2, 30_000)
    texts = [
        None,
        "",
        "short",
        passage,
        passage,
        "a" * 49,
        "a" * 50,
        "a" * 400,
        "ab" * 300,
    ]
    texts += [
        passage[:30],
        passage[30:],
        "\0" * 60,
        "\0" * 70,
        long_text,
        long_text[70_000:71_000],
    ]
    texts += [
        f"{generate_text(n, n % 9)}{passage[n % 7 :]}{generate_text(-n - 100, 5)}"
        for n in range(10, 60)
    ]
    repeated_text = generate_text(3, 20) * 2
    return [
        *enumerate(texts),
        (100, repeated_text),
        (100, repeated_text),
        (None, passage),
        (-5, passage[:70]),
    ]


@pytest.mark.parametrize("window, crowded", [(50, 4096), (50, 1), (7, 3), (1, 4096)])
def test_passage_removal_matches_brute_force(as_if_large, tmp_path, window, crowded):
    rows = (
        make_edge_case_corpus()
        if window > 7
        else [(doc_id, (text or "")[:300]) for doc_id, text in make_edge_case_corpus()]
    )
    cleaned_df = remove_repeated_passages(
        documents(as_if_large, rows), window, str(tmp_path), crowded
    )
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in cleaned_df.collect()
    ]
    assert Counter(actual) == Counter(brute_force_remove_repeats(rows, window))
    assert not list(tmp_path.iterdir())


def test_drops_partial_utf8_characters_from_text(spark):
    # In UTF-8, "é" shares its first byte with "è" and its last byte with "©".
    rows = [(1, "é" + "x" * 50 + "é"), (2, "a©" + "x" * 50 + "èb")]
    cleaned_df = remove_repeated_passages(documents(spark, rows))
    second_doc = cleaned_df.filter("doc_id = 2").first()
    assert (second_doc.text, bytes(second_doc.kept_bytes)) == ("ab", b"a\xc2\xa8b")
    assert_extra_columns_survive(cleaned_df)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_handles_input_shorter_than_window(spark, rows):
    cleaned_rows = remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.text) for row in cleaned_rows) == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_repeated_passages_query_matches_brute_force(tiny):
    rows = (
        tiny.spark.read.parquet(tiny.location("documents"))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in brute_force_remove_repeats(rows, 50)
    ]
    assert sorted(
        queries.repeated_passages(tiny.spark, tiny.folder).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("alphabet", [b"a", b"\x00\xff", b"abcdefgh"])
def test_bwt_and_lcp_match_naive_suffix_sort(spark, tmp_path, alphabet):
    rng = random.Random(0)
    strings = [bytes(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(40)]
    strings.sort(key=len, reverse=True)
    matrix = np.array([list(string.ljust(12, b"?")) for string in strings], np.uint8)
    collection = bwt.StringCollection(
        matrix, np.array([len(string) for string in strings])
    )
    [(transform, lcp)] = bwt.build_bwt_and_lcp(
        [collection], TaskFolder.at(spark, str(tmp_path))
    )

    suffixes = sorted(
        (s[offset:], n, offset)
        for n, s in enumerate(strings)
        for offset in range(len(s) + 1)
    )
    assert transform.tolist() == [
        strings[n][offset - 1] if offset else 0 for _, n, offset in suffixes
    ]
    common_prefixes = (
        os.path.commonprefix([a[0], b[0]]) for a, b in zip(suffixes, suffixes[1:])
    )
    assert lcp.tolist() == [0, *map(len, common_prefixes)]
    suffix_ranks = collection.suffix_rows(transform, 13)
    assert [suffix_ranks[n, offset] for _, n, offset in suffixes] == list(
        range(len(suffixes))
    )
