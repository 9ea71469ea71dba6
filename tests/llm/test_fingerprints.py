from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from isotherm.llm import fingerprints
from isotherm.llm.fingerprints import (
    Sketches,
    compare_versions,
    hash_paragraphs,
    with_fingerprint,
)
from tests.llm.support import assert_extra_columns_survive, documents, generate_text

VERSION_PAIR_SCHEMA = pa.schema({"before": pa.string(), "after": pa.string()})


def make_numbered_paragraphs(numbers) -> str:
    return "\n\n".join(f"paragraph {number}" for number in numbers)


def get_paragraph_digests(text: str) -> list[tuple]:
    return hash_paragraphs([text.encode()])[["digest", "size"]].tolist()


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    pairs = [(None, ""), (None, "a"), ("a\nb", " b \r\n\na"), ("a\n" * 300, "a\n" * 44)]
    pairs += [
        (
            make_numbered_paragraphs(range(30)),
            make_numbered_paragraphs(range(shift, 30 + shift)),
        )
        for shift in range(32)
    ]
    pairs += [(make_numbered_paragraphs(range(3000)), "other")] * 2
    diff_df = compare_versions(
        documents(spark, pairs, VERSION_PAIR_SCHEMA), "before", "after"
    )
    rows = diff_df.collect()
    assert len(rows) == len(pairs)
    for row in rows:
        old, new = (set(get_paragraph_digests(text or "")) for text in row[:2])
        for actual, expected in ((row.removed, old - new), (row.added, new - old)):
            assert list(map(tuple, actual)) == sorted(expected)
        old, new = (
            Counter(map(str.strip, (text or "").split("\n"))) for text in row[:2]
        )
        shared_size, total_size = (
            sum(map(len, lines.elements())) for lines in (old & new, old + new)
        )
        assert row.likeness == pytest.approx(
            2 * shared_size / total_size if total_size else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (row.likeness == 1)
    assert (
        min(row.cells for row in rows)
        == fingerprints.SKETCH_CELLS
        < 3000
        < max(r.cells for r in rows)
    )
    assert_extra_columns_survive(diff_df)


def test_stored_fingerprints_recover_small_diff_in_long_text(spark):
    rows = [
        (1, make_numbered_paragraphs(range(50_000))),
        (2, make_numbered_paragraphs(range(1, 50_001))),
        (3, None),
    ]
    fingerprint_rows = (
        with_fingerprint(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert len({len(row.fingerprint) for row in fingerprint_rows}) == 1
    old, new, empty = (
        Sketches.from_strings([row.fingerprint]) for row in fingerprint_rows
    )
    changes = np.sort(new.difference(old)[0], order="sign")[["digest", "size"]].tolist()
    assert changes == get_paragraph_digests("paragraph 0") + get_paragraph_digests(
        "paragraph 50000"
    )
    changes, decode_failed = old.difference(empty)
    assert decode_failed.all() and not len(changes)


def test_similarity_of_edited_text_without_line_breaks(spark):
    text = generate_text(1, 600)
    unrelated_text = generate_text(2, 600)
    pairs = [
        (text, text[: len(text) * 2 // 3] + unrelated_text[: len(text) // 3]),
        (text, unrelated_text),
    ]
    rows = compare_versions(
        documents(spark, pairs, VERSION_PAIR_SCHEMA), "before", "after"
    ).collect()
    assert sorted(row.likeness for row in rows) == [0, pytest.approx(0.64, abs=0.04)]


def test_paragraph_splitting_drops_only_whitespace():
    text = (generate_text(3, 900) + "\n" + "x" * 2500 + " \r\n\n y").encode()
    paragraphs = fingerprints._PARAGRAPH.findall(text)
    assert b"".join(b"".join(paragraphs).split()) == b"".join(text.split())


def test_handles_empty_input(spark):
    assert with_fingerprint(documents(spark, [])).collect() == []
    assert (
        compare_versions(
            documents(spark, [], VERSION_PAIR_SCHEMA), "before", "after"
        ).collect()
        == []
    )
