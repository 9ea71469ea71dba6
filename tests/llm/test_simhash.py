import random
import re
from collections import Counter

import pytest
import xxhash

from isotherm.llm import queries, simhash
from tests.llm.support import assert_extra_columns_survive, documents, generate_text


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(rows: list[tuple], max_bits: int = 3) -> list[tuple]:
    """Return each (doc_id, fingerprint) row with the minimum ID in its connected component."""
    unvisited, component_ids = {value for _, value in rows}, {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                other for other in unvisited if (member ^ other).bit_count() <= max_bits
            }
            unvisited -= neighbours
            members += neighbours
        doc_ids = [
            doc_id for doc_id, value in rows if value in members and doc_id is not None
        ]
        component_ids |= dict.fromkeys(members, min(doc_ids, default=None))
    return [(doc_id, value, component_ids[value]) for doc_id, value in rows]


def unsigned(rows) -> Counter:
    return Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )


def make_edge_case_corpus() -> list[tuple]:
    base = generate_text(1, 2000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É",
        "é",
        "two words",
        "two\xa0words",
        "a b c d",
    ]
    texts += [
        base,
        base + " end",
        "start " + base,
        generate_text(2, 50),
        generate_text(3, 40_000),
    ]
    return [*enumerate(texts), (3, "one"), (3, "other"), (None, "one"), (None, "alone")]


def test_near_duplicate_groups_match_brute_force(as_if_large):
    groups_df = simhash.near_duplicate_groups(
        documents(as_if_large, make_edge_case_corpus())
    )
    expected = components(
        [(doc_id, fingerprint(text)) for doc_id, text in make_edge_case_corpus()]
    )
    assert unsigned(groups_df.collect()) == Counter(expected)


@pytest.mark.parametrize("max_bits, tile_side", [(3, 256), (3, 8), (1, 256), (5, 64)])
def test_bucketing_links_all_pairs_within_hamming_distance(
    as_if_large, max_bits, tile_side
):
    rng = random.Random(max_bits)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [flip_random_bits(2**64 - 1, rng.randint(1, 5)) for _ in range(150)]
    for distance in [max_bits, max_bits, max_bits + 1] * 100:
        fingerprints += [base := rng.getrandbits(64), flip_random_bits(base, distance)]
    for _ in range(60):
        fingerprints.append(flip_random_bits(fingerprints[-1], max_bits))
    signed_rows = [
        (n, value - (value >> 63 << 64)) for n, value in enumerate(fingerprints)
    ]
    df = as_if_large.createDataFrame(signed_rows, "doc_id bigint, fingerprint bigint")
    linked_df = simhash.link_fingerprints(df, max_bits, tile_side)
    assert unsigned(linked_df.collect()) == Counter(
        components(list(enumerate(fingerprints)), max_bits)
    )


def test_finds_pairs_in_skewed_bucket(as_if_large):
    rng, fingerprints = random.Random(7), []
    for _ in range(150):
        # The upper halves differ by two bits, so a pair can only match on the skewed lower halves.
        upper = rng.getrandbits(31)
        flip_mask = sum(1 << bit for bit in rng.sample(range(31), 2))
        fingerprints += [
            upper << 32,
            (upper ^ flip_mask) << 32 | 1 << rng.randrange(31),
        ]
    df = as_if_large.createDataFrame(
        enumerate(fingerprints), "doc_id bigint, fingerprint bigint"
    )
    linked_df = simhash.link_fingerprints(df, max_bits=3, tile_side=16)
    assert unsigned(linked_df.collect()) == Counter(
        components(list(enumerate(fingerprints)))
    )


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, make_edge_case_corpus())
    )
    expected = [0, 3, 3, 5, 6, 7, 8, 9, 10, 13, 14, None]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)
    assert_extra_columns_survive(deduplicated_df)


@pytest.mark.parametrize(
    "operator", [simhash.near_duplicate_groups, simhash.drop_near_duplicates]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(tiny):
    docs = tiny.spark.read.parquet(tiny.location("documents")).collect()
    groups = components([(row.doc_id, fingerprint(row.text)) for row in docs])
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in groups
    ]
    assert sorted(queries.near_duplicates(tiny.spark, tiny.folder).collect()) == sorted(
        expected
    )
