from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from isotherm.llm import exact_dedup, queries
from tests.llm.support import (
    run_duckdb_query,
    plan,
    generate_text,
    uses_python_udf,
    table,
)
from tests.support import assert_same_rows, write_landing_file

LONG_TEXT = generate_text(1, 100_000)
BATCHES = [
    [
        (5, "a b"),
        (6, "ab"),
        (7, "cd"),
        (8, None),
        (9, LONG_TEXT),
        (10, "é"),
        (11, "a\xa0b"),
    ],
    [(1, "a\tb"), (2, ""), (7, "cd"), (None, "cd"), (12, LONG_TEXT + "\n"), (13, "xy")],
    [
        (20, " \r\n\v\f"),
        (21, "x y"),
        (22, "AB"),
        (6, "other"),
        (23, LONG_TEXT[:-1] + "!"),
    ],
]


def brute_force_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized_text = b"".join((text or "").encode().split())
        groups[normalized_text].append((-len(text or ""), doc_id is None, doc_id))
    return Counter(
        (member[2], min(members)[2], len(members), rank == 0)
        for members in groups.values()
        for rank, member in enumerate(sorted(members))
    )


def length_as_digest(text):
    return F.length(text).cast("string")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, length_as_digest])
def test_dedup_is_correct_across_restarts_and_hash_collisions(
    as_if_large, tmp_path, digest
):
    landing_dir = tmp_path / "landed here"
    ingested_rows = []
    for batch in BATCHES:
        batch_table = table(batch)
        for name in ("digest", "locator", "entry", "_metadata"):
            batch_table = batch_table.append_column(name, [[name] * len(batch)])
        write_landing_file(landing_dir, batch_table)
        ingested_rows += batch
        job = exact_dedup.ExactDeduplication(
            as_if_large, str(tmp_path / "job"), digest=digest
        )
        decisions_df = job.run(str(landing_dir)).decisions().drop("digest")
        assert Counter(map(tuple, decisions_df.collect())) == brute_force_dedup(
            ingested_rows
        )
    assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/0").read_text()


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "b")]])
def test_handles_input_without_duplicates(spark, tmp_path, rows):
    write_landing_file(tmp_path, table(rows))
    decisions_df = exact_dedup.find_exact_duplicates(spark, str(tmp_path)).drop(
        "digest"
    )
    assert Counter(map(tuple, decisions_df.collect())) == brute_force_dedup(rows)


def test_report_matches_sql_without_python_udfs(sample):
    report_df = queries.exact_duplicates(sample.spark, sample.folder)
    assert_same_rows(
        report_df, run_duckdb_query(sample.folder, queries.EXACT_DUPLICATES_SQL)
    )
    assert not uses_python_udf(report_df)


def test_prefilters_texts_before_shuffle_without_losing_matches(
    as_if_large, monkeypatch
):
    # Shrink the bitmap so that many false positives reach the exact join.
    monkeypatch.setattr(exact_dedup, "_BITMAP_WORDS", 2)
    texts_df = as_if_large.range(1000).selectExpr("id AS locator", "string(id) AS text")
    matched_df = exact_dedup.filter_by_locators(
        texts_df, as_if_large.range(0, 1000, 10).toDF("locator")
    )
    assert plan(matched_df).index("SortMergeJoin") < plan(matched_df).index(
        "BroadcastHashJoin"
    )
    assert sorted(matched_df.collect()) == [(n, str(n)) for n in range(0, 1000, 10)]
