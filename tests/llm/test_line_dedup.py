from collections import Counter

import pytest

from isotherm.llm import queries
from isotherm.llm.line_dedup import (
    LineIndex,
    drop_frequent_lines,
    hashed_lines,
    drop_lines_by_hash,
)
from tests.llm.support import (
    assert_extra_columns_survive,
    run_duckdb_query,
    documents,
    uses_python_udf,
)
from tests.support import assert_same_rows


def brute_force_line_dedup(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_frequencies = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    results = []
    for doc_id, lines in doc_lines:
        retained_lines = [
            line for line in lines if doc_frequencies[normalize(line)] < min_documents
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("batches", [1, 5])
def test_line_dedup_matches_brute_force(as_if_large, batches):
    texts = [
        None,
        "",
        "\n",
        " \n\t",
        "Menu",
        " MENU\r\nown\n",
        "menu\nmenu\n\nend",
        "\vmenu\f",
    ]
    texts += ["Été A", "été a", "Été a", "ÉTé A", "thrice\nthrice\nthrice", "\xa0menu"]
    texts.append("\n".join(f"line {n}" if n % 2 else "menu" for n in range(60_000)))
    rows = [*enumerate(texts), (None, "menu\nx"), (4, "Menu"), (4, "other")] + [
        (30, "copy")
    ] * 3
    cleaned_df = drop_frequent_lines(documents(as_if_large, rows), 3, batches=batches)
    actual = cleaned_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_line_dedup(rows, 3))
    assert_extra_columns_survive(cleaned_df)


def test_handles_empty_input(spark):
    assert drop_frequent_lines(documents(spark, []), batches=2).collect() == []


def test_index_compacts_runs_by_level_and_ignores_replayed_batches(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_documents=3, runs_per_level=2)
    batches = [
        documents(spark, [(n, f"always\npair {n // 2}\nown {n}")]) for n in range(5)
    ]
    (tmp_path / "run=0_0_0_unfinished").mkdir()
    for batch_id in (0, 1, 1, 0, 2, 3, 4):
        index.add(hashed_lines(batches[batch_id]), batch_id)
    assert [run[:3] for run in index.runs()] == [(2, 0, 3), (0, 4, 4)]
    # The latest run omits the line that is already frequent in the older run.
    assert spark.read.parquet(index.runs()[-1].location).count() == 2
    cleaned_df = drop_lines_by_hash(
        batches[0], hashed_lines(batches[0]), index.frequent()
    )
    assert cleaned_df.first().text == "pair 0\nown 0"


def test_report_matches_sql_without_python_udfs(sample):
    report_df = queries.frequent_lines(sample.spark, sample.folder)
    assert_same_rows(
        report_df, run_duckdb_query(sample.folder, queries.FREQUENT_LINES_SQL)
    )
    assert not uses_python_udf(report_df)
