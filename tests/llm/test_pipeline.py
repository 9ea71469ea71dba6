import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from isotherm.workspace import stored
from tests.llm.support import CONFLICTING_COLUMNS, generate_text, table

EXTRA_COLUMNS = (
    *CONFLICTING_COLUMNS,
    "score",
    "fingerprint",
    "n_lines",
    "n_bytes",
    "length",
    "offset",
)
PASSAGE = generate_text(-1, 60)
LONG_TEXT = generate_text(2000, 30_000)


def write_tables(data_dir, rows: list[tuple], labels: list[tuple]) -> None:
    docs = table(rows)
    docs = docs.append_column(
        "n_chars", pa.array([len(text or "") for _, text in rows], pa.int64())
    )
    for name in EXTRA_COLUMNS:
        docs = docs.append_column(name, pa.array([name] * len(rows), pa.string()))
    pq.write_table(docs, data_dir / "documents.parquet")
    label_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(table(labels, label_schema), data_dir / "labels.parquet")


def test_each_stage_transforms_documents_and_preserves_schema(spark, tmp_path):
    clean = {n: generate_text(100 + n, 80) for n in range(60)}
    # Synthetic low-quality documents.
    low_quality = {
        n: generate_text(100 + n, 80).upper().replace(" ", "!! ") for n in range(60, 90)
    }
    duplicates = {n: f"{clean[n]}\nShare this page" for n in range(10)}
    duplicates |= {20: f"{clean[20]}<{PASSAGE}", 21: f"{clean[21]}>{PASSAGE}"}
    duplicates |= {90: LONG_TEXT, 91: LONG_TEXT + " more", 92: clean[30]}
    rows = [
        *(clean | low_quality | duplicates).items(),
        (31, clean[31]),
        (None, clean[32]),
    ]
    write_tables(tmp_path, rows, [(n, int(n in clean)) for n in range(90)])

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_dtypes
        result = docs_df.collect()
        assert all(
            row.n_chars == len(row.text) and row[3:] == EXTRA_COLUMNS for row in result
        )
        stage_outputs.append({row.doc_id: row.text for row in result})
    assert set(stage_outputs[0]) == {*clean, 90, 91, 92, None}
    assert stage_outputs[1] == stage_outputs[0] | {n: clean[n] for n in range(10)}
    assert stage_outputs[2] == {n: stage_outputs[1][n] for n in (*clean, 90)}
    assert (
        stage_outputs[3] == stage_outputs[2] | {21: f"{clean[21]}>"}
        and len(result) == 61
    )


@pytest.mark.parametrize(
    "rows, ids", [([], []), ([(2, None), (1, ""), (None, None)], [1])]
)
def test_pipeline_handles_corpus_without_text(spark, tmp_path, rows, ids):
    write_tables(tmp_path, rows, [])
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [(row.doc_id, row.length, row.offset) for row in packed_rows] == [
        (n, 1, 0) for n in ids
    ]
