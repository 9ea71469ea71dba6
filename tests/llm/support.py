"""Helpers for building small synthetic corpora and inspecting results."""

import hashlib
import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that operators use for their temporary columns.
CONFLICTING_COLUMNS = (
    "_salt",
    "above",
    "batch",
    "block",
    "count",
    "data",
    "document",
    "id",
    "label",
    "lines",
    "number",
    "original",
    "position",
    "rank",
    "root",
    "row",
    "rows",
    "salt",
    "tree",
    "with.dot",
)

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])


def table(rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema=DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table(rows, schema))
        .repartition(3)
        .withColumns(extra_columns)
    )


def assert_extra_columns_survive(df: DataFrame) -> None:
    values = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    assert list(map(tuple, values)) == [CONFLICTING_COLUMNS]


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from random pseudo-words and punctuation."""
    rng = random.Random(seed)
    syllables = "an bel cor dé en fi gu ha is jo ka lü mo ne or pa qui ra st th".split()
    suffixes = ["", "", "", "", "", "", ",", "."]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(suffixes)
        for _ in range(num_words)
    )


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def run_duckdb_query(
    data_dir: str, query: str, table_name: str = "documents"
) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
        return conn.sql(query).to_arrow_table()


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return re.search("EvalPython|InPandas|InArrow", plan(df)) is not None
