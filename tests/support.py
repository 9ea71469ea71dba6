"""Helpers for building small tables and comparing results."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isotherm.models.polynomial import Polynomial
from isotherm.plans import sql
from isotherm.schemas import TABLE_SCHEMAS
from isotherm.sources.tables import Tables


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; missing fields are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def message(value: float = 280.0, **overrides) -> dict:
    """Build a grid message with one temperature at latitude 1, longitude 2 on 2024-01-01 00:00."""
    header = {
        "short_name": "2t",
        "data_date": 20240101,
        "data_time": 0,
        "step_range": "0",
    }
    array_fields = {"latitudes": [1.0], "longitudes": [2.0], "grid_values": [value]}
    return {"path": "a.grib", "message_no": 1, **header, **array_fields, **overrides}


def write_landing_file(landing_dir: Path, table: pa.Table) -> None:
    """Atomically add a Parquet file to a streaming source directory to avoid partial reads."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(landing_dir.iterdir())):04d}.parquet"
    pq.write_table(table, landing_dir / f".{filename}")
    (landing_dir / f".{filename}").rename(landing_dir / filename)


def run_duckdb_query(tables: Tables, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables, prepending any shared CTEs it declares."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            table_path = Path(tables.location(name))
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        full_query = (
            sql.prepend_shared_ctes(query) if query.startswith("-- uses") else query
        )
        return connection.sql(full_query).to_arrow_table()


def step(tables: Tables, cte_name: str) -> pd.DataFrame:
    """Evaluate a shared CTE, such as `readings`, in DuckDB, independently of Spark."""
    return run_duckdb_query(
        tables, f"-- uses: {cte_name}\nSELECT * FROM {cte_name}"
    ).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def measure_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records written across all its jobs."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group_id)
    ]
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def build_design_matrix(
    pdf: pd.DataFrame, terms: Iterable[tuple[str, ...]]
) -> np.ndarray:
    return np.column_stack(
        [pdf[list(factors)].to_numpy(float).prod(axis=1) for factors in terms]
    )


def predict(model: Polynomial, pdf: pd.DataFrame) -> np.ndarray:
    """Compute reference predictions by evaluating the polynomial term by term."""
    terms = [term for term in model.terms if term.std_dev]
    design_matrix = build_design_matrix(pdf, [term.factors for term in terms])
    return design_matrix @ np.array([term.coefficient / term.std_dev for term in terms])


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(np.asarray(errors)))))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equal columns, types and rows, ignoring row order; floats may differ by `tolerance`."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            col_tolerance = (
                max(tolerance, 1e-6) if actual_col.type == pa.float32() else tolerance
            )
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                col_tolerance,
                col_tolerance,
                err_msg=name,
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert not [pair for pair in pairs if pair[0] != pair[1]][:5], name


def _normalize_for_comparison(data) -> pa.Table:
    if isinstance(data, pd.DataFrame):
        data = pa.Table.from_pandas(data, preserve_index=False)
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pa.table(columns, table.schema.names).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
