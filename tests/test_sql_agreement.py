"""Check that queries with a SQL equivalent match the result of running that SQL in DuckDB."""

import inspect
import random

import pyarrow.parquet as pq
import pytest

from isotherm.plans import catalog, live, sql
from isotherm.schemas import TABLE_SCHEMAS
from isotherm.sources.tables import Tables
from tests.support import assert_same_rows, run_duckdb_query, write_landing_file

QUERIES = catalog()
LIVE_QUERIES = [
    name for name in sql.names() if inspect.getmodule(QUERIES[name]) is live
]
BATCH_QUERIES = [name for name in sql.names() if name not in LIVE_QUERIES]
STREAMS = ("responses", "observations", "feature_messages", "forecasts")

# These queries require IDs to increase in arrival order. The others get records in random order.
ARRIVAL_ORDER_QUERIES = ("stream_late_record_drops", "stream_forecast_via_topics")


def assert_matches_sql(tables: Tables, name: str, *output_args: str) -> None:
    expected = run_duckdb_query(tables, sql.load_statement(name))
    assert expected.num_rows
    assert_same_rows(QUERIES[name](tables.spark, tables.folder, *output_args), expected)


@pytest.mark.parametrize("name", LIVE_QUERIES)
def test_streaming_query_matches_sql_before_and_after_restart_with_late_records(
    awkward, tmp_path, name
):
    landing_tables = Tables(awkward.spark, str(tmp_path))
    batches = [{}, {}]
    for table_name in TABLE_SCHEMAS:
        rows = batches[0][table_name] = pq.read_table(awkward.location(table_name))
        if table_name in STREAMS:
            indices = list(range(rows.num_rows))
            if name not in ARRIVAL_ORDER_QUERIES:
                random.Random(1).shuffle(indices)
            split_index = len(indices) * 2 // 3
            batches[0][table_name], batches[1][table_name] = rows.take(
                indices[:split_index]
            ), rows.take(indices[split_index:])
    for batch in batches:
        for table_name, rows in batch.items():
            write_landing_file(tmp_path / f"{table_name}.parquet", rows)
        assert_matches_sql(landing_tables, name, str(tmp_path / "output"))
