"""Read and write the history as CSV, for exchange with other tools."""

import csv
import io
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.operators.history import sort_history
from isotherm.operators.ordering import position_in_partition
from isotherm.schemas import (
    EXTRA_COLUMN,
    FULL_HISTORY_SCHEMA,
    HISTORY_KEY,
    MEASURES,
    TABLE_SCHEMAS,
    wire_name,
)
from isotherm.sources import filesystem
from isotherm.sources.tables import literal_table
from isotherm.sources.task_files import TaskFolder

_COLUMNS = (*HISTORY_KEY, *MEASURES)


def write_history_csv(
    history_df: DataFrame, location: str, variables: Sequence[str] = ()
) -> None:
    """Overwrite the CSV export at `location`. Part files sorted by name are in time order.

    Each entry in `variables` becomes a column, and they must cover every key of the `extra` map.
    The header is written as a data row, so there is no restriction on their number or names.
    """
    names = [*map(wire_name, _COLUMNS), *variables]
    fields = F.array(*[F.col(name).cast("string") for name in _COLUMNS])
    if variables:
        null_map = _typed_literal(dict.fromkeys(variables), "map<string, double>")
        extra = F.coalesce(EXTRA_COLUMN, null_map)
        aligned = F.map_zip_with(
            null_map, extra, lambda _, default, value: value.cast("string")
        )
        fields = F.concat(fields, F.map_values(aligned))
    header = F.when(
        position_in_partition() == 0, _typed_literal(names, "array<string>")
    )
    records_df = sort_history(history_df).select(
        F.array(header, fields).alias("records")
    )
    records_df = records_df.select(F.explode("records").alias("record")).dropna()
    records_df.selectExpr(
        *[f"record[{i}] AS c{i}" for i in range(len(names))]
    ).write.save(
        location,
        "csv",
        "overwrite",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxColumns=len(names),
        maxRecordsPerFile=0,
    )


def read_history_csv(spark: SparkSession, location: str) -> DataFrame:
    """Like `read_history_export`, but return only the key columns and the seven measures."""
    return read_history_export(spark, location).drop(EXTRA_COLUMN)


def read_history_export(spark: SparkSession, location: str) -> DataFrame:
    """Read all `.csv` files at or below `location` as one history, matching columns by header.

    Spark's CSV reader maps columns by position, which silently swaps measures between exports
    with different column orders. Files are therefore grouped by header first.
    Missing measures are null, and a non-numeric measure fails the read. Numeric values in all
    other columns go into the `extra` map, keyed by their exact header names.
    """
    groups = _group_files_by_header(spark, location)
    dfs = [
        _read_files_with_header(spark, paths, json.loads(header))
        for header, paths in groups.items()
    ]
    return reduce(DataFrame.union, dfs, literal_table(spark, [], FULL_HISTORY_SCHEMA))


def has_csv_files(spark: SparkSession, location: str) -> bool:
    return bool(_list_csv_files(spark, location))


def _list_csv_files(spark: SparkSession, location: str) -> list[str]:
    lines_df = spark.read.text(
        location, recursiveFileLookup=True, pathGlobFilter="*.{csv,csv.gz}"
    )
    return lines_df.inputFiles()


def _group_files_by_header(spark: SparkSession, location: str) -> dict[str, list[str]]:
    """Group non-empty files by their JSON-encoded header. Tasks read only the header."""
    uris = _list_csv_files(spark, location)
    groups = defaultdict(list)
    if not uris:
        return groups
    root_folder = TaskFolder.at(spark, urlsplit(uris[0])._replace(path="/").geturl())

    @F.arrow_udf("string")
    def read_header(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs = root_folder.open()
        for batch in batches:
            paths = (
                unquote(urlsplit(uri).path).lstrip("/") for uri in batch.to_pylist()
            )
            yield pa.array(
                [_read_header_as_json(fs.open_input_stream(path)) for path in paths]
            )

    files_df = literal_table(spark, [(uri,) for uri in uris], "uri string")
    for uri, header_json in files_df.select("uri", read_header("uri")).collect():
        if json.loads(header_json):
            groups[header_json].append(filesystem.to_literal_path(uri))
    return groups


def _read_header_as_json(file: pa.NativeFile) -> str:
    with io.TextIOWrapper(file, "utf-8-sig", newline="") as text:
        return json.dumps(next(filter(None, csv.reader(text)), []))


def _read_files_with_header(
    spark: SparkSession, paths: list[str], header: list[str]
) -> DataFrame:
    """Read CSV files that share a header.

    Columns are named by position because Spark is case-insensitive and would confuse `SP` and `sp`.
    """
    positions = {}
    for position, name in (*enumerate(header), *enumerate(map(str.strip, header))):
        positions.setdefault(name, position)
    if "date_unix" not in positions:
        raise ValueError(f"No header in {paths[0]}")
    dtypes = dict.fromkeys(range(len(header)), "string")
    columns = []
    for field in StructType.fromDDL(TABLE_SCHEMAS["grid_history"]):
        source_expr, dtype = "NULL", field.dataType.simpleString()
        if (position := positions.get(wire_name(field.name))) is not None:
            source_expr, dtypes[position] = f"c{position}", dtype
        columns.append(F.expr(f"CAST({source_expr} AS {dtype})").alias(field.name))
    has_newlines = any(re.search("[\r\n]", name) for name in header)
    df = spark.read.csv(
        paths,
        ", ".join(f"c{position} {dtype}" for position, dtype in dtypes.items()),
        header=True,
        escape='"',
        mode="FAILFAST",
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
        maxColumns=2 * len(header),
        multiLine=has_newlines,
        lineSep="\n" if has_newlines else None,
    )
    extra_positions = [
        position for position, dtype in dtypes.items() if dtype == "string"
    ]
    extra_positions = {header[position]: position for position in extra_positions}
    raw_values = F.expr(
        f"array({', '.join(f'c{position}' for position in extra_positions.values())})"
    )
    numeric_values = F.transform(raw_values, lambda value: value.try_cast("double"))
    extra = F.map_from_arrays(
        _typed_literal(list(extra_positions), "array<string>"), numeric_values
    )
    return df.select(*columns, F.map_filter(extra, _is_number).alias(EXTRA_COLUMN))


def _is_number(_: Column, value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def _typed_literal(value: list | dict, schema: str) -> Column:
    """Build an array or map column from a single JSON literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), schema)
