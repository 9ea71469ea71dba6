"""Batch and streaming readers for Parquet tables with declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isotherm.schemas import TABLE_SCHEMAS
from isotherm.sources import filesystem


def read_table(spark: SparkSession, table_name: str, location: str) -> DataFrame:
    """Read a Parquet file or directory using the schema declared for `table_name`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(location)


def stream_table(
    spark: SparkSession,
    table_name: str,
    location: str,
    file_format: str = "parquet",
    max_files_per_trigger: int = 0,
) -> DataFrame:
    """Stream existing and newly arriving files at `location`, oldest first.

    Set `max_files_per_trigger` to process a backlog in separately committed micro-batches.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(filesystem.stream_pattern(spark, location))


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a report, from local rows. Short rows are null-padded."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Tables:
    """A directory of input tables, each stored as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.location(name))

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, name, self.location(name))
