"""Read and write the city registry as JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.json_text import with_json_object
from isotherm.operators.registry import ENTRY_COLUMNS
from isotherm.schemas import TABLE_SCHEMAS
from isotherm.sources import filesystem
from isotherm.sources.tables import literal_table
from isotherm.sources.versions import VersionedFolder


def read_stations(spark: SparkSession, location: str) -> DataFrame:
    """Read the registry from `write_stations` output or from a file containing a JSON array.

    Array order is preserved in `seq`, and missing keys are null. A missing location or invalid
    JSON yields an empty registry.
    """
    if filesystem.is_file(spark, location):
        return _read_array_file(spark, location)
    versions = VersionedFolder(spark, location)
    latest_version = versions.latest()
    if latest_version is None:
        return literal_table(spark, [], TABLE_SCHEMAS["stations"])
    return spark.read.json(versions.path(latest_version), TABLE_SCHEMAS["stations"])


def write_stations(df: DataFrame, location: str) -> None:
    """Write a new version of the registry as JSON Lines, ordered by `seq`.

    Readers see the previous version until this one is committed.
    """
    output_path = VersionedFolder(df.sparkSession, location).next_path()
    df.select("seq", *ENTRY_COLUMNS).orderBy("seq").write.json(
        output_path, ignoreNullFields=False
    )


def _read_array_file(spark: SparkSession, location: str) -> DataFrame:
    text_df = spark.read.text(location, wholetext=True)
    wrapped_df = text_df.select(
        F.concat(F.lit('{"entries":'), "value", F.lit("}")).alias("text")
    )
    parsed_df = with_json_object(
        wrapped_df,
        "text",
        f"entries array<struct<{TABLE_SCHEMAS['stations']}>>",
        "file",
    )
    exploded_df = parsed_df.select(
        F.posexplode("file.entries").alias("position", "entry")
    )
    return exploded_df.select(
        F.col("position").cast("bigint").alias("seq"),
        *[f"entry.{name}" for name in ENTRY_COLUMNS],
    )
