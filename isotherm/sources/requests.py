"""Read extract requests from JSON files and store their results, one partition per request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.operators.joins import Lookup
from isotherm.schemas import POINT_COLUMNS, TABLE_SCHEMAS
from isotherm.sources.tables import literal_table, read_table
from isotherm.sources.versions import VersionedFolder, load_snapshot, save_snapshot

# Request array columns mapped to their keys under `options` in the archive's native format.
OPTION_NAMES = {
    "variables": "variable",
    "years": "year",
    "months": "month",
    "days": "day",
    "times": "time",
    "area": "area",
}

_OPTIONS_SCHEMA = """
    options struct<variable: array<string>, year: array<string>, month: array<string>,
                   day: array<string>, time: array<string>, area: array<double>>"""
_EXTRACT_SCHEMA = """
    request_id bigint, filename string, date_unix bigint, latitude double, longitude double,
    variable string, grid_value double"""
_CATALOGUE_SCHEMA = "filename string, request_id bigint, requests bigint"


def read_requests(spark: SparkSession, location: str) -> DataFrame:
    """Read `extract_requests` from a `.parquet` table or a directory of `.json` files.

    Each JSON file holds one request, with its array fields at the top level or under their
    singular names in an `options` object. A missing `request_id` is derived from a hash of the
    file name, so it is stable across runs.
    """
    if location.endswith(".parquet"):
        return read_table(spark, "extract_requests", location)
    schema = f"{TABLE_SCHEMAS['extract_requests']}, {_OPTIONS_SCHEMA}"
    raw_df = spark.read.json(location, schema, multiLine=True, pathGlobFilter="*.json")
    fallback_id = F.shiftrightunsigned(F.xxhash64("_metadata.file_name"), 1)
    return raw_df.select(
        F.coalesce("request_id", fallback_id).alias("request_id"),
        "filename",
        *[
            F.coalesce(name, f"options.{option}").alias(name)
            for name, option in OPTION_NAMES.items()
        ],
    )


def write_extracts(
    cells_df: DataFrame,
    requests_df: DataFrame,
    folder: str,
    *,
    is_arranged: bool = False,
) -> None:
    """Overwrite the `request_id=<id>` partition of each request, leaving others untouched.

    Dynamic overwrite only replaces partitions that receive rows, so each request also gets a
    placeholder row, which `read_extracts` filters out. The filenames are then upserted into the
    catalogue.

    Set `is_arranged` to skip a shuffle if `cells_df` already includes the placeholder rows and is
    partitioned by request.
    """
    filenames_df = requests_df.select("request_id", "filename")
    if not is_arranged:
        cells_df = cells_df.unionByName(filenames_df, allowMissingColumns=True).hint(
            "rebalance", "request_id"
        )
    writer = cells_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(folder, mode="overwrite", partitionBy="request_id")

    grouped = filenames_df.filter(F.col("filename") != "").groupBy("filename")
    updates_df = grouped.agg(
        F.max("request_id").alias("request_id"), F.count("*").alias("requests")
    )
    unchanged_df = (
        read_catalogue(cells_df.sparkSession, folder)
        .join(updates_df, "filename", "left_anti")
        .join(filenames_df, "request_id", "left_anti")
    )
    save_snapshot(updates_df.unionByName(unchanged_df), _catalogue_folder(folder))


def read_extracts(
    spark: SparkSession, folder: str, request_id: int | None = None
) -> DataFrame:
    """Read the cells of all requests, or of one request without listing other partitions."""
    location = folder if request_id is None else f"{folder}/request_id={request_id}"
    df = spark.read.schema(_EXTRACT_SCHEMA).option("basePath", folder).parquet(location)
    return df.filter(all_not_null("date_unix")).select(
        "request_id", *df.drop("request_id").columns
    )


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each `filename` with its request count (`requests`) and maximum `request_id`."""
    location = _catalogue_folder(folder)
    if VersionedFolder(spark, location).latest() is None:
        return literal_table(spark, [], _CATALOGUE_SCHEMA)
    return load_snapshot(spark, location)


def find_extract(spark: SparkSession, folder: str, filename: str) -> DataFrame:
    """Look up an extract by exact filename and return its cells."""
    entry = read_catalogue(spark, folder).filter(F.col("filename") == filename).first()
    if entry is None:
        raise FileNotFoundError(f"{folder} has no extract named {filename!r}")
    return read_extracts(spark, folder, entry.request_id)


def describe_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue with the size and time range of each extract."""
    catalogue = Lookup.of(read_catalogue(spark, folder))
    # Pre-aggregate, because joining with a large catalogue shuffles the entire input.
    point_stats_df = (
        read_extracts(spark, folder)
        .groupBy("request_id", *POINT_COLUMNS)
        .agg(
            F.count("*").alias("cells"),
            F.sort_array(F.collect_set("variable")).alias("variables"),
            F.min("date_unix").alias("first_unix"),
            F.max("date_unix").alias("last_unix"),
        )
    )
    variables = F.array_distinct(F.flatten(F.collect_set("variables")))
    # The join repeats each point per filename. Dividing avoids the shuffle of a distinct count.
    point_count = F.count("*") / F.size(F.collect_set("filename"))
    stats_df = (
        catalogue.attach_to(point_stats_df, ["request_id"], POINT_COLUMNS)
        .groupBy("request_id")
        .agg(
            F.sum("cells").alias("cells"),
            F.size(variables).cast("bigint").alias("variables"),
            point_count.cast("bigint").alias("points"),
            F.min("first_unix").alias("first_unix"),
            F.max("last_unix").alias("last_unix"),
        )
    )
    summary_df = catalogue.rows.join(stats_df, "request_id", "left")
    summary_df = summary_df.fillna(0, ["cells", "variables", "points"])
    return summary_df.select(*catalogue.rows.columns, *stats_df.columns[1:])


def _catalogue_folder(folder: str) -> str:
    """Return the catalogue path. Its underscore makes Spark skip it when reading the extracts."""
    return f"{folder}/_catalogue"
