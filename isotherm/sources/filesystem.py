"""Thin wrappers around the Hadoop FileSystem API for readers and writers."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def stream_pattern(spark: SparkSession, location: str) -> str:
    """Convert a file path to an exact-match glob, as file streams require a directory or glob."""
    return f"{location[:-1]}[{location[-1]}]" if is_file(spark, location) else location


def to_literal_path(uri: str) -> str:
    """Decode a URI and escape glob characters: Spark reports encoded URIs but reads globs."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_partition_values(
    spark: SparkSession, parent: str, partition_col: str
) -> list[str]:
    """List the values of the `<partition_col>=<value>` directories under `parent`."""
    fs, path = _get_filesystem_and_path(spark, parent)
    statuses = fs.listStatus(path) if fs.exists(path) else []
    name_parts = [status.getPath().getName().partition("=") for status in statuses]
    return [value for name, _, value in name_parts if name == partition_col]


def list_partition_numbers(
    spark: SparkSession, parent: str, partition_col: str
) -> list[int]:
    """List the partition values under `parent` as integers, in ascending order."""
    return sorted(map(int, list_partition_values(spark, parent, partition_col)))


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _get_filesystem_and_path(spark, source)
    if not fs.rename(path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Cannot rename {source} to {target}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, in the format Spark uses for listed files."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
