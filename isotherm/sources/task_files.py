"""Executor-side file listing and access, for formats that have no Spark reader."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from isotherm.session import task_count
from isotherm.sources import filesystem
from isotherm.sources.tables import literal_table
from isotherm.workspace import materialize

# PyArrow S3 client options mapped to their Hadoop configuration keys.
_S3_OPTIONS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}
_HADOOP_PREFIX = "spark.hadoop."
_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "length": pa.int64()}
)


@dataclass(frozen=True)
class TaskFolder:
    """A directory and the session's filesystem settings for it, serializable for use in tasks."""

    scheme: str
    authority: str
    path: str
    settings: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "TaskFolder":
        uri = filesystem.qualify_path(spark, location)
        scheme, authority, path = re.fullmatch(
            r"(?s)([^:]+):(?://([^/]*))?(.*)", uri
        ).groups("")
        sc = spark.sparkContext
        if scheme.startswith("s3"):
            hadoop_conf = sc._jsc.hadoopConfiguration()
            settings = {
                option: hadoop_conf.get(key) or None
                for option, key in _S3_OPTIONS.items()
            }
        else:
            settings = {
                key.removeprefix(_HADOOP_PREFIX): value
                for key, value in sc.getConf().getAll()
                if key.startswith(_HADOOP_PREFIX)
            }
        return cls(scheme, authority, path or "/", settings)

    def open(self) -> fs.FileSystem:
        """Return a PyArrow filesystem rooted at this directory."""
        if self.scheme == "file":
            return fs.SubTreeFileSystem(self.path, fs.LocalFileSystem())
        if self.scheme.startswith("s3"):
            base_fs = fs.S3FileSystem(**self.settings)
            return fs.SubTreeFileSystem(self.authority + self.path, base_fs)
        if self.scheme in ("hdfs", "viewfs"):
            host = f"{self.scheme}://{self.authority}"
            base_fs = fs.HadoopFileSystem(host, 0, extra_conf=self.settings)
            return fs.SubTreeFileSystem(self.path, base_fs)
        base_fs, root = fs.FileSystem.from_uri(
            f"{self.scheme}://{self.authority}{quote(self.path)}"
        )
        return fs.SubTreeFileSystem(root, base_fs)


def list_files(spark: SparkSession, folder: TaskFolder) -> DataFrame:
    """Recursively list the relative `path` and `length` of every file, including hidden files.

    The traversal is breadth-first, and the directories at each level are listed in parallel.
    """

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder_fs = folder.open()
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                {"path": info.path, "is_folder": not info.is_file, "length": info.size}
                for info in folder_fs.get_file_info(fs.FileSelector(path))
                if info.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    dirs_df = literal_table(spark, [("",)], "path string")
    dir_count = 1
    level_dfs = []
    while dir_count:
        partitioned_df = dirs_df.repartition(min(dir_count, task_count(spark)), "path")
        entries_df = partitioned_df.mapInArrow(
            list_entries, "path string, is_folder boolean, length bigint"
        )
        level_dfs.append(materialize(entries_df))
        dirs_df = level_dfs[-1].filter("is_folder")
        dir_count = dirs_df.count()
    return reduce(DataFrame.union, level_dfs).filter("NOT is_folder").drop("is_folder")
