"""Spark session setup and helpers for parallelism and partitioning."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams checkpoint intermediate DataFrames in every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression makes planning a batch five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "isotherm", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by `settings`.

    No result depends on these defaults: every function also works in a session built elsewhere.
    """
    options = {**DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return a full-table stage's task count: the larger of shuffle partitions and cores."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def partition_bytes(spark: SparkSession) -> int:
    """Return the larger of the advisory and minimum shuffle partition sizes, in bytes."""
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    config_keys = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    return max(
        as_bytes(spark.conf.get(f"spark.sql.adaptive.{key}")) for key in config_keys
    )


def repartition_small_input(
    df: DataFrame, id_column: str, rows_per_task: int = 5000
) -> DataFrame:
    """Repartition a newly read input with fewer partitions than cores, such as a single file.

    Useful before expensive per-row work, such as JSON parsing. Large inputs are left unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = df.rdd.getNumPartitions()
    target_partitions = (
        min(cores, df.count() // rows_per_task) if partitions < cores else 0
    )
    return (
        df.repartition(target_partitions, id_column)
        if target_partitions > partitions
        else df
    )


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
