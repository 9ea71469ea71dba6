"""Persist intermediate results to shared storage so they survive executor loss."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from isotherm.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_ENV_VAR = "ISOTHERM_CHECKPOINT_DIR"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data, which must be accessible to all executors.

    Uses `spark.checkpoint.dir` or the context's checkpoint directory. In local mode, falls back to
    the `ISOTHERM_CHECKPOINT_DIR` environment variable. There is no default location.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None and is_local_mode(spark):
        folder = os.environ.get(LOCAL_CHECKPOINT_ENV_VAR)
    if folder is None:
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, freezing its content and partitioning."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table supports pruning, and Spark plans joins using its actual size.
    """
    path = make_temp_path(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
