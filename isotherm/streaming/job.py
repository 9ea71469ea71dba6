"""Common setup for streaming jobs: output folder, trigger and disk-backed state store."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from isotherm.session import is_local_mode
from isotherm.sources.batch_tables import AppendTable, UpsertTable
from isotherm.sources.filesystem import exists, glob_paths

# Use RocksDB because state that never expires would outgrow the heap. Session settings take
# precedence over these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Avoid preallocating megabytes of disk for each partition's store, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming query that stores its checkpoint and outputs under `folder`.

    If `every` is set to a trigger interval like "1 minute", the job runs until stopped. Otherwise,
    it processes the data that has arrived since its last run and then terminates.
    """

    spark: SparkSession
    folder: str
    _: KW_ONLY
    every: str | None = None

    @abstractmethod
    def start(self, *inputs) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""

    def run(self, *inputs) -> Self:
        """Start the job and block until it terminates."""
        query = self.start(*inputs)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def _start(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start the query in update mode, so each row is emitted in the batch that changes it."""
        checkpoint_path = f"{self.folder}/checkpoint"
        output_glob = f"{self.folder}/*/{{batch_id,utc_day}}=*"
        if not exists(self.spark, checkpoint_path) and glob_paths(
            self.spark, output_glob
        ):
            # Batch IDs would restart at 0, so new batches would be treated as replays of stored ones.
            raise FileExistsError(f"{self.folder} has a job's tables but no checkpoint")
        writer = (
            df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .trigger(
                **(
                    {"processingTime": self.every}
                    if self.every
                    else {"availableNow": True}
                )
            )
            .foreachBatch(process_batch)
        )
        with _use_state_store_defaults(df.sparkSession):
            return writer.start()

    def _append_table(self, name: str, schema: str, **options) -> AppendTable:
        return AppendTable(
            spark=self.spark, location=f"{self.folder}/{name}", schema=schema, **options
        )

    def _upsert_table(self, name: str, schema: str, **options) -> UpsertTable:
        return UpsertTable(
            spark=self.spark, location=f"{self.folder}/{name}", schema=schema, **options
        )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse across several outputs. Lost blocks are recomputed."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults that the session has not set.

    A query copies the session config when it starts, so the config can be restored afterwards.
    """
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local_mode(spark):
        # Each shuffle partition opens a state store in every batch, and Spark defaults to 200.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
