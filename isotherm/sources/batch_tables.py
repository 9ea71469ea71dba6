"""Parquet sink tables for streaming queries, with idempotent micro-batch writes."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.functions.clock import DAY, utc_day
from isotherm.operators.picks import last_by
from isotherm.schemas import conform_to_schema
from isotherm.sources import filesystem
from isotherm.sources.tables import literal_table

# Number of batches between full snapshots of an upsert table that is not partitioned by day.
FULL_COPY_EVERY = 32

# Number of same-level runs in a partition that are compacted into one run of the next level.
RUNS_PER_LEVEL = 8

# Partition pruning predicate: (start of day in Unix seconds, city bucket) -> whether to read it.
PartitionFilter = Callable[[int, int], bool]


def since(start_unix: int | Mapping[int, int]) -> PartitionFilter:
    """Return a partition filter for the day containing `start_unix` and all later days.

    Given a mapping of bucket to start time, buckets missing from the mapping are excluded.
    """
    if isinstance(start_unix, Mapping):
        return (
            lambda day, bucket: bucket in start_unix and day + DAY > start_unix[bucket]
        )
    return lambda day, _: day + DAY > start_unix


@dataclass(frozen=True, kw_only=True)
class AppendTable:
    """An append-only table that commits each micro-batch atomically to its own directory.

    If `day_of` is set, rows are first partitioned by the UTC day of that column and, with
    `city_buckets`, by a hash of `city`. A partition's batches are compacted as they accumulate, so
    the number of files a reader opens grows only logarithmically with the number of batches.
    """

    spark: SparkSession
    location: str
    schema: str
    day_of: str | None = None
    city_buckets: int = 1

    @property
    def bucket(self) -> Column:
        return (
            F.pmod(F.hash("city"), self.city_buckets)
            if self.city_buckets > 1
            else F.lit(0)
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, even if an earlier attempt left output behind."""
        df = conform_to_schema(df, self._stored_schema())
        if self.day_of is not None:
            self._write_runs(df, batch_id, level=0)
            self._fold(batch_id)
        elif filesystem.exists(self.spark, self._batch_folder(batch_id)):
            # A downstream stream would read rewritten files as new records. The batch must still
            # be evaluated, or the writing query would not commit its state.
            df.write.save(format="noop", mode="append")
        else:
            staging_path = f"{self.location}/_incoming/{uuid.uuid4().hex}"
            df.write.parquet(staging_path)
            filesystem.rename(self.spark, staging_path, self._batch_folder(batch_id))

    def read(
        self, before_batch: int | None = None, scope: PartitionFilter | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was before a batch or pruned to `scope`."""
        return self._stored(before_batch, scope).select(*self._columns())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch. A negative `batch_id` returns no rows."""
        if self.day_of is None:
            paths = [self._batch_folder(batch_id)] if batch_id >= 0 else []
        else:
            paths = [
                f"{partition}/run={batch_id}_0"
                for partition in self._shelves_of(batch_id)
            ]
        return self._scan(paths).select(*self._columns())

    def days_of(self, batch_id: int) -> set[int]:
        """Return the start, in Unix seconds, of each day that a batch wrote to."""
        suffixes = (
            path.rpartition("utc_day=")[2] for path in self._shelves_of(batch_id)
        )
        return {_day_start(suffix.partition("/")[0]) for suffix in suffixes} - {None}

    def _stored(
        self, before_batch: int | None, scope: PartitionFilter | None
    ) -> DataFrame:
        """Read the stored rows, listing only the relevant directories regardless of table age."""
        if self.day_of is None:
            return self._scan(
                [self._batch_folder(batch) for batch in self._batches(before_batch)]
            )
        partitions = [
            f"{self.location}/utc_day={day_value}/bucket={bucket}"
            for day_value in filesystem.list_partition_values(
                self.spark, self.location, "utc_day"
            )
            for bucket in range(self.city_buckets)
            if scope is None
            or (day := _day_start(day_value)) is None
            or scope(day, bucket)
        ]
        return self._scan(
            run for path in partitions for _, run in self._runs(path, before_batch)
        )

    def _runs(
        self, partition_path: str, before_batch: int | None
    ) -> list[tuple[int, str]]:
        """Return (level, path) for each active run. A run supersedes earlier, lower-level runs."""
        run_names = filesystem.list_partition_values(self.spark, partition_path, "run")
        active_runs = []
        for batch, level in sorted(
            tuple(map(int, name.split("_"))) for name in run_names
        ):
            if before_batch is None or batch < before_batch:
                active_runs = [run for run in active_runs if run[0] >= level]
                active_runs.append((level, f"{partition_path}/run={batch}_{level}"))
        return active_runs

    def _fold(self, batch_id: int) -> None:
        partitions, level = (
            self._shelves_of(batch_id) if batch_id >= RUNS_PER_LEVEL - 1 else []
        ), 0
        while partitions:
            runs = {
                path: [
                    run
                    for run_level, run in self._runs(path, batch_id + 1)
                    if run_level <= level
                ]
                for path in partitions
            }
            partitions = [
                path for path in partitions if len(runs[path]) >= RUNS_PER_LEVEL
            ]
            level += 1
            if partitions:
                df = self._folded(
                    self._scan(run for path in partitions for run in runs[path])
                )
                self._write_runs(df.drop("batch_id"), batch_id, level)

    def _folded(self, df: DataFrame) -> DataFrame:
        return df

    def _write_runs(self, df: DataFrame, batch_id: int, level: int) -> None:
        partition_cols = {
            "utc_day": utc_day(F.col(self.day_of).cast("bigint")),
            "bucket": self.bucket,
        }
        rebalanced_df = df.withColumns(partition_cols).hint(
            "rebalance", *partition_cols
        )
        writer = rebalanced_df.withColumn("run", F.lit(f"{batch_id}_{level}")).write
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.location, mode="overwrite", partitionBy=[*partition_cols, "run"]
        )

    def _shelves_of(self, batch_id: int) -> list[str]:
        """Return the paths of the (day, bucket) partitions that a batch wrote to."""
        runs = filesystem.glob_paths(
            self.spark, f"{self.location}/utc_day=*/*/run={batch_id}_0"
        )
        return [run.rpartition("/")[0] for run in runs]

    def _batches(self, before_batch: int | None) -> list[int]:
        batches = filesystem.list_partition_numbers(
            self.spark, self.location, "batch_id"
        )
        return [
            batch for batch in batches if before_batch is None or batch < before_batch
        ]

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        """Read `paths` with a `batch_id` column. A compacted run has the ID of its last batch."""
        paths, schema = list(paths), self._stored_schema()
        if not paths:
            return literal_table(self.spark, [], f"{schema}, batch_id bigint")
        reader = self.spark.read.option("basePath", self.location)
        if self.day_of is None:
            return reader.schema(f"{schema}, batch_id bigint").parquet(*paths)
        df = reader.schema(f"{schema}, utc_day string, bucket int, run string").parquet(
            *paths
        )
        batch_id = F.substring_index("run", "_", 1).cast("bigint")
        return df.withColumn("batch_id", batch_id).drop("utc_day", "bucket", "run")

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.location}/batch_id={batch_id}"

    def _stored_schema(self) -> str:
        return self.schema

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


@dataclass(frozen=True, kw_only=True)
class UpsertTable(AppendTable):
    """A merge-on-read table that returns the latest row per `key`, ordered by `newest_by`.

    Write cost depends only on the batch size, because older rows are superseded, not rewritten.
    `day_of` must be part of the key. If it is unset, reads start from the latest full snapshot.
    """

    key: tuple[str, ...]
    newest_by: tuple[str, ...] = ("batch_id",)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows by key."""
        self._record(df.withColumn("withdrawn", F.lit(False)), batch_id)

    def revise(
        self, existing_df: DataFrame, revised_df: DataFrame, batch_id: int
    ) -> None:
        """Replace the stored rows in `existing_df` with `revised_df`, writing only the changes."""
        value_cols = [name for name in self._columns() if name not in self.key]
        old_df, new_df = (
            df.select(*self.key, F.struct(*value_cols).alias(name))
            for df, name in ((existing_df, "old"), (revised_df, "new"))
        )
        changes_df = old_df.join(new_df, list(self.key), "full").filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        self._record(
            changes_df.select(*self.key, "new.*", F.isnull("new").alias("withdrawn")),
            batch_id,
        )

    def read(
        self, before_batch: int | None = None, scope: PartitionFilter | None = None
    ) -> DataFrame:
        latest_df = self._folded(self._stored(before_batch, scope))
        return latest_df.filter(~F.col("withdrawn")).select(*self._columns())

    def _folded(self, df: DataFrame) -> DataFrame:
        return last_by(df, self.key, self.newest_by)

    def _record(self, df: DataFrame, batch_id: int) -> None:
        if self.day_of is None and batch_id and batch_id % FULL_COPY_EVERY == 0:
            df = conform_to_schema(df, self._stored_schema()).withColumn(
                "batch_id", F.lit(batch_id)
            )
            df = self._folded(self._stored(batch_id, None).unionByName(df))
        super().write(df, batch_id)

    def _batches(self, before_batch: int | None) -> list[int]:
        batches = super()._batches(before_batch)
        last_snapshot = max(
            (batch for batch in batches if batch % FULL_COPY_EVERY == 0), default=0
        )
        return [batch for batch in batches if batch >= last_snapshot]

    def _stored_schema(self) -> str:
        return f"{self.schema}, withdrawn boolean"


def _day_start(day_value: str) -> int | None:
    """Convert a day partition value to Unix seconds.

    Return None for the default partition (`__...__`), where Spark puts out-of-range timestamps.
    """
    return (
        None
        if day_value.startswith("_")
        else int(np.datetime64(day_value).astype(int)) * DAY
    )
