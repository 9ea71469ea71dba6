"""Versioned storage that replaces a dataset without modifying the version being read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from isotherm.sources import filesystem


@dataclass(frozen=True)
class VersionedFolder:
    """Numbered version directories under `root`. Readers use the latest committed version.

    A version is committed once Spark has committed its `last_part` subdirectory (by default, the
    version directory itself), so failed or interrupted writes are invisible to readers.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    last_part: str = "."

    def path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def complete(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return [version for version in self._started() if self._is_complete(version)]

    def latest(self) -> int | None:
        return next(filter(self._is_complete, reversed(self._started())), None)

    def latest_path(self) -> str:
        """Return the path of the latest committed version."""
        latest_version = self.latest()
        if latest_version is None:
            raise FileNotFoundError(f"Nothing has been saved at {self.root}")
        return self.path(latest_version)

    def next_path(self) -> str:
        """Return the output path for the next version."""
        return self.path(max(self._started(), default=0) + 1)

    def _started(self) -> list[int]:
        return filesystem.list_partition_numbers(self.spark, self.root, "version")

    def _is_complete(self, version: int) -> bool:
        return filesystem.is_committed(
            self.spark, f"{self.path(version)}/{self.last_part}"
        )


def save_snapshot(df: DataFrame, location: str) -> DataFrame:
    """Write `df` as the next Parquet version at `location` and read it back."""
    output_path = VersionedFolder(df.sparkSession, location).next_path()
    df.write.parquet(output_path)
    return df.sparkSession.read.schema(df.schema).parquet(output_path)


def load_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest snapshot committed by `save_snapshot`."""
    return spark.read.parquet(VersionedFolder(spark, location).latest_path())
