"""Grid history storage: versioned Parquet, partitioned and rewritten by month."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.clock import utc_day
from isotherm.operators.history import merge_extras, merge_history
from isotherm.schemas import EXTRA_COLUMN, FULL_HISTORY_SCHEMA, HISTORY_KEY, MEASURES
from isotherm.sources import filesystem
from isotherm.sources.tables import literal_table
from isotherm.sources.versions import VersionedFolder
from isotherm.workspace import materialize

_STORAGE_SCHEMA = (
    f"{FULL_HISTORY_SCHEMA}, change_type string, version int, month bigint"
)


class HistoryTable:
    """A history table where each merge writes only the affected months, as a new version.

    Each month is read from the latest committed version that contains it, so merges are atomic
    and safe to retry.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, location)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the key columns and the seven measures, optionally only for `months` (yyyyMM)."""
        return self._stored(months).select(*HISTORY_KEY, *MEASURES)

    def read_all_variables(self) -> DataFrame:
        """Read the full history, including the `extra` map of additional variables."""
        return self._stored().select(*HISTORY_KEY, *MEASURES, EXTRA_COLUMN)

    def month_versions(self) -> dict[int, int]:
        """Map each month to the version that last rewrote it."""
        versions = self._versions
        return {
            month: version
            for version in versions.complete()
            for month in filesystem.list_partition_numbers(
                self._spark, versions.path(version), "month"
            )
        }

    def read_with_changes(self) -> DataFrame:
        """Read the full history with each row's `change_type` from the latest merge."""
        is_latest_version = F.col("version") == F.lit(self._versions.latest())
        change_type = F.when(is_latest_version, F.col("change_type")).otherwise(
            "unchanged"
        )
        return self._stored().select(
            *HISTORY_KEY, *MEASURES, change_type.alias("change_type")
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert `updates_df`, merging column by column. The first merge creates the table."""
        if EXTRA_COLUMN in updates_df.columns:
            updates_df = materialize(updates_df)
        else:
            updates_df = updates_df.withColumn(
                EXTRA_COLUMN, F.lit(None).cast("map<string, double>")
            )
        months = set()
        if self.exists():
            months = {
                month
                for (month,) in updates_df.select(history_month()).distinct().collect()
            }
        existing_df = self._stored(months).select(*updates_df.columns)
        merged_df = merge_history(existing_df, updates_df)
        merged_df = merged_df.join(
            merge_extras(existing_df, updates_df), list(HISTORY_KEY), "left"
        )
        rebalanced_df = merged_df.withColumn("month", history_month()).hint(
            "rebalance", "month"
        )
        sorted_df = rebalanced_df.sortWithinPartitions("month", *HISTORY_KEY)
        sorted_df.write.partitionBy("month").parquet(self._versions.next_path())

    def _stored(self, months: Collection[int] | None = None) -> DataFrame:
        latest_paths = [
            f"{self._versions.path(version)}/month={month}"
            for month, version in self.month_versions().items()
            if months is None or month in months
        ]
        if not latest_paths:
            return literal_table(self._spark, [], _STORAGE_SCHEMA)
        reader = self._spark.read.schema(_STORAGE_SCHEMA).option(
            "basePath", self._versions.root
        )
        return reader.parquet(*latest_paths)


def history_month() -> Column:
    """Return the UTC month of `date_unix` as yyyyMM."""
    day = utc_day("date_unix")
    return F.year(day).cast("bigint") * 100 + F.month(day)
