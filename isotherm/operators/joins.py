"""Join helpers for skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.session import task_count
from isotherm.workspace import materialize

# Broadcast threshold for a lookup's size as JSON. The session config overrides the default.
BROADCAST_CONFIG_KEY = "spark.isotherm.broadcastBytes"
BROADCAST_BYTES = 32 * 2**20

SALT_BUCKETS = 32


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping keys to a potentially skewed DataFrame.

    Spark would reuse the aggregate's partitioning, and adaptive execution splits a skewed join
    partition only if both sides come straight from a shuffle. This drops the partitioning.
    """
    return aggregated.coalesce(task_count(aggregated.sparkSession))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join `left` with `right`, which has one row per key and may be just as large.

    The rows of each key are spread over all tasks by hashing `salt_columns`. A row of `right` is
    replicated only for the salts that occur for its key, so rare keys add no overhead. `how` is
    "inner", "left", "left_semi" or "left_anti".
    """
    salt = F.pmod(F.xxhash64(*salt_columns), F.lit(4 * task_count(left.sparkSession)))
    salted = left.withColumn("_salt", salt)
    replicated = (
        salted.select(*on, "_salt").distinct().join(right.hint("merge"), list(on))
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is much smaller than the other side of the join but grows with the data.

    Spark's size estimate is unreliable after an explode, so the table is materialized and measured.
    """

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        df = materialize(df)
        size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        threshold = int(
            df.sparkSession.conf.get(BROADCAST_CONFIG_KEY, str(BROADCAST_BYTES))
        )
        return cls(df, (size_bytes or 0) <= threshold)

    @property
    def hinted(self) -> DataFrame:
        """The table hinted for a broadcast join if small, or else a sort-merge join that can spill."""
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def attach_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        salt_columns: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Inner- or left-join `df` with the lookup without sending a hot key to a single task.

        A small lookup is broadcast, so `df` is not shuffled. A large one is replicated once per
        salt bucket, and `df` is salted by hashing `salt_columns`.
        """
        if self.is_small:
            return df.join(self.hinted, list(on), how)
        salted = df.withColumn(
            "_salt", F.pmod(F.hash(*salt_columns), F.lit(SALT_BUCKETS))
        )
        replicated = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
        )
        return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")
