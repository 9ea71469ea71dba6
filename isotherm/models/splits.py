"""Deterministic train/test splits that do not depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.schemas import POINT_COLUMNS

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.8
SEED = 42


def random_fraction(keys: Sequence[str], seed: int = SEED) -> Column:
    """Hash the key columns and the seed to a deterministic, uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / 2.0**53


def with_random_split(
    examples: DataFrame,
    keys: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column that is 'train' for a random `train_fraction` of the examples."""
    return _with_split(examples, random_fraction(keys, seed) < train_fraction)


def time_cutoff(
    examples: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> int | None:
    """Return the earliest hour with at least `train_fraction` of the examples at or before it.

    The percentile is exact and needs one counter per distinct hour, regardless of the grid size.
    """
    cutoff = F.expr(
        f"percentile_disc({train_fraction}) WITHIN GROUP (ORDER BY date_unix)"
    )
    return examples.agg(cutoff.cast("bigint")).first()[0]


def with_time_split(examples: DataFrame, cutoff_unix: int | None) -> DataFrame:
    """Add a `split` column that is 'train' up to the cutoff, keeping adjacent hours together."""
    return _with_split(examples, F.col("date_unix") <= F.lit(cutoff_unix))


def split_train_test(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets according to the `split` column."""
    return examples.filter(F.col("split") == TRAIN), examples.filter(
        F.col("split") == TEST
    )


def split_summary(examples: DataFrame) -> DataFrame:
    """Return the example count and time range for each grid point and split."""
    return examples.groupBy(*POINT_COLUMNS, "split").agg(
        F.count("*").alias("examples"),
        F.min("date_unix").alias("first_unix"),
        F.max("date_unix").alias("last_unix"),
    )


def _with_split(examples: DataFrame, is_train: Column) -> DataFrame:
    return examples.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))
