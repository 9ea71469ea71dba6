"""Gap detection in hourly time series using bitmasks.

A single aggregation reduces the records, including duplicates, to one bitmask per key and 60-hour
bucket. The reduction happens before the shuffle, and all later steps read only the masks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName, as_column
from isotherm.functions.clock import HOUR, floor_to

_MASK_HOURS = 60


def hour_bit(unix_seconds: ColumnOrName, origin: ColumnOrName) -> Column:
    """Return the bit for a timestamp's hour in a mask whose lowest bit is the hour `origin`."""
    return _bit(F.floor((as_column(unix_seconds) - as_column(origin)) / HOUR))


def find_gap_starts(
    records: DataFrame, keys: Sequence[str], time_col: str, known: Column | None = None
) -> DataFrame:
    """Return one row per key and known hour that is not directly followed by another known hour.

    An hour is known if it has a record that satisfies `known` (by default, any record).

    - `last_known_unix` is that hour and `next_known_unix` is the next known one, or null if none;
    - `blank_hours` counts the hours in between that have records but are not known;
    - `first_known_unix` is the key's first known hour.
    """
    bit = hour_bit(time_col, "_origin")
    masks = (
        records.withColumn("_origin", floor_to(time_col, _MASK_HOURS * HOUR))
        .groupBy(*keys, "_origin")
        .agg(
            F.bit_or(bit).alias("_recorded"),
            F.bit_or(bit if known is None else F.when(known, bit).otherwise(0)).alias(
                "_known"
            ),
        )
    )
    known_mask, hour = F.col("_known"), F.col("_hour")
    blank_mask = F.col("_recorded").bitwiseXOR(known_mask)

    def get_hour_at(position: Column) -> Column:
        """Return a bit position's Unix time and the count of earlier blank hours in the series."""
        blank_count = F.col("_blanks_before") + F.bit_count(
            blank_mask.bitwiseAND(_bit(position) - 1)
        )
        return F.struct(
            (F.col("_origin") + position * HOUR).alias("unix"),
            blank_count.alias("blanks"),
        )

    def get_first_hour(mask: Column) -> Column:
        return F.when(mask != 0, get_hour_at(F.bit_count(mask.bitwiseAND(-mask) - 1)))

    key_window = Window.partitionBy(*keys)
    running_window = key_window.orderBy("_origin")
    lookahead_window = key_window.orderBy(F.desc("_origin")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    run_ends = known_mask.bitwiseAND(F.bitwise_not(F.shiftright(known_mask, 1)))
    positions = F.sequence(F.lit(0), F.lit(_MASK_HOURS - 1))
    last_known = get_hour_at(hour)
    next_known = F.coalesce(
        get_first_hour(known_mask.bitwiseAND(-_bit(hour + 1))), F.col("_in_later_mask")
    )
    return (
        masks.withColumn(
            "_blanks_before",
            F.sum(F.bit_count(blank_mask)).over(running_window)
            - F.bit_count(blank_mask),
        )
        .withColumn(
            "first_known_unix",
            F.min(get_first_hour(known_mask).unix).over(running_window),
        )
        .withColumn(
            "_in_later_mask", F.min(get_first_hour(known_mask)).over(lookahead_window)
        )
        .withColumn("_hour", F.explode(positions))
        .filter(F.getbit(run_ends, hour) == 1)
        .select(
            *keys,
            "first_known_unix",
            last_known.unix.alias("last_known_unix"),
            next_known.unix.alias("next_known_unix"),
            (next_known.blanks - last_known.blanks).alias("blank_hours"),
        )
        .filter(~F.col("next_known_unix").eqNullSafe(F.col("last_known_unix") + HOUR))
    )


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
