"""Best-fit bin packing of pieces into sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are sequences with the same contents so far, so the
planner assigns whole ranges of both at once. The result is the best-fit-decreasing packing of the
entire corpus, but plan size and planning time depend only on the sequence capacity.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.session import task_count
from isotherm.sources.tables import literal_table
from isotherm.workspace import stored


class SlotRange(NamedTuple):
    """Slots for `pieces` equal-length pieces in consecutive sequences, `per_sequence` in each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Assign each piece, longest first, to the fullest sequence with enough free space.

    Each length splits at most two sequence ranges and opens at most one, and a sequence holds fewer
    than sqrt(2 * capacity) distinct lengths. This bounds the plan size for any number of pieces.
    """
    plan: list[SlotRange] = []
    # Ranges of equally full sequences as (free tokens, first sequence, count), fullest first.
    ranges: list[tuple[int, int, int]] = []
    num_opened = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit = bisect_left(ranges, (length,))
            if best_fit < len(ranges):
                free, first_id, num_sequences = ranges.pop(best_fit)
            else:
                free = capacity
                first_id = num_opened
                num_sequences = -((rank - count) // (capacity // length))
                num_opened += num_sequences
            # A sequence remains the best fit until it cannot hold another piece of this length.
            per_sequence = min(free // length, count - rank)
            num_filled = min(num_sequences, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    num_filled * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free,
                )
            )
            rank += num_filled * per_sequence
            insort(ranges, (free - per_sequence * length, first_id, num_filled))
            if num_filled < num_sequences:
                insort(
                    ranges, (free, first_id + num_filled, num_sequences - num_filled)
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row gets its own
    slot, including duplicates. Raises ValueError if a length is null or outside 1 to `capacity`.
    """
    spark = pieces.sparkSession
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(4 * task_count(spark)))
    salted_df = pieces.select("length", salt.alias("salt"), F.struct("*").alias("row"))
    # Materialize the tie-breaker so duplicate pieces keep the same order across task retries.
    salted_df = stored(
        salted_df.withColumn("number", F.monotonically_increasing_id()), "pieces"
    )
    counts_df = stored(salted_df.groupBy("length", "salt").count(), "piece-counts")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(counts_df.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = ", ".join(f"{name} bigint" for name in SlotRange._fields)
    slots_df = literal_table(spark, plan_slots(histogram, capacity), schema)

    slot_index = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.expr(
        "(rank - first_rank) div per_sequence"
    )
    offset = F.col("first_offset") + slot_index % F.col("per_sequence") * F.col(
        "length"
    )
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return (
        _with_rank_per_length(salted_df, counts_df)
        .join(F.broadcast(slots_df), "length")
        .filter(slot_index.between(0, F.col("pieces") - 1))
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Group packed pieces by sequence, concatenating their `ids` and listing them in `pieces`."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "parts", F.lit(b""), lambda acc, part: F.concat(acc, part.ids)
        ).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _with_rank_per_length(salted_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` per length by ranking each salt bucket and adding its offset."""
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    offsets_df = counts_df.select("length", "salt", rank_offset.alias("earlier"))
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece", "number"
    )
    joined_df = salted_df.join(offsets_df.hint("merge"), ["length", "salt"])
    return joined_df.withColumn(
        "rank", F.col("earlier") + F.row_number().over(salt_window) - 1
    )
