"""Tests for the arrival-order warm-up: shuffle volume and output, with and without data skew."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.clock import DAY, HOUR, MINUTE
from isotherm.operators.windows import HoppingWindows, arrival_order_warmup
from isotherm.sources.tables import literal_table
from tests.support import measure_shuffled_rows, collect_sorted_tuples


def observations(spark: SparkSession, records: list[tuple]) -> DataFrame:
    schema = (
        "record_id bigint, city string, date_unix bigint, received bigint, t2m double"
    )
    df = literal_table(spark, records, schema)
    return df.selectExpr("*", "timestamp_seconds(received) AS received_at")


def run_replay(
    spark: SparkSession, records: list[tuple], num_padding_cities: int, *windows
) -> Counter:
    """Run the warm-up and count each output row, padding with single-record cities to reduce skew."""
    padding_records = [
        (-i, f"lone {i}", 0, 0, 1.0) for i in range(1, num_padding_cities + 1)
    ]
    return Counter(
        collect_sorted_tuples(
            arrival_order_warmup(
                observations(spark, records + padding_records), *windows
            )
        )
    )


def compute_expected_replay(records: list[tuple], windows: HoppingWindows) -> Counter:
    size = windows.size_minutes * MINUTE
    hop = windows.hop_minutes * MINUTE
    buffers, emitted = defaultdict(list), Counter()
    for record_id, city, event_time, arrival_time, t2m in records:
        city = city or "unknown"
        effective_time = arrival_time if event_time is None else event_time
        for window_start in range(
            effective_time // hop * hop, effective_time - size, -hop
        ):
            buffer = buffers[city, window_start]
            if event_time is not None and all(
                event_time % DAY // HOUR > hour for hour, _, _ in buffer
            ):
                buffer.append((event_time % DAY // HOUR, event_time, t2m))
            if len(buffer) == 4:
                emitted[
                    record_id,
                    window_start,
                    city,
                    buffer[3][1],
                    *(entry[2] for entry in buffer[::-1]),
                ] += 1
    return emitted


@pytest.mark.parametrize("hot_share", [0, 0.5])
def test_records_are_not_shuffled_once_per_window(as_if_large, hot_share):
    num_records = 400 * 96
    observations_df = as_if_large.range(num_records, numPartitions=2).selectExpr(
        "id AS record_id",
        f"if(id % 400 < {400 * hot_share}, 'hot', string(id % 400)) AS city",
        "(id DIV 400) * 3600 + 1800 AS date_unix",
        "timestamp_seconds(id) AS received_at",
        "double(id) AS t2m",
    )
    assert (
        num_records
        < measure_shuffled_rows(
            as_if_large, arrival_order_warmup(observations_df).collect
        )
        < 2 * num_records
    )


@pytest.mark.parametrize("lone", [0, 4000])
@pytest.mark.parametrize("windows", [HoppingWindows(), HoppingWindows(400, 50)])
def test_handles_late_and_incomplete_records_across_day_and_epoch_boundaries(
    as_if_large, windows, lone
):
    rng, records = random.Random(0), []
    for record_id in range(400):
        now = record_id * 10 * MINUTE - 30 * HOUR
        event_time = rng.choice(
            [now, now, now, now - 1, now - rng.randrange(6 * HOUR), None]
        )
        city = rng.choice(["a", "b", "unknown", None])
        t2m = rng.choice([record_id, record_id, None])
        records.append((record_id, city, event_time, now, t2m))
    expected = compute_expected_replay(records, windows)
    assert expected and run_replay(as_if_large, records, lone, windows) == expected


@pytest.mark.parametrize("lone", [0, 4000])
def test_handles_duplicate_ids_null_ids_and_out_of_range_timestamps(as_if_large, lone):
    arrivals = [
        (None, 14),
        (1, 10),
        (1, 10),
        (2, 11),
        (3, 13),
        (3, 12),
        (3, 13),
        (4, 10**12),
    ]
    records = [
        (record_id, "a", hour * HOUR + 50 * MINUTE, 0, hour)
        for record_id, hour in arrivals
    ]
    expected_row = (3, 10 * HOUR, "a", 13 * HOUR + 50 * MINUTE, 13, 12, 11, 10)
    assert run_replay(as_if_large, records, lone) == {expected_row: 3}


def test_empty_input_returns_no_rows(as_if_large):
    assert not run_replay(as_if_large, [], 0)
