"""Compare generic operators with brute-force results on rows that span block boundaries."""

import math
import random
from itertools import accumulate, combinations, groupby, pairwise
from statistics import median

import pytest
from pyspark.sql import functions as F

from isotherm.functions.clock import HOUR
from isotherm.operators import medians, ordering, proximity, series, spatial
from isotherm.operators.components import connected_components
from isotherm.operators.joins import Lookup, salted_join
from isotherm.operators.presence import find_gap_starts
from isotherm.sources.tables import literal_table
from tests.support import make_dataframe, collect_sorted_tuples

BLOCK_BOUNDARY = series.BLOCK_HOURS


def generate_sparse_hours(seed: int) -> list[int]:
    """Generate hours near block boundaries, leaving some blocks empty or with a single hour."""
    rng = random.Random(seed)
    boundary_hours = [
        block * BLOCK_BOUNDARY + offset
        for block in (-1, 0, 1, 5)
        for offset in range(-7, 7)
    ]
    sampled = [
        hour for hour in boundary_hours if rng.random() < (0.2, 0.6, 1.0)[seed % 3]
    ]
    return sorted(
        {
            *sampled,
            3 * BLOCK_BOUNDARY + 9,
            *(
                range(6 * BLOCK_BOUNDARY - 2, 7 * BLOCK_BOUNDARY + 2)
                if seed == 0
                else ()
            ),
        }
    )


HOURS = {key: generate_sparse_hours(key) for key in range(6)}


@pytest.fixture(scope="module")
def hourly(as_if_large):
    rows = [(key, hour * HOUR, hour) for key, hours in HOURS.items() for hour in hours]
    return literal_table(as_if_large, rows, "key int, time bigint, hour bigint")


def test_time_windows_span_block_boundaries(hourly):
    def build_columns(window):
        rolling_sum = F.sum("hour").over(series.hour_range_frame(window, -3, 2))
        return {
            "around": rolling_sum,
            "earlier": series.value_at_hour_offset("hour", -3, window),
        }

    result = series.with_time_window_columns(
        hourly, ["key"], "time", build_columns, back=3, ahead=2
    )
    assert collect_sorted_tuples(result.drop("time")) == [
        (
            key,
            hour,
            sum(h for h in hours if -3 <= h - hour <= 2),
            hour - 3 if hour - 3 in hours else None,
        )
        for key, hours in HOURS.items()
        for hour in hours
    ]


def test_row_windows_span_empty_blocks(hourly):
    def build_columns(window):
        return {
            "third_last": F.lag("hour", 3).over(window),
            "next": F.lead("hour").over(window),
        }

    result = series.with_row_window_columns(
        hourly, ["key"], "time", build_columns, back=3, ahead=1
    )
    assert collect_sorted_tuples(result.drop("time")) == [
        (key, *neighbours)
        for key, hours in HOURS.items()
        for neighbours in zip(hours, [None] * 3 + hours, [*hours[1:], None])
    ]


@pytest.mark.parametrize("step", [1, 3])
def test_runs_are_merged_across_blocks(hourly, step):
    expected = []
    for key, hours in HOURS.items():
        run_ids = accumulate(
            (next_hour - hour > step for hour, next_hour in pairwise(hours)), initial=0
        )
        for _, members in groupby(zip(run_ids, hours), lambda pair: pair[0]):
            run = [hour for _, hour in members]
            expected.append((key, run[0] * HOUR, run[-1] * HOUR, sum(run)))
    assert (
        collect_sorted_tuples(
            series.runs(hourly, ["key"], "time", step, {"hour": F.sum})
        )
        == expected
    )


def test_gaps_count_duplicate_blank_hours_once(hourly):
    expected = []
    for key, hours in HOURS.items():
        valid_hours = [hour for hour in hours if hour % 9]
        for hour, next_hour in zip(valid_hours, [*valid_hours[1:], None]):
            if next_hour is None:
                expected.append((key, valid_hours[0] * HOUR, hour * HOUR, None, None))
            elif next_hour > hour + 1:
                blank_count = sum(hour < other < next_hour for other in hours)
                expected.append(
                    (
                        key,
                        valid_hours[0] * HOUR,
                        hour * HOUR,
                        next_hour * HOUR,
                        blank_count,
                    )
                )
    duplicated_df = hourly.union(hourly.withColumn("time", F.col("time") + HOUR - 1))
    assert (
        collect_sorted_tuples(
            find_gap_starts(duplicated_df, ["key"], "time", F.col("hour") % 9 != 0)
        )
        == expected
    )


def test_row_numbers_and_running_aggregates_span_partitions(as_if_large):
    values = random.Random(0).choices(range(-50, 50), k=300)
    df = literal_table(
        as_if_large, list(enumerate(values)), "id bigint, value bigint"
    ).repartition(5)
    numbered_df = ordering.with_row_number(df, [F.desc("id")], "position")
    assert [row[2] for row in collect_sorted_tuples(numbered_df)] == list(
        range(300, 0, -1)
    )
    running_sum_df = ordering.with_running_sums(df, ["id"], {"total": "value"})
    assert [row[2] for row in collect_sorted_tuples(running_sum_df)] == list(
        accumulate(values)
    )
    running_max_df = ordering.with_running_max(df, ["id"], "value", "peak", start=45)
    assert [row[2] for row in collect_sorted_tuples(running_max_df)] == list(
        accumulate(values, max, initial=45)
    )[1:]


def test_lookup_is_broadcast_only_when_small(spark, as_if_large):
    for session, is_small in ((spark, True), (as_if_large, False)):
        lookup = Lookup.of(
            literal_table(
                session, [(1, "a"), (1, "b"), (None, "c")], "key int, tag string"
            )
        )
        df = literal_table(session, [(1, 10), (2, 20), (None, 30)], "key int, id int")
        joined_df = lookup.attach_to(df, ["key"], ["id"], "left")
        assert lookup.is_small == is_small
        assert collect_sorted_tuples(joined_df) == [
            (None, 30, None),
            (1, 10, "a"),
            (1, 10, "b"),
            (2, 20, None),
        ]


def test_connected_components_of_shuffled_chain_ring_and_star(as_if_large):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    chain = nodes[:120]
    ring = nodes[120:200]
    star = nodes[200:]
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *[(max(star), node) for node in star],
    ]
    result = connected_components(
        literal_table(as_if_large, edges * 2, "a bigint, b bigint"), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, ring, star)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_tuples(result) == sorted(expected)


def distance_km(first: tuple, second: tuple) -> float:
    def to_unit_vector(latitude, longitude):
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            math.dist(to_unit_vector(*first[1:]), to_unit_vector(*second[1:])) / 2
        )
    )


def generate_random_locations(
    regions: list[tuple], points_per_region: int
) -> list[tuple]:
    rng = random.Random(0)
    positions = [
        (
            latitude - rng.random() * height,
            (longitude + rng.random() * width + 180) % 360 - 180,
        )
        for latitude, longitude, height, width in regions
        for _ in range(points_per_region)
    ]
    return [
        (location_id, *position)
        for location_id, position in enumerate(positions + positions[:3])
    ]


LOCATION_SCHEMA = "id bigint, latitude double, longitude double"


def test_join_within_distance_returns_each_pair_once(as_if_large):
    locations = generate_random_locations(
        [(90, 0, 0.6, 360), (0.5, 179.5, 1, 1), (-45, -0.5, 1, 1)], 40
    )
    df = literal_table(as_if_large, locations, LOCATION_SCHEMA)
    result = proximity.join_within_distance(df, df, 25).select("id", "other_id")
    assert collect_sorted_tuples(result) == [
        (a[0], b[0]) for a in locations for b in locations if distance_km(a, b) <= 25
    ]


def test_clustering_subdivides_dense_cubes_to_resolve_connectivity(spark, monkeypatch):
    monkeypatch.setattr(proximity, "DIRECT_PAIRS", 150)
    # The first two dense regions are barely within 15 km; the third is just beyond that radius.
    dense_regions = [
        (0.03, 179.80, 0.03, 0.03),
        (0.03, 179.962, 0.03, 0.03),
        (0.15, -179.905, 0.03, 0.03),
    ]
    locations = generate_random_locations([*dense_regions, (50, 10, 1.2, 1.8)], 60)
    clusters = {location[0]: {location[0]} for location in locations}
    for a, b in combinations(locations, 2):
        if distance_km(a, b) <= 15 and clusters[a[0]] is not clusters[b[0]]:
            merged = clusters[a[0]] | clusters[b[0]]
            clusters.update(dict.fromkeys(merged, merged))
    assert clusters[0] is clusters[60] and clusters[60] is not clusters[120]
    result = proximity.with_cluster(
        literal_table(spark, locations, LOCATION_SCHEMA), "id", 15, "cluster"
    )
    assert collect_sorted_tuples(result.select("id", "cluster")) == [
        (location_id, min(clusters[location_id])) for location_id in clusters
    ]


def test_neighbourhoods_are_exact_and_shared_within_dense_region(spark):
    locations = generate_random_locations([(45.05, 179.97, 0.05, 0.06)], 400)
    sparse_locations = generate_random_locations([(45.3, 179.6, 0.6, 0.8)], 15)
    locations += [
        (1000 + location_id, *position) for location_id, *position in sparse_locations
    ]
    members_df, cover_df = proximity.build_neighbourhoods(
        literal_table(spark, locations, LOCATION_SCHEMA), "id", 25
    )
    part_members_df = members_df.select(
        F.col("id").alias("other"), F.explode("parts").alias("part")
    )
    result = (
        members_df.join(cover_df, "neighbourhood")
        .join(part_members_df, "part")
        .select("id", "other")
    )
    expected_pairs = [
        (a[0], b[0]) for a in locations for b in locations if distance_km(a, b) <= 25
    ]
    assert collect_sorted_tuples(result) == expected_pairs
    assert cover_df.count() < len(expected_pairs) / 100


def test_neighbourhoods_grow_subquadratically_in_dense_region(spark):
    samples = (
        generate_random_locations([(45.5, 10, 0.5, 0.5)], city_count)
        for city_count in (1000, 4000)
    )
    dfs = (literal_table(spark, locations, LOCATION_SCHEMA) for locations in samples)
    small_count, large_count = (
        proximity.build_neighbourhoods(df, "id", 25)[1].count() for df in dfs
    )
    assert large_count < 9.5 * small_count


def test_neighbour_medians_match_brute_force_in_dense_region(spark):
    locations = generate_random_locations(
        [(45.4, 10, 0.4, 0.5), (45.2, 10.2, 0.01, 0.01)], 250
    )
    locations += [
        (1000 + n, *position)
        for n, *position in generate_random_locations([(10, 10, 0.001, 0.001)], 150)
    ]
    rng = random.Random(1)
    hourly_samplers = [
        lambda: rng.gauss(280, 3),
        lambda: rng.gauss(280, 1e-4),
        lambda: float(rng.randint(279, 281)),
        lambda: rng.gauss(rng.choice([7, 280]), 1),
    ]
    temperatures = {
        (loc[0], hour): sampler()
        for loc in locations
        for hour, sampler in enumerate(hourly_samplers)
    }
    stations = [
        dict(zip(["seq", "latitude", "longitude"], loc), name=str(loc[0]))
        for loc in locations
    ]
    readings = [
        {"city": str(n), "date_unix": h * 3600, "t2m": t}
        for (n, h), t in temperatures.items()
    ]
    result = spatial.neighbour_deviations(
        make_dataframe(spark, "observations", readings),
        make_dataframe(spark, "stations", stations),
    )
    expected = []
    for location in locations:
        neighbour_ids = [
            other[0]
            for other in locations
            if other != location and distance_km(location, other) <= 25
        ]
        for hour in range(len(hourly_samplers)):
            neighbour_median = median(
                temperatures[other, hour] for other in neighbour_ids
            )
            expected.append(
                (str(location[0]), hour * 3600, len(neighbour_ids), neighbour_median)
            )
    assert collect_sorted_tuples(result.drop("departure")) == sorted(expected)


def test_neighbour_medians_are_exact_with_batching_dense_regions_and_missing_readings(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(medians, "SORTED_CITIES", 40)
    monkeypatch.setattr(medians, "BATCH_CITIES", 100)
    regions = [(0.6, 179.4, 1.2, 1.2), (0.1, 179.9, 0.01, 0.01), (90, 0, 1.5, 360)]
    locations = generate_random_locations(regions, 120)
    rng = random.Random(2)
    hourly_samplers = [
        lambda: rng.gauss(280, 3),
        lambda: rng.gauss(280, 1e-4),
        lambda: float(rng.randint(279, 281)),
        lambda: rng.gauss(rng.choice([7, 280]), 1),
    ]
    temperatures = {
        (location[0], hour): sampler()
        for location in locations
        for hour, sampler in enumerate(hourly_samplers)
        if rng.random() < 0.7
    }
    stations = [
        dict(zip(["seq", "latitude", "longitude"], loc), name=str(loc[0]))
        for loc in locations
    ]
    readings = [
        {"city": str(n), "date_unix": h * HOUR, "t2m": t}
        for (n, h), t in temperatures.items()
    ]
    result = spatial.neighbour_deviations(
        make_dataframe(as_if_large, "observations", readings),
        make_dataframe(as_if_large, "stations", stations),
        min_neighbours=1,
    )
    neighbour_ids = {
        a[0]: [b[0] for b in locations if a != b and distance_km(a, b) <= 25]
        for a in locations
    }
    expected = []
    for (location_id, hour), temperature in temperatures.items():
        if neighbour_temps := [
            temperatures[other, hour]
            for other in neighbour_ids[location_id]
            if (other, hour) in temperatures
        ]:
            neighbour_median = median(neighbour_temps)
            expected.append(
                (
                    str(location_id),
                    hour * HOUR,
                    len(neighbour_temps),
                    neighbour_median,
                    temperature - neighbour_median,
                )
            )
    assert collect_sorted_tuples(result) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, how):
    skewed_df = as_if_large.range(300).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 40), 5) AS key"
    )
    lookup_df = as_if_large.range(0, 60, 2).selectExpr("id AS key", "-id AS value")
    result = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
