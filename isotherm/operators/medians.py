"""Compute exact medians of many overlapping pools of temperatures without shuffling the pools.

A pool is one hour's readings from the parts that cover one neighbourhood. Nearby neighbourhoods
are grouped into batches. Each reading is shuffled once to each batch that needs it, where all
pools for its hour are gathered from a shared array and sorted.

Pools of dense neighbourhoods are never materialized. Each part computes one temperature histogram,
shared by all pools. Each pool sums those histograms, keeps only the buckets that contain its
middle ranks, and refines them until the remaining values are few enough to sort.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.joins import Lookup, prepare_for_skew_join
from isotherm.workspace import materialize, stored

# Neighbourhoods with more cities than this are dense and use histograms instead of sorting.
SORTED_CITIES = 1024

# Approximate cap on the total city count of a batch's neighbourhoods, which bounds its row size.
BATCH_CITIES = 2**17

_BRANCHING_FACTOR = 32
_LEVELS = 10
# Range of the equal-width buckets, in kelvin. Values outside it fall into the first or last bucket.
_LOWEST, _RANGE = 220.0, 128.0

_MEDIAN_COLUMNS = ("low", "middle", "high")
_POOL_KEY = ["neighbourhood", "hour_unix"]
_SEARCH_COLUMNS = [*_POOL_KEY, "bucket", "below", "size"]
_BUCKET_KEY = ["part", "hour_unix", "bucket"]


def with_median_values(
    readings: DataFrame, cities: DataFrame, cover: DataFrame
) -> DataFrame:
    """Add each reading's pool `size` and `low`, `middle` and `high`, starting at rank size // 2.

    `readings` has one `t2m` per city and hour. `cities` has each city's `neighbourhood`, the `parts`
    it belongs to and the nested `cubes` that contain it. `cover` maps neighbourhoods to their parts.
    """
    cities_per_part = (
        cities.select(F.explode("parts").alias("part")).groupBy("part").count()
    )
    sizes = stored(
        cover.join(prepare_for_skew_join(cities_per_part), "part")
        .groupBy("neighbourhood")
        .agg(F.sum("count").alias("cities"))
        .join(
            cities.groupBy("neighbourhood").agg(F.min("cubes").alias("cubes")),
            "neighbourhood",
        ),
        "neighbourhood-sizes",
    )
    is_dense = F.col("cities") > SORTED_CITIES
    batched_cover = cover.join(_batches(sizes.filter(~is_dense)), "neighbourhood")
    medians = _medians_by_sorting(readings, cities, stored(batched_cover, "batches"))
    dense_neighbourhoods = sizes.filter(is_dense)
    if dense_neighbourhoods.isEmpty():
        return medians
    return medians.unionByName(
        _medians_by_histogram(
            readings,
            cities,
            cover.join(dense_neighbourhoods, "neighbourhood", "left_semi"),
        )
    )


def _batches(sizes: DataFrame) -> DataFrame:
    """Assign each neighbourhood to a `batch` of bounded size within its outermost cube."""
    cube_window = Window.partitionBy("cube").orderBy("cubes", "neighbourhood")
    batch_id = F.min("neighbourhood").over(Window.partitionBy("cube", "run"))
    return (
        sizes.withColumn("cube", F.col("cubes")[0])
        .withColumn("run", F.floor(F.sum("cities").over(cube_window) / BATCH_CITIES))
        .select("neighbourhood", batch_id.alias("batch"))
    )


def _medians_by_sorting(
    readings: DataFrame, cities: DataFrame, cover: DataFrame
) -> DataFrame:
    # Neither join needs salting: each city and each batch has one row per hour.
    slots, layouts = (
        Lookup.of(df).hinted for df in _build_batch_layouts(cities, cover)
    )
    hourly_values = (
        readings.join(slots, "city")
        # Repartition first: map-side aggregation does not reduce shuffle size for collect_list.
        .repartition("batch", "hour_unix")
        .groupBy("batch", "hour_unix")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "t2m"))).alias("readings"))
        .select("batch", "hour_unix", _to_slot_array(F.col("readings")).alias("values"))
    )

    def get_value(slot: Column) -> Column:
        return F.get("values", slot)

    def get_reporting_cities(pool: Column) -> Column:
        return F.filter(
            pool["owners"], lambda city: get_value(city["slot"]).isNotNull()
        )

    def build_reading(city: Column) -> Column:
        return F.struct(
            city["city"].alias("city"), get_value(city["slot"]).alias("t2m")
        )

    def gather_pool_values(pool: Column) -> Column:
        return F.struct(
            F.transform(get_reporting_cities(pool), build_reading).alias("own"),
            F.array_compact(F.transform(pool["slots"], get_value)).alias("pool"),
        )

    active_pools = F.filter(
        "pools", lambda pool: F.size(get_reporting_cities(pool)) > 0
    )
    midpoint = F.floor(F.col("size") / 2).cast("int")
    median_columns = [
        F.get("pool", midpoint + offset).alias(name)
        for offset, name in enumerate(_MEDIAN_COLUMNS, -1)
    ]
    return (
        hourly_values.join(layouts, "batch")
        .select("hour_unix", F.inline(F.transform(active_pools, gather_pool_values)))
        .withColumns(
            {"size": F.size("pool").cast("bigint"), "pool": F.sort_array("pool")}
        )
        .select("own", "hour_unix", "size", *median_columns)
        .select(F.inline("own"), "hour_unix", "size", *_MEDIAN_COLUMNS)
    )


def _build_batch_layouts(
    cities: DataFrame, cover: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each city's array index (`slot`) per batch that needs it, and each batch's `pools`.

    A pool lists the `slots` it reads and its `owners`, the cities assigned to its neighbourhood.
    """
    city_parts = cities.select(
        "city", "neighbourhood", F.explode("parts").alias("part")
    )
    slot = F.dense_rank().over(Window.partitionBy("batch").orderBy("city")) - 1
    batch_cities = cover.select("batch", "part").distinct().join(city_parts, "part")
    batch_cities = stored(batch_cities.withColumn("slot", slot), "slots")
    part_slots = batch_cities.groupBy("batch", "part").agg(
        F.collect_list("slot").alias("slots")
    )
    group_keys = ["batch", "neighbourhood"]
    owners = batch_cities.groupBy(*group_keys).agg(
        F.collect_set(F.struct("city", "slot")).alias("owners")
    )
    layouts = (
        cover.join(part_slots, ["batch", "part"])
        .groupBy(*group_keys)
        .agg(F.flatten(F.collect_list("slots")).alias("slots"))
        .join(owners, group_keys)
        .groupBy("batch")
        .agg(F.collect_list(F.struct("slots", "owners")).alias("pools"))
    )
    return batch_cities.select("city", "batch", "slot").distinct(), layouts


def _to_slot_array(readings: Column) -> Column:
    """Convert readings sorted by slot to a `t2m` array indexed by slot, with nulls in the gaps."""

    def pad_with_nulls(reading: Column, index: Column) -> Column:
        next_slot = F.coalesce(F.get(readings, index - 1)["slot"] + 1, F.lit(0))
        padding = F.array_repeat(
            F.lit(None).cast("double"), reading["slot"] - next_slot
        )
        return F.concat(padding, F.array(reading["t2m"]))

    return F.flatten(F.transform(readings, pad_with_nulls))


def _medians_by_histogram(
    readings: DataFrame, cities: DataFrame, cover: DataFrame
) -> DataFrame:
    cover_lookup = Lookup.of(cover)
    city_lookup = Lookup.of(
        cities.withColumn("part", F.explode("parts"))
        .join(cover_lookup.rows.select("part").distinct(), "part", "left_semi")
        .groupBy("city", "neighbourhood")
        .agg(F.collect_list("part").alias("parts"))
    )
    readings = materialize(city_lookup.attach_to(readings, ["city"], ["hour_unix"]))
    grouped_readings = readings.withColumn("part", F.explode("parts")).groupBy(
        "part", "hour_unix", "t2m"
    )
    dense_neighbourhoods = cover_lookup.rows.select("neighbourhood").distinct()
    pools = (
        readings.select(*_POOL_KEY)
        .distinct()
        .join(dense_neighbourhoods, "neighbourhood", "left_semi")
    )
    medians = _search_buckets(
        pools, cover_lookup, stored(grouped_readings.count(), "tallies")
    )
    return readings.join(medians.hint("merge"), _POOL_KEY).drop(
        "neighbourhood", "parts"
    )


def _search_buckets(
    pools: DataFrame, cover: Lookup, value_counts: DataFrame
) -> DataFrame:
    """Find each pool's `size` and middle values from the `count` of each `t2m` per part and hour."""
    initial_state = {"bucket": F.lit(0), "below": F.lit(0), "size": F.lit(None)}
    candidates = pools.withColumns(
        {name: value.cast("bigint") for name, value in initial_state.items()}
    )
    level_results = []
    for level in range(1, _LEVELS + 1):
        refined = stored(
            _refine_buckets(_join_cover_parts(candidates, cover), value_counts, level),
            "median-buckets",
        )
        is_final = F.col("is_sparse") | F.lit(level == _LEVELS)
        bucketed_values = value_counts.withColumn("bucket", _bucket_index(level))
        level_results.append(
            _join_cover_parts(refined.filter(is_final), cover).join(
                bucketed_values, _BUCKET_KEY
            )
        )
        candidates = refined.filter(~is_final)
        if candidates.isEmpty():
            break

    bucket_window = Window.partitionBy(*_POOL_KEY, "bucket").orderBy("t2m")
    rank_offset = (
        F.col("below") + F.sum("count").over(bucket_window) - F.floor(F.col("size") / 2)
    )
    median_columns = [
        F.min(F.when(F.col("past_half") >= offset, F.col("t2m"))).alias(name)
        for offset, name in enumerate(_MEDIAN_COLUMNS)
    ]
    ranked = reduce(DataFrame.union, level_results).withColumn("past_half", rank_offset)
    return ranked.groupBy(*_POOL_KEY).agg(F.max("size").alias("size"), *median_columns)


def _join_cover_parts(candidates: DataFrame, cover: Lookup) -> DataFrame:
    return cover.attach_to(
        candidates.select(*_SEARCH_COLUMNS), ["neighbourhood"], ["hour_unix"]
    )


def _refine_buckets(
    candidates: DataFrame, value_counts: DataFrame, level: int
) -> DataFrame:
    """Replace each candidate bucket with its child buckets that contain one of the middle ranks."""
    branch = _bucket_index(level) % _BRANCHING_FACTOR
    branches = range(_BRANCHING_FACTOR)
    counts = [
        F.sum(F.when(F.col("branch") == n, F.col("count")).otherwise(0))
        for n in branches
    ]
    part_histograms = (
        value_counts.withColumns({"bucket": _bucket_index(level - 1), "branch": branch})
        .groupBy(*_BUCKET_KEY)
        .agg(F.array(*counts).alias("counts"), F.count("*").alias("values"))
    )
    pool_histograms = (
        candidates.join(part_histograms, _BUCKET_KEY)
        .groupBy(*_SEARCH_COLUMNS)
        .agg(
            F.array(*[F.sum(F.col("counts")[n]) for n in branches]).alias("counts"),
            (F.avg("values") <= _BRANCHING_FACTOR / 4).alias("is_sparse"),
        )
    )

    def prefix_sum(length: Column) -> Column:
        return F.aggregate(
            F.slice("counts", 1, length),
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )

    midpoint = F.floor(F.col("size") / 2)
    count_below = F.col("below")
    return (
        pool_histograms.withColumn(
            "size", F.coalesce("size", prefix_sum(F.lit(_BRANCHING_FACTOR)))
        )
        .select("*", F.posexplode("counts").alias("branch", "count"))
        .filter(F.col("count") > 0)
        .withColumn("bucket", F.col("bucket") * _BRANCHING_FACTOR + F.col("branch"))
        .withColumn("below", count_below + prefix_sum(F.col("branch")))
        .filter(
            (count_below + F.col("count") >= midpoint) & (count_below < midpoint + 2)
        )
        .select(*_SEARCH_COLUMNS, "is_sparse")
    )


def _bucket_index(level: int) -> Column:
    normalized = F.least(
        F.greatest((F.col("t2m") - _LOWEST) / _RANGE, F.lit(0.0)), F.lit(1 - 2.0**-53)
    )
    return F.floor(normalized * float(_BRANCHING_FACTOR**level))
