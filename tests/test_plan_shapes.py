"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.models.store import load_model
from isotherm.operators import registry, spatial, windows
from isotherm.operators.features import INPUTS, training_examples
from isotherm.operators.ordering import with_running_sums
from isotherm.plans import catalog
from isotherm.session import repartition_small_input

QUERIES = catalog()

# Expected number of shuffle exchanges per query.
EXPECTED_SHUFFLES = {
    "explode_grid_points": 0,
    "validate_responses": 0,
    "observation_event_times": 0,
    "forecast_coverage": 1,
    "observations_to_history": 1,
    "interpolate_grid_to_cities": 1,
    "history_gaps": 2,
    "training_features": 2,
    "score_history": 2,
    "flag_suspect_readings": 2,
    "rolling_weather_trends": 2,
    "interpolate_cities_to_grid": 2,
    "neighbour_temperature_check": 2,
    "forecast_error_by_conditions": 3,
    "forecast_skill_by_city": 4,
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffles_and_no_unscalable_operators(tiny, name):
    plan = get_executed_plan(QUERIES[name](tiny.spark, tiny.folder))
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLES[name]
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InPandas|InArrow", plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(tiny):
    plan = get_executed_plan(QUERIES["coarsen_history"](tiny.spark, tiny.folder))
    assert (
        "ReadSchema: struct<date_unix:bigint,latitude:double,longitude:double,t2m:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(t2m)]" in plan


def test_training_examples_from_clean_history_use_one_shuffle(tiny):
    plan = get_executed_plan(training_examples(tiny["grid_history"], is_clean=True))
    assert plan.count("Exchange ") == plan.count("Window ") == 1


def test_running_sums_preserve_range_partitioning(spark):
    plan = get_executed_plan(with_running_sums(spark.range(9), ["id"], {"total": "id"}))
    assert plan.count("Exchange ") == 1 and "hashpartitioning" not in plan


def test_input_is_repartitioned_only_when_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    for df in (
        spark.range(10, numPartitions=1),
        spark.range(10**9, numPartitions=cores),
    ):
        assert repartition_small_input(df, "id") is df
    repartitioned_df = repartition_small_input(
        spark.range(10_000, numPartitions=1), "id"
    )
    assert repartitioned_df.rdd.getNumPartitions() == min(cores, 2)


def test_response_body_is_parsed_once(tiny):
    plan = get_executed_plan(
        QUERIES["estimate_solar_radiation"](tiny.spark, tiny.folder)
    )
    # The second from_json only validates the syntax of potentially malformed bodies.
    assert (plan.count("from_json"), plan.count("StructField(coord")) == (2, 1)


def test_rank_limit_is_applied_before_shuffle(tiny):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(QUERIES["daily_extreme_cities"](tiny.spark, tiny.folder)),
    )


def count_shuffled_rows(node) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_readings_are_not_shuffled_once_per_neighbour(as_if_large):
    stations = as_if_large.range(144).selectExpr(
        "id AS seq",
        "string(id) AS name",
        "45 + (id DIV 12) * 0.1d AS latitude",
        "10 + id % 12 * 0.15d AS longitude",
    )
    observations = as_if_large.range(144 * 12).selectExpr(
        "id AS record_id",
        "string(id % 144) AS city",
        "(id DIV 144) * 3600 AS date_unix",
        "280 + rand(0) AS t2m",
    )
    result = spatial.neighbour_deviations(observations, stations)
    reading_count = observations.count()
    assert len(result.collect()) == reading_count
    assert (
        reading_count
        < count_shuffled_rows(result._jdf.queryExecution().executedPlan())
        < 5 * reading_count
    )


def test_scoring_codegen_stays_below_jit_method_size_limit(tiny):
    features_df = tiny.spark.range(1).select(
        *[F.rand(0).alias(name) for name in INPUTS]
    )
    scored_df = load_model(tiny.spark, tiny.location("model_terms")).score(features_df)
    codegen_stats = scored_df._jdf.queryExecution().debug().codegenToSeq().head()._3()
    assert 0 < codegen_stats.maxMethodCodeSize() < 8000


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return rows of which a third share one key, in a session with low AQE skew thresholds."""
    session = spark.newSession()
    # Use enough partitions that those holding a hot hour's five windows far exceed the median size.
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    columns = {
        **dict.fromkeys(
            ["seq", "precedence", "place_id", "match_rank"], F.xxhash64("id")
        ),
        **dict.fromkeys(["name", "city", "variable", "path"], key.cast("string")),
        **dict.fromkeys(
            ["latitude", "longitude", "lat", "lon", "t2m", "grid_value"], F.lit(1.0)
        ),
        # The hot key's first rows cover three hours; its remaining rows all fall in the fourth.
        "record_id": F.col("id"),
        "date_unix": F.least(F.col("id"), F.lit(9)) * 1200,
        "received_at": F.timestamp_seconds(key),
    }
    return session.range(0, 30_000, numPartitions=6).withColumns(columns)


SKEWED_JOINS = {
    "duplicates": registry.duplicate_entries,
    "geocoding": lambda df: registry.geocode(df.select("seq", "name"), df),
    "warm-up replay": windows.arrival_order_warmup,
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_skewed_join_key_is_split_across_tasks(skewed, name):
    joined_df = SKEWED_JOINS[name](skewed)
    assert joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)
