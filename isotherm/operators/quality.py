"""Data quality checks for the observation network: sensor faults, outages, latency and size."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.clock import HOUR, hour_start, utc_day
from isotherm.functions.quantiles import quantiles
from isotherm.functions.units import PLAUSIBLE_KELVIN
from isotherm.operators.presence import find_gap_starts
from isotherm.operators.readings import hourly_readings
from isotherm.operators.series import (
    hour_range_frame,
    value_at_hour_offset,
    with_time_window_columns,
)
from isotherm.operators.windows import WARMUP_HOURS
from isotherm.schemas import CITY_HOUR_KEY, POINT_COLUMNS

# With 2^16 HyperLogLog registers, counts are nearly exact for small sets and within ~0.5% otherwise.
_SKETCH_BITS = 16


def find_suspect_readings(
    observations: DataFrame, spike_kelvin: float = 5.0, stuck_hours: int = 6
) -> DataFrame:
    """Return readings that are out of range, spike relative to both neighbours, or are stuck."""
    t2m = F.col("t2m")
    max_lag = stuck_hours - 1

    def build_flags(window: WindowSpec) -> dict[str, Column]:
        prev_diff = t2m - value_at_hour_offset(t2m, -1, window)
        next_diff = t2m - value_at_hour_offset(t2m, 1, window)
        is_peak = (prev_diff > spike_kelvin) & (next_diff > spike_kelvin)
        is_dip = (prev_diff < -spike_kelvin) & (next_diff < -spike_kelvin)
        ends_flat_run = (
            F.lag("hour_unix", max_lag).over(window)
            == F.col("hour_unix") - max_lag * HOUR
        )
        for lag in range(1, stuck_hours):
            ends_flat_run &= F.lag(t2m, lag).over(window) == t2m
        return {
            "out_of_range": ~t2m.between(*PLAUSIBLE_KELVIN),
            "is_spike": (is_peak | is_dip).eqNullSafe(True),
            "is_stuck": F.max(ends_flat_run.eqNullSafe(True)).over(
                hour_range_frame(window, 0, max_lag)
            ),
        }

    readings = hourly_readings(observations).select(*CITY_HOUR_KEY, "record_id", "t2m")
    flagged = with_time_window_columns(
        readings, ["city"], "hour_unix", build_flags, stuck_hours, stuck_hours
    )
    return flagged.filter(F.col("out_of_range") | F.col("is_spike") | F.col("is_stuck"))


def find_outages(observations: DataFrame) -> DataFrame:
    """Return each city's runs of hours without reports, up to the network's latest hour."""
    reports = _filter_valid_reports(observations)
    outage_start = F.col("last_known_unix") + HOUR
    outage_end = F.coalesce("next_known_unix", _latest_hour(reports) + HOUR)
    return (
        find_gap_starts(reports, ["city"], "date_unix")
        .select(
            "city",
            outage_start.alias("first_missing_unix"),
            F.floor((outage_end - outage_start) / HOUR).alias("hours_missing"),
            F.col("next_known_unix").isNull().alias("is_open"),
        )
        .filter(F.col("hours_missing") > 0)
    )


def classify_readiness(stations: DataFrame, observations: DataFrame) -> DataFrame:
    """Classify each registered city as 'ready', 'warming_up', 'silent' or 'never_seen'."""
    reports = _filter_valid_reports(observations)
    streak_start = F.coalesce(F.max("next_known_unix"), F.min("first_known_unix"))
    streaks = (
        find_gap_starts(reports, ["city"], "date_unix")
        .groupBy("city")
        .agg(
            F.max("last_known_unix").alias("last_hour_unix"),
            (F.floor((F.max("last_known_unix") - streak_start) / HOUR) + 1).alias(
                "streak_hours"
            ),
        )
    )
    status = (
        F.when(F.col("last_hour_unix").isNull(), "never_seen")
        .when(F.col("last_hour_unix") < _latest_hour(reports) - HOUR, "silent")
        .when(F.col("streak_hours") < WARMUP_HOURS, "warming_up")
        .otherwise("ready")
    )
    cities = (
        stations.filter(F.col("name") != "")
        .select(F.col("name").alias("city"))
        .distinct()
    )
    return (
        cities.join(streaks, "city", "left")
        .fillna({"streak_hours": 0})
        .withColumn("status", status)
    )


def delivery_delays(observations: DataFrame) -> DataFrame:
    """Compute daily statistics of the latency from measurement to arrival, in seconds."""
    return (
        observations.filter(all_not_null("date_unix"))
        .withColumn("delay", F.unix_seconds("received_at") - F.col("date_unix"))
        .groupBy(utc_day("date_unix").alias("utc_day"))
        .agg(
            F.count("*").alias("records"),
            F.max("delay").alias("max_delay"),
            *quantiles("delay", p50=0.5, p90=0.9, p99=0.99),
        )
    )


def estimate_network_size(observations: DataFrame) -> DataFrame:
    """Estimate distinct cities and positions per day, and distinct cities over the trailing week.

    The input is scanned once; weekly counts come from merging the daily HyperLogLog sketches.
    """

    def build_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(
            F.when(all_not_null(*columns), F.xxhash64(*columns)), _SKETCH_BITS
        )

    def estimate_cardinality(sketches: Column) -> Column:
        # A merged sketch is estimated from its registers alone, so record order has no effect.
        merged = F.hll_union_agg(sketches)
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    daily_sketches = (
        observations.filter(all_not_null("date_unix"))
        .groupBy(utc_day("date_unix").alias("day"))
        .agg(
            F.count("*").alias("records"),
            build_sketch("city").alias("cities"),
            build_sketch(*POINT_COLUMNS).alias("positions"),
        )
    )
    same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", F.col("age")).alias("utc_day"))
        .agg(
            F.max(F.when(same_day, F.col("records"))).alias("records"),
            estimate_cardinality(F.when(same_day, F.col("cities"))).alias("cities"),
            estimate_cardinality(F.when(same_day, F.col("positions"))).alias(
                "positions"
            ),
            estimate_cardinality(F.col("cities")).alias("cities_7d"),
        )
        .filter(all_not_null("records"))
    )


def _filter_valid_reports(observations: DataFrame) -> DataFrame:
    return observations.filter(all_not_null("city", "date_unix"))


def _latest_hour(reports: DataFrame) -> Column:
    return reports.agg(hour_start(F.max("date_unix"))).scalar()
