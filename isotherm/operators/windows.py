"""Event-time aggregations of the live streams.

Most run in two phases. The first pre-aggregates records into a partial row per city and hour, which
reduces skew from hot keys before the shuffle. The second merges any number of partial rows in any
order, so results do not depend on batch boundaries. It uses the `is_new` flag to detect changes.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName, as_column, all_not_null
from isotherm.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    as_timestamp,
    floor_to,
    hour_start,
    utc_hour,
)
from isotherm.functions.names import city_key
from isotherm.functions.units import kelvin_to_celsius
from isotherm.operators.features import WEATHER_INPUTS, lag_features
from isotherm.operators.joins import prepare_for_skew_join
from isotherm.operators.ordering import with_running_max
from isotherm.operators.picks import first_by
from isotherm.operators.readings import READING_ORDER, event_unix
from isotherm.operators.series import with_time_window_columns
from isotherm.schemas import CITY_HOUR_KEY, LABEL_COLUMN, LAG_COLUMNS, POINT_COLUMNS
from isotherm.session import task_count

WARMUP_HOURS = len(LAG_COLUMNS) + 1

# Columns a forecast needs from the latest sample, besides the temperature.
_LATEST_SAMPLE_COLUMNS = (*POINT_COLUMNS, *WEATHER_INPUTS, "tp", "humidity")

_CITY_DAY_KEY = ("city", "day")
_REPLAY_COLUMNS = (
    "record_id",
    "window_start_unix",
    "city",
    "date_unix",
    "t2m",
    *LAG_COLUMNS,
)


@dataclass(frozen=True)
class HoppingWindows:
    """Overlapping windows with an inclusive start and an exclusive end."""

    size_minutes: int = 280
    hop_minutes: int = 60

    def assign(self, events: DataFrame) -> DataFrame:
        """Return one row per record and `window` that contains its `event_time`."""
        size = f"{self.size_minutes} minutes"
        hop = f"{self.hop_minutes} minutes"
        return events.withColumn("window", F.window("event_time", size, hop))

    def pane_start(self, seconds: Column) -> Column:
        """Return the start of a timestamp's pane. Panes split at every window and hour boundary."""
        size = self.size_minutes * MINUTE
        hop = self.hop_minutes * MINUTE
        last_end = floor_to(seconds - size, hop) + size
        return F.greatest(floor_to(seconds, hop), last_end, hour_start(seconds))

    def first_and_last_start(self, seconds: ColumnOrName) -> tuple[Column, Column]:
        """Return the start times of the first and last windows that contain a timestamp."""
        size = self.size_minutes * MINUTE
        hop = self.hop_minutes * MINUTE
        return floor_to(as_column(seconds) - size, hop) + hop, floor_to(seconds, hop)

    @property
    def max_hours(self) -> int:
        """The maximum number of epoch hours that one window can overlap."""
        return math.ceil(self.size_minutes / 60) + (self.hop_minutes % 60 != 0)

    def count_holding(
        self, seconds: ColumnOrName, ending_by: Column | None = None
    ) -> Column:
        """Count windows containing a timestamp, optionally only those with end <= `ending_by`."""
        seconds = as_column(seconds)
        size = self.size_minutes * MINUTE
        hop = self.hop_minutes * MINUTE
        latest_start = (
            seconds if ending_by is None else F.least(seconds, ending_by - size)
        )
        num_windows = F.floor(latest_start / hop) - F.floor((seconds - size) / hop)
        return F.greatest(num_windows, F.lit(0)).cast("int")


def partial_samples(observations: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the earliest measurement and the `records` count per city and hour."""
    events = _with_event_time(observations, "date_unix").withColumn(
        "hour_unix", hour_start("date_unix")
    )
    projected = events.select(*CITY_HOUR_KEY, *READING_ORDER, "t2m", *extra_columns)
    return first_by(
        projected, CITY_HOUR_KEY, READING_ORDER, F.count("*").alias("records")
    )


def merge_samples(partials: DataFrame) -> DataFrame:
    """Merge partial samples into one row per city and hour.

    `is_touched` is set if any of the hour's records is new, and `is_new` if the selected one is.
    """
    aggregates = F.sum("records").alias("total"), F.max("is_new").alias("is_touched")
    merged = first_by(partials, CITY_HOUR_KEY, [*READING_ORDER, "is_new"], *aggregates)
    return merged.drop("records").withColumnRenamed("total", "records")


def warmup_samples(observations: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `partial_samples` with the columns that `build_warmup_features` requires."""
    return partial_samples(
        observations, "received_at", *_LATEST_SAMPLE_COLUMNS, *extra_columns
    )


def build_warmup_features(partials: DataFrame) -> DataFrame:
    """Add three lagged temperatures to each city's hourly sample, once all four hours exist.

    The hours must be consecutive. A row is emitted if any of its four samples is new, so on a
    stream it appears in the batch that completes it, and again only if a sample is replaced.
    `record_id` and `received_at` come from the last of the four samples to arrive.
    """

    def build_warmup_columns(window: WindowSpec) -> dict[str, Column]:
        warmup_frame = window.rowsBetween(-len(LAG_COLUMNS), 0)
        start = F.lag("hour_unix", len(LAG_COLUMNS)).over(window)
        max_columns = {
            name: F.max(name).over(warmup_frame)
            for name in ("record_id", "received_at", "is_new")
        }
        return {
            **lag_features(window),
            **max_columns,
            "span": F.col("hour_unix") - start,
        }

    samples = merge_samples(partials)
    return (
        with_time_window_columns(
            samples, ["city"], "hour_unix", build_warmup_columns, back=len(LAG_COLUMNS)
        )
        .filter(F.col("is_new") & (F.col("span") == len(LAG_COLUMNS) * HOUR))
        .select(
            *CITY_HOUR_KEY,
            "record_id",
            "received_at",
            "date_unix",
            *_LATEST_SAMPLE_COLUMNS,
            "t2m",
            *LAG_COLUMNS,
        )
    )


def warmup_features(observations: DataFrame) -> DataFrame:
    """Run `build_warmup_features` on a static table of observations."""
    return build_warmup_features(_mark_as_new(warmup_samples(observations)))


def partial_panes(observations: DataFrame, windows: HoppingWindows) -> DataFrame:
    """Pre-aggregate by city and pane. All records in a pane share the same windows and hour."""
    return (
        _with_event_time(observations, event_unix())
        .groupBy("city", windows.pane_start(event_unix()).alias("pane_unix"))
        .agg(
            F.count("*").alias("records"),
            F.min("t2m").alias("min_t2m"),
            F.max("t2m").alias("max_t2m"),
            F.sum("t2m").alias("sum_t2m"),
            F.count("t2m").alias("count_t2m"),
        )
    )


def merge_panes(panes: DataFrame, windows: HoppingWindows) -> DataFrame:
    """Compute record count, distinct hour count and temperature statistics per city and window."""
    # A window's hours are distinct modulo `max_hours`, so summing one flag per slot counts them.
    hour_slot = F.pmod(F.floor(F.col("pane_unix") / HOUR), F.lit(windows.max_hours))
    slot_flags = [
        F.max((F.col("slot") == slot).cast("int")) for slot in range(windows.max_hours)
    ]
    return (
        windows.assign(
            _with_event_time(panes, "pane_unix").withColumn("slot", hour_slot)
        )
        .groupBy("city", _window_start().alias("window_start_unix"))
        .agg(
            F.sum("records").alias("records"),
            sum(slot_flags).alias("hours"),
            F.min("min_t2m").alias("min_t2m"),
            F.max("max_t2m").alias("max_t2m"),
            F.try_divide(F.sum("sum_t2m"), F.sum("count_t2m")).alias("mean_t2m"),
            F.max("is_new").alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )


def window_summaries(
    observations: DataFrame, windows: HoppingWindows = HoppingWindows()
) -> DataFrame:
    """Run `merge_panes` on a static table of observations."""
    return merge_panes(_mark_as_new(partial_panes(observations, windows)), windows)


def latest_conditions(observations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return each city's latest observation and forecast. The state is one row per city."""
    observation = F.struct(*READING_ORDER, "t2m", "humidity", "wind_speed")
    latest = (
        union_observations_and_forecasts(observations, forecasts)
        .groupBy("city")
        .agg(
            F.max(F.when(all_not_null("t2m"), observation)).alias("observed"),
            F.max(
                F.when(
                    all_not_null(LABEL_COLUMN), F.struct(*READING_ORDER, LABEL_COLUMN)
                )
            ).alias("forecast"),
        )
    )
    return latest.select(
        "city",
        F.col("observed.date_unix").alias("observed_unix"),
        kelvin_to_celsius("observed.t2m").alias("t2m_celsius"),
        "observed.humidity",
        "observed.wind_speed",
        (F.col("forecast.date_unix") + HOUR).alias("valid_unix"),
        kelvin_to_celsius(f"forecast.{LABEL_COLUMN}").alias("forecast_celsius"),
    )


def partial_pairs(records: DataFrame) -> DataFrame:
    """Select the latest forecast and the next hour's earliest reading per city and hour.

    Expects the output of `union_observations_and_forecasts`.
    """
    issue_time = F.try_subtract(
        "date_unix", F.when(all_not_null("t2m"), HOUR).otherwise(0)
    )
    revision = F.when(all_not_null(LABEL_COLUMN), F.struct("record_id", LABEL_COLUMN))
    reading = F.when(all_not_null("t2m"), F.struct(*READING_ORDER, "t2m"))
    return (
        _with_event_time(records, issue_time)
        .groupBy("city", hour_start(issue_time).alias("hour_unix"))
        .agg(F.max(revision).alias("revision"), F.min(reading).alias("reading"))
    )


def merge_pairs(partials: DataFrame) -> DataFrame:
    """Pair each forecast with the temperature observed in the next hour.

    Both streams are combined in one aggregation. A stream-stream join would buffer every duplicate
    and could not retract a pair when either side is revised.
    """
    return (
        partials.groupBy(*CITY_HOUR_KEY)
        .agg(
            F.max("revision")[LABEL_COLUMN].alias("forecast_t2m"),
            F.min("reading").t2m.alias("observed_t2m"),
            F.max("is_new").alias("is_new"),
        )
        .withColumn("error", F.col("forecast_t2m") - F.col("observed_t2m"))
        .filter(all_not_null("error") & F.col("is_new"))
        .drop("is_new")
    )


def union_observations_and_forecasts(
    observations: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Union valid observations and forecasts. Exactly one temperature column is set per row."""
    common_columns = ("city", "received_at", *READING_ORDER)
    observed = observations.select(
        *common_columns, "t2m", "humidity", "wind_speed"
    ).filter(all_not_null("t2m"))
    predicted = forecasts.select(*common_columns, LABEL_COLUMN).filter(
        all_not_null(LABEL_COLUMN)
    )
    return observed.unionByName(predicted, allowMissingColumns=True).filter(
        all_not_null("city", "date_unix")
    )


def with_stream_time(
    observations: DataFrame, initial_stream_time: int | None = None
) -> DataFrame:
    """Return each record's `event_unix` and its running maximum in arrival order, `stream_unix`."""
    events = observations.select(
        "record_id", city_key().alias("city"), event_unix().alias("event_unix")
    )
    return with_running_max(
        events, ["record_id"], "event_unix", "stream_unix", initial_stream_time
    )


def find_late_records(
    events: DataFrame,
    windows: HoppingWindows = HoppingWindows(),
    grace_minutes: int = 0,
) -> DataFrame:
    """Return the rows of `with_stream_time` that arrive after one of their windows has closed."""
    watermark = F.col("stream_unix") - grace_minutes * MINUTE
    return events.withColumns(
        {
            "windows_total": windows.count_holding("event_unix"),
            "windows_dropped": windows.count_holding("event_unix", ending_by=watermark),
        }
    ).filter(F.col("windows_dropped") > 0)


def arrival_order_warmup(
    observations: DataFrame, windows: HoppingWindows = HoppingWindows()
) -> DataFrame:
    """Simulate a warm-up based on arrival order and hour of day. Supports batch input only.

    A window accepts a record whose hour of day exceeds all previously accepted hours, and emits
    after every record that leaves it with exactly four samples. Unlike `warmup_features`, it emits
    duplicates, spans gaps and stops accepting records when the hour wraps at midnight.

    A record is shuffled once per day on which its windows start, and only then exploded to each
    window. Each city-day is replayed in one task, unless it exceeds the average rows per task.
    """
    records = _explode_window_start_days(observations, windows)
    # Use more tasks than usual, because each sorts several copies of its records.
    num_tasks = windows.max_hours * task_count(observations.sparkSession)
    key_counts = records.groupBy(*_CITY_DAY_KEY).count()
    rows_per_task = key_counts.agg(F.sum("count") / num_tasks).scalar()
    # Safe to broadcast: fewer than `num_tasks` keys can exceed the threshold at any table size.
    hot_keys = F.broadcast(
        key_counts.filter(F.col("count") > rows_per_task).select(*_CITY_DAY_KEY)
    )
    non_skewed = records.join(hot_keys, list(_CITY_DAY_KEY), "left_anti").repartition(
        num_tasks, *_CITY_DAY_KEY
    )
    skewed = records.join(hot_keys, list(_CITY_DAY_KEY), "left_semi")
    return _replay_in_order(non_skewed, windows).unionByName(
        _replay_by_spans(skewed, windows)
    )


def _explode_window_start_days(
    observations: DataFrame, windows: HoppingWindows
) -> DataFrame:
    """Return one row per record and UTC `day` on which one of its windows starts."""
    first_start, last_start = windows.first_and_last_start(event_unix())
    return (
        _with_event_time(observations, event_unix())
        .filter(all_not_null("record_id"))
        .select(
            "city",
            F.explode(
                F.sequence(_day_start(first_start), _day_start(last_start), F.lit(DAY))
            ).alias("day"),
            "record_id",
            "date_unix",
            "t2m",
            # Only needed as a fallback for a missing `date_unix`, and nulls are cheap to shuffle.
            F.when(~all_not_null("date_unix"), F.col("received_at")).alias(
                "received_at"
            ),
        )
    )


def _replay_in_order(records: DataFrame, windows: HoppingWindows) -> DataFrame:
    """Replay each window in arrival order. Input partitioned by city and day needs no shuffle."""
    # Unlike `windows.assign`, an explode preserves the partitioning.
    hop = F.lit(windows.hop_minutes * MINUTE)
    window_starts = F.explode(
        F.sequence(*windows.first_and_last_start(event_unix()), hop)
    )
    arrival_window = Window.partitionBy(*_CITY_DAY_KEY, "window_start_unix").orderBy(
        "record_id"
    )
    preceding_frame = arrival_window.orderBy("record_id", "hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_accepted = F.col("hour") > F.coalesce(
        F.max("hour").over(preceding_frame), F.lit(-1)
    )
    *lag_samples, latest_sample = [
        F.get("held", position) for position in range(WARMUP_HOURS)
    ]
    return (
        records.select(
            "*",
            utc_hour("date_unix").alias("hour"),
            window_starts.alias("window_start_unix"),
        )
        .filter(_day_start("window_start_unix") == F.col("day"))
        .withColumn("accepted", F.when(is_accepted, F.struct("date_unix", "t2m")))
        .withColumn("held", F.collect_list("accepted").over(arrival_window))
        .filter(F.array_size("held") == WARMUP_HOURS)
        .withColumns(_emitted_values(lag_samples, latest_sample))
        .select(*_REPLAY_COLUMNS)
    )


def _replay_by_spans(records: DataFrame, windows: HoppingWindows) -> DataFrame:
    """Return the same rows as `_replay_in_order` without shuffling a whole window to one task.

    Only the first arrival in each hour can be accepted, so each window is reduced to those. They
    define the `record_id` range in which it has exactly four samples, and the records are joined
    to that range.
    """
    slots = range(windows.max_hours)

    def get_first_arrival(slot: int) -> Column:
        arrival_order = F.when(F.col("slot") == slot, F.col("record_id"))
        return F.struct(
            F.min(arrival_order).alias("record_id"),
            utc_hour(F.col("window_start_unix") + slot * HOUR).alias("hour"),
            *[
                F.min_by(name, arrival_order).alias(name)
                for name in ("date_unix", "t2m")
            ],
        )

    def keep_if_accepted(candidate: Column) -> Column:
        superseded_flags = [
            (other.record_id < candidate.record_id) & (other.hour >= candidate.hour)
            for other in first_arrivals
        ]
        return F.when(
            ~F.greatest(*superseded_flags, F.lit(False))
            & all_not_null(candidate.record_id),
            candidate,
        )

    first_arrivals = [F.col(f"first_{slot}") for slot in slots]
    *lag_samples, latest_sample, overflow_sample = [
        F.get("accepted", position) for position in range(WARMUP_HOURS + 1)
    ]
    hours = F.array(*[hour_start("window_start_unix") + slot * HOUR for slot in slots])
    emit_ranges = (
        windows.assign(_with_event_time(records, event_unix()))
        .withColumn("window_start_unix", _window_start())
        .filter(_day_start("window_start_unix") == F.col("day"))
        .withColumn("slot", _hour_offset("window_start_unix", "date_unix"))
        .groupBy(*_CITY_DAY_KEY, "window_start_unix")
        .agg(*[get_first_arrival(slot).alias(f"first_{slot}") for slot in slots])
        .withColumn(
            "accepted",
            F.sort_array(
                F.array_compact(F.array(*map(keep_if_accepted, first_arrivals)))
            ),
        )
        .withColumns(
            {
                "full_from": latest_sample.record_id,
                "full_until": overflow_sample.record_id,
            }
        )
        .withColumns(_emitted_values(lag_samples, latest_sample))
        .withColumn("hour_unix", F.explode(hours))
    )
    record_id = F.col("record_id")
    range_end = F.col("full_until")
    return (
        records.select(
            *_CITY_DAY_KEY,
            "record_id",
            windows.pane_start(event_unix()).alias("pane_unix"),
        )
        .withColumn("hour_unix", hour_start("pane_unix"))
        .join(
            prepare_for_skew_join(emit_ranges).hint("merge"),
            [*_CITY_DAY_KEY, "hour_unix"],
        )
        .filter(
            F.col("window_start_unix").between(
                *windows.first_and_last_start("pane_unix")
            )
        )
        .filter(
            (record_id >= F.col("full_from"))
            & (range_end.isNull() | (record_id < range_end))
        )
        .select(*_REPLAY_COLUMNS)
    )


def _emitted_values(
    lag_samples: list[Column], latest_sample: Column
) -> dict[str, Column]:
    lags = {
        name: sample.t2m for sample, name in zip(reversed(lag_samples), LAG_COLUMNS)
    }
    return {"date_unix": latest_sample.date_unix, "t2m": latest_sample.t2m, **lags}


def _with_event_time(records: DataFrame, seconds: ColumnOrName) -> DataFrame:
    events = records.withColumns(
        {"city": city_key(), "event_time": as_timestamp(seconds)}
    )
    return events.filter(all_not_null("event_time"))


def _mark_as_new(partials: DataFrame) -> DataFrame:
    return partials.withColumn("is_new", F.lit(True))


def _day_start(seconds: ColumnOrName) -> Column:
    return floor_to(seconds, DAY)


def _hour_offset(start: ColumnOrName, seconds: ColumnOrName) -> Column:
    return ((hour_start(seconds) - hour_start(start)) / HOUR).cast("int")


def _window_start() -> Column:
    return F.unix_seconds("window.start")
