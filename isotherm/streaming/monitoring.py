"""Jobs that maintain running summaries of the live streams."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import MINUTE
from isotherm.operators import windows as aggregations
from isotherm.operators.windows import HoppingWindows
from isotherm.schemas import CITY_HOUR_KEY
from isotherm.sources.batch_tables import AppendTable, UpsertTable
from isotherm.streaming.hourly import HourlyJob
from isotherm.streaming.job import StreamJob

log = logging.getLogger(__name__)

_OBSERVATION_COLUMNS = ("record_id", "received_at", "date_unix", "city", "t2m")


class HourlySamples(HourlyJob):
    """Downsample observations to one per city and hour."""

    @property
    def samples(self) -> UpsertTable:
        schema = """city string, hour_unix bigint, record_id bigint, date_unix bigint, t2m double,
            records bigint"""
        return self._upsert_table(
            "samples", schema, key=CITY_HOUR_KEY, day_of="hour_unix"
        )

    def start(self, observations: DataFrame) -> StreamingQuery:
        return self._start(observations.select(*_OBSERVATION_COLUMNS), self._update)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        partials = aggregations.partial_samples(self._timely(batch, batch_id))
        merged = aggregations.merge_samples(self._with_earlier(partials, batch_id))
        self.samples.write(merged.filter("is_touched"), batch_id)


@dataclass(frozen=True, kw_only=True)
class WindowSummaries(HourlyJob):
    """Aggregate each city's observations over hopping windows, including those still open."""

    windows: HoppingWindows = HoppingWindows()

    @property
    def summaries(self) -> UpsertTable:
        schema = """city string, window_start_unix bigint, records bigint, hours int,
            min_t2m double, max_t2m double, mean_t2m double"""
        key = ("city", "window_start_unix")
        return self._upsert_table(
            "summaries", schema, key=key, day_of="window_start_unix"
        )

    def start(self, observations: DataFrame) -> StreamingQuery:
        return self._start(observations.select(*_OBSERVATION_COLUMNS), self._update)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        panes = aggregations.partial_panes(self._timely(batch, batch_id), self.windows)
        panes = self._with_earlier(
            panes, batch_id, self.windows.size_minutes * MINUTE, "pane_unix"
        )
        self.summaries.write(aggregations.merge_panes(panes, self.windows), batch_id)


class LatestConditions(StreamJob):
    """Maintain a table of each city's latest temperature and latest forecast."""

    @property
    def board(self) -> UpsertTable:
        schema = """city string, observed_unix bigint, t2m_celsius double, humidity double,
            wind_speed double, valid_unix bigint, forecast_celsius double"""
        return self._upsert_table("board", schema, key=("city",))

    def start(self, observations: DataFrame, forecasts: DataFrame) -> StreamingQuery:
        return self._start(
            aggregations.latest_conditions(observations, forecasts), self.board.write
        )


class VerifyForecasts(HourlyJob):
    """Match each forecast with the next hour's observation, regardless of arrival order."""

    @property
    def pairs(self) -> UpsertTable:
        schema = "city string, hour_unix bigint, forecast_t2m double, observed_t2m double, error double"
        return self._upsert_table(
            "pairs", schema, key=CITY_HOUR_KEY, day_of="hour_unix"
        )

    def start(self, forecasts: DataFrame, observations: DataFrame) -> StreamingQuery:
        return self._start(
            aggregations.union_observations_and_forecasts(observations, forecasts),
            self._update,
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        partials = aggregations.partial_pairs(self._timely(batch, batch_id))
        self.pairs.write(
            aggregations.merge_pairs(self._with_earlier(partials, batch_id)), batch_id
        )


@dataclass(frozen=True, kw_only=True)
class LateRecords(StreamJob):
    """Report records that arrive after stream time has closed one of their windows.

    Spark's watermark advances only between batches. Stream time here advances with every record,
    so the result does not depend on batch boundaries. Files must arrive in `record_id` order.
    """

    windows: HoppingWindows = HoppingWindows()
    grace_minutes: int = 0

    @property
    def dropped(self) -> AppendTable:
        schema = """record_id bigint, city string, event_unix bigint, stream_unix bigint,
            windows_total int, windows_dropped int"""
        return self._append_table("dropped", schema)

    def start(self, observations: DataFrame) -> StreamingQuery:
        events = observations.select("record_id", "received_at", "date_unix", "city")
        return self._start(events, self._advance)

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        progress_table = self._append_table(
            "clock", "stream_unix bigint, record_id bigint"
        )
        stream_time, last_id = progress_table.read_batch(batch_id - 1).first() or (
            None,
            None,
        )
        events = aggregations.with_stream_time(batch, stream_time)
        if (
            last_id is not None
            and not events.filter(F.col("record_id") < last_id).isEmpty()
        ):
            log.warning(
                "Batch %d has ids below %d; they count as arriving after it",
                batch_id,
                last_id,
            )
        late_records = aggregations.find_late_records(
            events, self.windows, self.grace_minutes
        )
        self.dropped.write(late_records, batch_id)
        progress = events.agg(
            F.greatest(F.max("stream_unix"), F.lit(stream_time)).alias("stream_unix"),
            F.greatest(F.max("record_id"), F.lit(last_id)).alias("record_id"),
        )
        progress_table.write(progress, batch_id)
