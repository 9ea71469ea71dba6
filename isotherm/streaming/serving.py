"""Jobs that populate the dashboard tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions import all_not_null
from isotherm.functions.clock import HOUR, time_features
from isotherm.functions.units import kelvin_to_celsius
from isotherm.models.polynomial import Polynomial
from isotherm.operators.documents import current_documents, forecast_documents
from isotherm.operators.picks import last_by
from isotherm.operators.registry import entry_validity_periods
from isotherm.operators.responses import (
    REJECTED_RESPONSE_SCHEMA,
    classify_responses,
    classify_tagged,
    split_invalid,
    tag_station_by_time,
)
from isotherm.operators.windows import (
    build_warmup_features,
    merge_samples,
    warmup_samples,
)
from isotherm.schemas import (
    CITY_HOUR_KEY,
    CURRENT_DOCUMENT_SCHEMA,
    FORECAST_DOCUMENT_SCHEMA,
    LABEL_COLUMN,
    LAG_COLUMNS,
    TABLE_SCHEMAS,
)
from isotherm.sources.batch_tables import AppendTable, UpsertTable
from isotherm.streaming.hourly import HourlyJob
from isotherm.streaming.job import StreamJob, cached


class ServeCurrent(StreamJob):
    """Append a document for every observation to the current-weather table."""

    @property
    def current(self) -> AppendTable:
        return self._append_table(
            "current", CURRENT_DOCUMENT_SCHEMA, day_of="event_time"
        )

    def start(self, observations: DataFrame) -> StreamingQuery:
        return self._start(current_documents(observations), self.current.write)


class ServeForecasts(StreamJob):
    """Upsert the latest revision of each city's hourly forecast into the forecast table.

    The table resolves which revision is the latest, so the job is stateless.
    """

    @property
    def forecasts(self) -> UpsertTable:
        return self._upsert_table(
            "forecasts",
            FORECAST_DOCUMENT_SCHEMA,
            key=CITY_HOUR_KEY,
            newest_by=("record_id",),
            day_of="hour_unix",
        )

    @property
    def quarantine(self) -> AppendTable:
        return self._append_table(
            "quarantine", f"{TABLE_SCHEMAS['forecasts']}, reason string"
        )

    def start(self, forecasts: DataFrame) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                documents = forecast_documents(batch.filter(~all_not_null("reason")))
                self.forecasts.write(
                    last_by(documents, CITY_HOUR_KEY, ["record_id"]), batch_id
                )
                self.quarantine.write(batch.filter(all_not_null("reason")), batch_id)

        reason = F.when(~all_not_null("date_unix"), "no time").when(
            ~all_not_null(LABEL_COLUMN), "no forecast"
        )
        return self._start(forecasts.withColumn("reason", reason), process_batch)


class LiveSystem(HourlyJob):
    """Run the end-to-end pipeline, from raw responses to both dashboard tables, in one query.

    There are no intermediate topics, so a forecast is served in the batch that delivers its fourth
    hour, and a single checkpoint covers both tables and the warm-up state.
    """

    @property
    def current(self) -> AppendTable:
        return self._append_table(
            "current", CURRENT_DOCUMENT_SCHEMA, day_of="event_time"
        )

    @property
    def forecasts(self) -> UpsertTable:
        schema = f"{FORECAST_DOCUMENT_SCHEMA}, t2m_celsius float"
        return self._upsert_table(
            "forecasts", schema, key=CITY_HOUR_KEY, day_of="hour_unix"
        )

    @property
    def quarantine(self) -> AppendTable:
        return self._append_table("quarantine", REJECTED_RESPONSE_SCHEMA)

    def start(
        self,
        responses: DataFrame,
        load_registry: Callable[[], DataFrame],
        model: Polynomial,
    ) -> StreamingQuery:
        """Start the query. `load_registry` is called every batch, so new cities apply immediately."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._serve(classify_responses(batch, load_registry()), model, batch_id)

        return self._start(responses, process_batch)

    def _serve(
        self, classified: DataFrame, model: Polynomial, batch_id: int, *extra_cols: str
    ) -> None:
        """Write the dashboard and quarantine tables, storing `extra_cols` with each hourly sample."""
        with cached(classified):
            observations, rejected = split_invalid(classified, *extra_cols)
            self.current.write(current_documents(observations), batch_id)
            self.quarantine.write(rejected, batch_id)
            samples = warmup_samples(self._timely(observations, batch_id), *extra_cols)
            features = build_warmup_features(
                self._with_earlier(samples, batch_id, len(LAG_COLUMNS) * HOUR)
            )
        scored = model.score(features.withColumns(time_features()), LABEL_COLUMN)
        scored = scored.withColumn("t2m_celsius", kelvin_to_celsius("t2m"))
        self.forecasts.write(
            forecast_documents(scored, self.forecasts.schema), batch_id
        )


class EditedLiveSystem(LiveSystem):
    """A `LiveSystem` that also consumes a stream of registry commands.

    Each response is validated against the registry as of the time it was received, so an edit
    never changes earlier observations. A command must arrive no later than the responses after it.
    """

    def start(
        self,
        responses: DataFrame,
        commands: DataFrame,
        stations: DataFrame,
        gazetteer: DataFrame,
        model: Polynomial,
    ) -> StreamingQuery:
        """Start the query. `stations` is the initial registry, before any commands are applied."""
        command_log = self._upsert_table(
            "commands", TABLE_SCHEMAS["station_commands"], key=("command_id",)
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            command_log.write(_select_branch(batch, "command"), batch_id)
            periods = entry_validity_periods(
                stations, command_log.read(batch_id + 1), gazetteer
            )
            tagged = tag_station_by_time(_select_branch(batch, "response"), periods)
            self._serve(classify_tagged(tagged), model, batch_id, "command_id")

        combined_stream = responses.select(F.struct("*").alias("response")).unionByName(
            commands.select(F.struct("*").alias("command")), allowMissingColumns=True
        )
        return self._start(combined_stream, process_batch)

    def hours(self) -> DataFrame:
        """Return one summary row per city and hour.

        Each row has the record count, the sample's response and add-command IDs, and the forecast.
        """
        schema = """city string, hour_unix bigint, date_unix bigint, record_id bigint,
            command_id bigint, records bigint"""
        samples = merge_samples(
            self._partials(schema).read().withColumn("is_new", F.lit(False))
        )
        return samples.select(
            *CITY_HOUR_KEY,
            "records",
            F.col("record_id").alias("response_id"),
            "command_id",
        ).join(
            self.forecasts.read().select(*CITY_HOUR_KEY, "forecast_celsius"),
            [*CITY_HOUR_KEY],
            "left",
        )


def _select_branch(batch: DataFrame, struct_col: str) -> DataFrame:
    return batch.filter(all_not_null(struct_col)).select(f"{struct_col}.*")
