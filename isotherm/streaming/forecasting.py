"""The live forecast pipeline: ingest, warm-up and scoring jobs connected by topics."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions import all_not_null
from isotherm.functions.clock import HOUR, time_features
from isotherm.models.polynomial import Polynomial
from isotherm.models.store import load_model, model_versions
from isotherm.operators import messages
from isotherm.operators.responses import (
    REJECTED_RESPONSE_SCHEMA,
    classify_responses,
    split_invalid,
)
from isotherm.operators.windows import build_warmup_features, warmup_samples
from isotherm.schemas import LABEL_COLUMN, LAG_COLUMNS, TOPIC_RECORD_SCHEMA
from isotherm.session import repartition_small_input
from isotherm.sources.batch_tables import AppendTable
from isotherm.sources.tables import literal_table
from isotherm.sources.topics import Topic
from isotherm.streaming.hourly import HourlyJob
from isotherm.streaming.job import StreamJob, cached


class Ingest(StreamJob):
    """Publish valid responses as observations and quarantine invalid ones."""

    @property
    def quarantine(self) -> AppendTable:
        return self._append_table("quarantine", REJECTED_RESPONSE_SCHEMA)

    def start(
        self, responses: DataFrame, load_registry: Callable[[], DataFrame], topic: Topic
    ) -> StreamingQuery:
        """Start the query. `load_registry` is called every batch, so new cities apply immediately."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            repartitioned = repartition_small_input(batch, "response_id")
            with cached(
                classify_responses(repartitioned, load_registry())
            ) as classified:
                observations, rejected = split_invalid(classified)
                topic.publish(messages.encode_observations(observations), batch_id)
                self.quarantine.write(rejected, batch_id)

        return self._start(responses, process_batch)


class WarmUp(HourlyJob):
    """Publish a city's latest hour with its three lags as soon as four consecutive hours exist.

    When a late record replaces one of the four samples, the row is republished and supersedes
    the earlier one for its city and hour.
    """

    def start(self, observations: DataFrame, topic: Topic) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            samples = warmup_samples(self._timely(batch, batch_id))
            features = build_warmup_features(
                self._with_earlier(samples, batch_id, len(LAG_COLUMNS) * HOUR)
            )
            topic.publish(messages.encode_features(features), batch_id)

        return self._start(observations, process_batch)


@dataclass(frozen=True, kw_only=True)
class Scorer(StreamJob):
    """Publish a one-hour forecast for each feature record, and quarantine unscorable records.

    The model is loaded at startup. With `follow_model`, each batch instead uses the latest
    saved version, so retraining takes effect without a restart. With `console`, the first
    forecasts of each batch are also printed.
    """

    follow_model: bool = False
    console: bool = False

    @property
    def quarantine(self) -> AppendTable:
        return self._append_table("quarantine", f"{TOPIC_RECORD_SCHEMA}, reason string")

    @property
    def models_used(self) -> AppendTable:
        """The model version used to score each batch. Only written when `follow_model` is set."""
        return self._append_table("models_used", "batch bigint, model_version int")

    def start(
        self, records: DataFrame, model_location: str, topic: Topic
    ) -> StreamingQuery:
        @lru_cache(maxsize=1)
        def get_model(version: int | None) -> Polynomial:
            return load_model(self.spark, model_location, version)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            version = (
                self._version_for(batch_id, model_location)
                if self.follow_model
                else initial_version
            )
            decoded = messages.decode_features(
                repartition_small_input(batch, "record_id")
            )
            rejected_payload = F.when(all_not_null("reason"), F.col("record_value"))
            with cached(
                decoded.withColumn("record_value", rejected_payload)
            ) as classified:
                scorable = classified.filter(~all_not_null("reason")).withColumns(
                    time_features()
                )
                forecasts = messages.encode_forecasts(
                    get_model(version).score(scorable, LABEL_COLUMN)
                )
                topic.publish(forecasts, batch_id)
                self.quarantine.write(
                    classified.filter(all_not_null("reason")), batch_id
                )
                if self.console:
                    print(f"Batch {batch_id}")
                    forecasts.orderBy("record_id").drop("received_at").show(
                        truncate=False
                    )

        initial_version = model_versions(self.spark, model_location).latest()
        get_model(initial_version)
        return self._start(records, process_batch)

    def _version_for(self, batch_id: int, model_location: str) -> int | None:
        """Pin the latest model version to the batch and return it, so replays use the same version."""
        version_log = self.models_used
        latest_version = model_versions(self.spark, model_location).latest()
        version_log.write(
            literal_table(self.spark, [(batch_id, latest_version)], version_log.schema),
            batch_id,
        )
        return version_log.read_batch(batch_id).first().model_version
