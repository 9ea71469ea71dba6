"""Streaming jobs that revise previously written output when late records arrive.

State is stored in a table of hourly values, partitioned by day and by a hash of the city. Each batch
recomputes the affected cities from their earliest affected hour and writes only the changes. This
needs no in-memory state and supports unbounded lateness. A late record triggers reads of older day
partitions only in its own city's bucket.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions import ColumnOrName, as_column
from isotherm.functions.clock import HOUR
from isotherm.operators import alerts
from isotherm.operators.alerts import SPELL_STEP_HOURS, Thermostat
from isotherm.operators.joins import prepare_for_skew_join
from isotherm.operators.readings import hourly_forecasts
from isotherm.schemas import CITY_HOUR_KEY, LABEL_COLUMN
from isotherm.sources.batch_tables import UpsertTable, since
from isotherm.streaming.job import StreamJob
from isotherm.workspace import materialize


@dataclass(frozen=True, kw_only=True)
class RevisingJob(StreamJob):
    """Base class for jobs that revise past output in tables bucketed by city.

    `city_buckets` should scale with the station network and cannot change once the job has started.
    """

    city_buckets: int = 8

    def _city_table(
        self, name: str, schema: str, time_col: str, **options
    ) -> UpsertTable:
        layout = {
            "key": ("city", time_col),
            "day_of": time_col,
            "city_buckets": self.city_buckets,
        }
        return self._upsert_table(name, schema, **layout, **options)


@dataclass(frozen=True, kw_only=True)
class HeatingSwitches(RevisingJob):
    """Predict when each city's frost-protection heating should switch on or off."""

    thermostat: Thermostat = Thermostat()

    @property
    def switches(self) -> UpsertTable:
        schema = "city string, hour_unix bigint, switch_to string, forecast_t2m double"
        return self._city_table("switches", schema, "hour_unix")

    def start(self, forecasts: DataFrame) -> StreamingQuery:
        return self._start(
            forecasts.select("record_id", "city", "date_unix", LABEL_COLUMN),
            self._revise,
        )

    def _revise(self, batch: DataFrame, batch_id: int) -> None:
        schema = "city string, hour_unix bigint, record_id bigint, forecast_t2m double"
        hours_table = self._city_table(
            "hours", schema, "hour_unix", newest_by=("record_id",)
        )
        state_table = self._append_table("heated", "city string")
        updates = materialize(
            hourly_forecasts(batch).withColumnRenamed(LABEL_COLUMN, "forecast_t2m")
        )
        hours_table.write(updates, batch_id)
        state = state_table.read_batch(batch_id - 1)
        city_starts, bucket_starts = _get_earliest_hours(updates, hours_table)
        if bucket_starts:
            stale_switches = _filter_since(
                self.switches.read(batch_id, since(bucket_starts)),
                city_starts,
                "hour_unix",
            )
            affected_hours = _filter_since(
                hours_table.read(scope=since(bucket_starts)), city_starts, "hour_unix"
            )
            state = alerts.apply_heating_switches(state, stale_switches)
            new_switches = materialize(
                alerts.heating_switches(affected_hours, self.thermostat, state)
            )
            self.switches.revise(stale_switches, new_switches, batch_id)
            state = alerts.apply_heating_switches(state, new_switches)
        state_table.write(state, batch_id)


class PrecipitationSpells(RevisingJob):
    """Group each city's wet hours into spells, which later records may extend or merge."""

    @property
    def spells(self) -> UpsertTable:
        """Spells, partitioned by the day of their last hour so batches can prune unaffected days."""
        schema = """city string, first_hour_unix bigint, last_hour_unix bigint, wet_hours bigint,
            total_mm double, peak_mm double"""
        return self._city_table("spells", schema, "last_hour_unix")

    def start(self, observations: DataFrame) -> StreamingQuery:
        return self._start(
            observations.select("city", "date_unix", "tp").filter("tp > 0"),
            self._revise,
        )

    def _revise(self, batch: DataFrame, batch_id: int) -> None:
        schema = "city string, hour_unix bigint, tp double"
        hours_table = self._city_table("hours", schema, "hour_unix", newest_by=("tp",))
        updates = materialize(alerts.wet_hours(batch))
        hours_table.write(updates, batch_id)
        city_starts, bucket_starts = _get_earliest_hours(updates, hours_table)
        if not bucket_starts:
            return
        step_seconds = SPELL_STEP_HOURS * HOUR
        lookback_starts = {
            bucket: start - step_seconds for bucket, start in bucket_starts.items()
        }
        existing_spells = self.spells.read(batch_id, since(lookback_starts))
        stale_spells = _filter_since(
            existing_spells, city_starts, F.col("last_hour_unix") + step_seconds
        )
        candidate_starts = updates.select(*CITY_HOUR_KEY).union(
            stale_spells.select("city", "first_hour_unix")
        )
        recompute_starts, bucket_starts = _get_earliest_hours(
            candidate_starts, hours_table
        )
        wet_hours = _filter_since(
            hours_table.read(scope=since(bucket_starts)), recompute_starts, "hour_unix"
        )
        self.spells.revise(
            stale_spells, alerts.precipitation_spells(wet_hours), batch_id
        )


def _get_earliest_hours(
    hours: DataFrame, table: UpsertTable
) -> tuple[DataFrame, dict[int, int]]:
    """Return the minimum `hour_unix` per city (as `since`) and per bucket of `table`."""
    min_hour = F.min("hour_unix").alias("since")
    by_bucket = hours.withColumn("bucket", table.bucket).groupBy("bucket").agg(min_hour)
    return hours.groupBy("city").agg(min_hour), dict(by_bucket.collect())


def _filter_since(
    df: DataFrame, city_starts: DataFrame, time_col: ColumnOrName
) -> DataFrame:
    """Keep rows for the cities in `city_starts` where `time_col` is at or after the city's `since`."""
    return (
        df.join(prepare_for_skew_join(city_starts), "city")
        .filter(as_column(time_col) >= F.col("since"))
        .drop("since")
    )
