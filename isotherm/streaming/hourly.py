"""Base class for jobs that aggregate by city and hour and support arbitrarily late records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.clock import DAY, HOUR, as_timestamp
from isotherm.operators.readings import event_unix
from isotherm.sources.batch_tables import AppendTable
from isotherm.streaming.job import StreamJob

# With a lateness limit, records whose event time exceeds their arrival time by more than this are
# rejected. Otherwise they would advance the watermark and make every valid record late.
CLOCK_SKEW_SECONDS = HOUR


@dataclass(frozen=True, kw_only=True)
class HourlyJob(StreamJob):
    """A job that stores partial aggregates in a day-partitioned table instead of executor state.

    Each batch appends its partial aggregates and reads back only those nearby in time, so its cost
    does not grow with the age of the stream.

    `late_after`, a duration like "3 days", sets a watermark that finalizes older hours. Rejected
    records are written to `untimely` with the reason.
    """

    late_after: str | None = None

    @property
    def untimely(self) -> AppendTable:
        schema = (
            "record_id bigint, received_at timestamp, city string, date_unix bigint"
        )
        return self._append_table("untimely", f"{schema}, reason string")

    def _timely(self, records: DataFrame, batch_id: int) -> DataFrame:
        if self.late_after is None:
            return records
        watermark_table = self._append_table("clock", "closed_before bigint")
        (watermark,) = watermark_table.read_batch(batch_id - 1).first() or (None,)
        is_future_dated = (
            event_unix() > F.unix_seconds("received_at") + CLOCK_SKEW_SECONDS
        )
        reason = F.when(is_future_dated, "dated ahead").when(
            event_unix() < F.lit(watermark), "too late"
        )
        self.untimely.write(
            records.withColumn("reason", reason).filter(all_not_null(reason)), batch_id
        )

        accepted = records.filter(reason.isNull())
        cutoff = as_timestamp(F.max(event_unix())) - F.expr(
            f"INTERVAL '{self.late_after}'"
        )
        next_watermark = F.greatest(F.unix_seconds(cutoff), F.lit(watermark)).alias(
            "closed_before"
        )
        watermark_table.write(accepted.agg(next_watermark), batch_id)
        return accepted

    def _partials(self, schema: str, time_col: str = "hour_unix") -> AppendTable:
        return self._append_table("partials", schema, day_of=time_col)

    def _with_earlier(
        self,
        partials: DataFrame,
        batch_id: int,
        range_seconds: int = 0,
        time_col: str = "hour_unix",
    ) -> DataFrame:
        """Write a batch's `partials` and union them with relevant earlier ones for the same cities.

        Includes every earlier partial within `range_seconds` of a new one, and possibly others from
        the same day partitions. `is_new` flags the rows from the current batch.
        """
        table = self._partials(partials.schema.toNullable().toDDL(), time_col)
        table.write(partials, batch_id)
        new_partials = table.read_batch(batch_id)
        margin = -(-range_seconds // DAY) * DAY
        batch_days = table.days_of(batch_id) if batch_id else ()
        days_to_read = {
            day + offset
            for day in batch_days
            for offset in range(-margin, margin + 1, DAY)
        }
        flagged_partials = new_partials.withColumn("is_new", F.lit(True))
        if not days_to_read:
            return flagged_partials
        min_time, max_time = new_partials.agg(F.min(time_col), F.max(time_col)).first()
        earlier_partials = (
            table.read(batch_id, lambda day, _: day in days_to_read)
            .filter(
                F.col(time_col).between(
                    max(min_time - range_seconds, -(2**63)),
                    min(max_time + range_seconds, 2**63 - 1),
                )
            )
            .join(new_partials.select("city").distinct(), "city", "left_semi")
        )
        return flagged_partials.unionByName(
            earlier_partials.withColumn("is_new", F.lit(False))
        )
