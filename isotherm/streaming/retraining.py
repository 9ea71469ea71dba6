"""Retrain the model as new grid downloads arrive."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.jobs.training import retrain_and_promote
from isotherm.models.moments import (
    PACKED_MOMENTS_SCHEMA,
    Moments,
    moment_table,
    pooled_moments,
)
from isotherm.models.polynomial import polynomial_terms
from isotherm.models.regression import (
    FORECASTING_RIDGE,
    NormalEquations,
    TooFewExamples,
    with_label,
)
from isotherm.models.store import model_versions, save_model
from isotherm.operators.features import INPUTS, training_examples
from isotherm.operators.grids import merge_grids
from isotherm.sources.history_table import HistoryTable, history_month
from isotherm.sources.tables import literal_table
from isotherm.sources.versions import VersionedFolder, load_snapshot, save_snapshot
from isotherm.streaming.job import StreamJob

log = logging.getLogger(__name__)

_TERMS = polynomial_terms(INPUTS, 2)


@dataclass(frozen=True, kw_only=True)
class Retraining(StreamJob):
    """Merge each batch of grid messages into the history and save a model fitted on the result.

    The job stores the moments of each month's examples, so a batch reads only the affected and
    adjacent months. A `Scorer` with `follow_model` picks up the new version in its next batch.
    With `only_if_better`, a model must first outperform the current one on the most recent 20%
    of the examples, which requires a full history scan. All messages from a grid file must arrive
    together, and later deliveries overwrite earlier ones.
    """

    only_if_better: bool = False

    def start(
        self, messages: DataFrame, history: HistoryTable, model_location: str
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame, _batch_id: int) -> None:
            history.merge(merge_grids(batch))
            try:
                self._refit(history, model_location)
            except TooFewExamples:
                log.warning(
                    "The history is still too short to train on; the model stays as it is"
                )

        return self._start(messages, process_batch)

    def _refit(self, history: HistoryTable, model_location: str) -> None:
        if self.only_if_better and model_versions(self.spark, model_location).latest():
            retrain_and_promote(
                training_examples(history.read(), is_clean=True), model_location
            )
        elif moments := self._moments(history):
            model = NormalEquations(_TERMS, moments).solve(FORECASTING_RIDGE)
            save_model(self.spark, model, model_location)
        else:
            raise TooFewExamples("There are no examples to train on")

    def _moments(self, history: HistoryTable) -> Moments | None:
        """Return the pooled moments of all examples, recomputing only changed and adjacent months."""
        location = f"{self.folder}/moments"
        versions = history.month_versions()
        if not versions:
            return None
        monthly_moments = literal_table(
            self.spark, [], f"{PACKED_MOMENTS_SCHEMA}, version int"
        )
        if VersionedFolder(self.spark, location).latest():
            monthly_moments = load_snapshot(self.spark, location)
        cached_versions = dict(monthly_moments.select("part", "version").collect())
        stale_months = [
            month
            for month in versions
            if cached_versions.get(month, 0)
            < max(versions.get(m, 0) for m in _get_surrounding_months(month))
        ]
        hours = history.read(
            {m for month in stale_months for m in _get_surrounding_months(month)}
        )
        examples = training_examples(hours, is_clean=True).filter(
            history_month().isin(stale_months)
        )
        updated_moments = moment_table(examples, with_label(_TERMS), history_month())
        monthly_moments = monthly_moments.filter(
            ~F.col("part").isin(stale_months)
        ).unionByName(
            updated_moments.withColumn("version", F.lit(max(versions.values())))
        )
        return pooled_moments(
            save_snapshot(monthly_moments, location), len(with_label(_TERMS))
        )


def _get_surrounding_months(month: int) -> list[int]:
    """Return the previous month, `month` itself and the next month, all as yyyyMM."""
    month_index = month // 100 * 12 + month % 100 - 1
    return [
        i // 12 * 100 + i % 12 + 1
        for i in (month_index - 1, month_index, month_index + 1)
    ]
