"""Measure bias and drift between live observations and the gridded history used for training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.errors import correlation, rmse
from isotherm.functions.geo import grid_nearest
from isotherm.functions.wind import wind_speed
from isotherm.operators.features import WEATHER_INPUTS
from isotherm.operators.history import clean_history
from isotherm.operators.ordering import with_running_sums
from isotherm.operators.readings import hourly_readings
from isotherm.schemas import HISTORY_KEY, POINT_COLUMNS

COMPARED_MEASURES = ("t2m", *WEATHER_INPUTS)

_DATASET_LABELS = ("history", "live")


def collocate(
    observations: DataFrame, history: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Join each reading to the history on its hour and nearest grid point.

    `t2m` and the other `measures` come from the reading; history values are prefixed with `grid_`.
    """
    readings = hourly_readings(observations, *POINT_COLUMNS, *measures).withColumns(
        {
            "date_unix": F.col("hour_unix"),
            **{axis: grid_nearest(axis) for axis in POINT_COLUMNS},
        }
    )
    gridded = _prepare_history(history).select(
        *HISTORY_KEY,
        *[F.col(name).alias(f"grid_{name}") for name in ("t2m", *measures)],
    )
    return readings.join(gridded.hint("merge"), list(HISTORY_KEY))


def station_bias(observations: DataFrame, history: DataFrame) -> DataFrame:
    """Compute bias, RMSE and correlation of readings against the history, per city and measure."""
    pairs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(name).alias("live"),
            F.col(f"grid_{name}").alias("grid"),
        )
        for name in COMPARED_MEASURES
    ]
    difference = F.col("live") - F.col("grid")
    return (
        collocate(observations, history, WEATHER_INPUTS)
        .select("city", F.inline(F.array(*pairs)))
        .filter(all_not_null("live", "grid"))
        .groupBy("city", "measure")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(difference).alias("bias"),
            rmse(difference).alias("rmse"),
            correlation("live", "grid").alias("correlation"),
        )
    )


def input_drift(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute both datasets' moments and exact Kolmogorov-Smirnov distance per weather input.

    Both datasets are aggregated to counts per distinct value, and the cumulative counts are
    computed across many partitions, so no measure is ever sorted in a single task.
    """
    values = _unpivot_inputs(_prepare_history(history), "history").union(
        _unpivot_inputs(hourly_readings(observations, *WEATHER_INPUTS), "live")
    )
    histogram = with_running_sums(
        values.groupBy("measure", "value").agg(
            *[
                F.count_if(F.col("side") == dataset).alias(dataset)
                for dataset in _DATASET_LABELS
            ]
        ),
        ["measure", "value"],
        {f"{dataset}_so_far": dataset for dataset in _DATASET_LABELS},
    )
    value = F.col("value")
    history_value = F.when(F.col("history") > 0, value)
    # One row per compared measure.
    totals = histogram.groupBy("measure").agg(
        *[F.sum(dataset).alias(f"{dataset}_count") for dataset in _DATASET_LABELS],
        *[
            F.try_divide(F.sum(value * F.col(dataset)), F.sum(dataset)).alias(
                f"{dataset}_mean"
            )
            for dataset in _DATASET_LABELS
        ],
        *[
            F.min(F.col(f"{dataset}_so_far") - F.col(dataset)).alias(
                f"{dataset}_before"
            )
            for dataset in _DATASET_LABELS
        ],
        F.min(history_value).alias("lowest"),
        F.max(history_value).alias("highest"),
    )

    def empirical_cdf(dataset: str) -> Column:
        return F.try_divide(
            F.col(f"{dataset}_so_far") - F.col(f"{dataset}_before"), f"{dataset}_count"
        )

    def sample_stddev(dataset: str) -> Column:
        sum_of_squares = F.sum(
            F.col(dataset) * F.pow(value - F.col(f"{dataset}_mean"), 2)
        )
        return F.sqrt(F.try_divide(sum_of_squares, F.sum(dataset) - 1)).alias(
            f"{dataset}_std"
        )

    is_out_of_range = ~value.between(F.col("lowest"), F.col("highest"))
    drift_stats = (
        histogram.join(F.broadcast(totals), "measure")
        .groupBy(
            "measure",
            *[
                f"{dataset}_{stat}"
                for stat in ("count", "mean")
                for dataset in _DATASET_LABELS
            ],
        )
        .agg(
            *map(sample_stddev, _DATASET_LABELS),
            F.max(F.abs(empirical_cdf("history") - empirical_cdf("live"))).alias(
                "cdf_distance"
            ),
            F.sum(is_out_of_range.cast("int") * F.col("live")).alias("live_outside"),
        )
    )
    measures = history.sparkSession.tvf.explode(F.lit(list(COMPARED_MEASURES))).toDF(
        "measure"
    )
    return measures.join(drift_stats, "measure", "left").fillna(
        0, ["history_count", "live_count"]
    )


def _prepare_history(history: DataFrame) -> DataFrame:
    return clean_history(history).withColumn("wind_speed", wind_speed())


def _unpivot_inputs(df: DataFrame, dataset: str) -> DataFrame:
    values = df.unpivot([], list(COMPARED_MEASURES), "measure", "value").filter(
        all_not_null("value")
    )
    return values.withColumn("side", F.lit(dataset))
