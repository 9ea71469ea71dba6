"""Build the model's features and label, using the same code for grid points and cities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.clock import HOUR, time_features
from isotherm.functions.wind import wind_speed
from isotherm.operators.history import clean_history, known_hours
from isotherm.operators.readings import hourly_readings
from isotherm.operators.series import (
    value_at_hour_offset,
    with_row_window_columns,
    with_time_window_columns,
)
from isotherm.schemas import (
    HISTORY_KEY,
    LABEL_COLUMN,
    LAG_COLUMNS,
    MEASURES,
    POINT_COLUMNS,
)

WEATHER_INPUTS = ("wind_speed", "msl", "sp", "ssrd", "tcc")
TIME_INPUTS = (
    "sine_day",
    "cosine_day",
    "sine_year",
    "cosine_year",
    "time_of_day",
    "time_of_year",
)

# The model's 18 features. Their order determines the indices of its terms.
INPUTS = (
    *POINT_COLUMNS,
    *WEATHER_INPUTS,
    "date_unix",
    *TIME_INPUTS,
    "t2m",
    *LAG_COLUMNS,
)

# The features required on each record; the rest are derived from `date_unix`.
MEASURED_INPUTS = tuple(name for name in INPUTS if name not in TIME_INPUTS)


def lag_features(
    window: WindowSpec, column: str = "t2m", lags: int = len(LAG_COLUMNS)
) -> dict[str, Column]:
    """Build row-based lag columns, ignoring time gaps between rows."""
    return {
        f"{column}_lag_{lag}h": F.lag(column, lag).over(window)
        for lag in range(1, lags + 1)
    }


def lead_target(window: WindowSpec, column: str = "t2m") -> dict[str, Column]:
    """Build the target column from the next row, ignoring any time gap."""
    return {future_column(1, column): F.lead(column).over(window)}


def future_column(hours: int, column: str = "t2m") -> str:
    return f"{column}_future_{hours}h"


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns` (all columns by default)."""
    return df.dropna(subset=columns and list(columns))


def with_hourly_lags(
    series: DataFrame, keys: Sequence[str], time_column: str, horizon: int = 1
) -> DataFrame:
    """Add temperature lags to an hourly series, keeping only rows with all three previous hours.

    Lags are time-based and never span a gap. Each row also gets the temperatures of the next
    `horizon` hours, or null where they are missing.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        is_contiguous = (
            F.lag(time_column, len(LAG_COLUMNS)).over(window)
            == F.col(time_column) - len(LAG_COLUMNS) * HOUR
        )
        targets = {
            future_column(n): value_at_hour_offset("t2m", n, window)
            for n in range(1, horizon + 1)
        }
        return {**lag_features(window), **targets, "unbroken": is_contiguous}

    lagged = with_time_window_columns(
        series,
        keys,
        time_column,
        build_window_columns,
        back=len(LAG_COLUMNS),
        ahead=horizon,
    )
    return lagged.filter("unbroken").drop("unbroken")


def model_inputs(
    series: DataFrame, keys: Sequence[str], time_column: str, horizon: int = 1
) -> DataFrame:
    """Return the rows of an hourly series that have all 18 features, with future temperatures."""
    lagged = with_hourly_lags(series, keys, time_column, horizon)
    return lagged.filter(all_not_null(*MEASURED_INPUTS)).withColumns(time_features())


def history_inputs(
    history: DataFrame, horizon: int = 1, *, is_clean: bool = False
) -> DataFrame:
    """Build features for every point and hour of the history that can be scored.

    Set `is_clean` to skip a shuffle if the history has no duplicates or NaNs, e.g. after a merge.
    """
    valid_history = (
        history.filter(all_not_null("t2m")) if is_clean else known_hours(history)
    )
    series = valid_history.withColumn("wind_speed", wind_speed()).drop("u10", "v10")
    return model_inputs(series, POINT_COLUMNS, "date_unix", horizon)


def reading_inputs(
    observations: DataFrame, *passthrough_columns: str, horizon: int = 1
) -> DataFrame:
    """Build features for every scorable hourly city reading, keeping `passthrough_columns`."""
    readings = hourly_readings(
        observations, *POINT_COLUMNS, *WEATHER_INPUTS, *passthrough_columns
    )
    return model_inputs(readings, ["city"], "hour_unix", horizon)


def training_examples(history: DataFrame, *, is_clean: bool = False) -> DataFrame:
    """Return the 18 features and the label for every point and hour where all are present."""
    return (
        history_inputs(history, is_clean=is_clean)
        .filter(all_not_null(LABEL_COLUMN))
        .select(*INPUTS, LABEL_COLUMN)
    )


def supervised_frame(history: DataFrame) -> DataFrame:
    """Build examples with row-based lags and label; `spans_gap` flags non-consecutive hours."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        span = F.lead("date_unix").over(window) - F.lag(
            "date_unix", len(LAG_COLUMNS)
        ).over(window)
        spans_gap = span != (len(LAG_COLUMNS) + 1) * HOUR
        return {**lag_features(window), **lead_target(window), "spans_gap": spans_gap}

    examples = with_row_window_columns(
        clean_history(history),
        POINT_COLUMNS,
        "date_unix",
        build_window_columns,
        back=len(LAG_COLUMNS),
        ahead=1,
    )
    return drop_incomplete(examples).select(
        *HISTORY_KEY, *MEASURES, *LAG_COLUMNS, LABEL_COLUMN, "spans_gap"
    )
