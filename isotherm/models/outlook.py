"""Recursive multi-step forecasting, where each hourly prediction is an input to the next step."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.clock import CYCLES, HOUR
from isotherm.functions.errors import rmse
from isotherm.models.polynomial import Polynomial
from isotherm.operators.features import (
    MEASURED_INPUTS,
    future_column,
    history_inputs,
    reading_inputs,
)
from isotherm.operators.picks import last_by
from isotherm.schemas import LAG_COLUMNS

OUTLOOK_HOURS = 6


def forecast_recursively(
    model: Polynomial, origins: DataFrame, hours: int
) -> DataFrame:
    """Add a `forecast_<lead>` column per hour, holding location and weather inputs constant.

    Chained polynomial column expressions take many seconds to plan and generate too much code for
    the JVM to compile, so the steps run as matrix products on Arrow batches.
    """
    output_cols = [f"forecast_{lead}" for lead in range(1, hours + 1)]
    inputs = model.inputs
    tensor = _weight_tensor(model)
    temperature_cols = ("t2m", *LAG_COLUMNS)

    def forecast_batch(batch: pa.Array) -> pa.Array:
        state = {name: batch.field(name).to_numpy() for name in MEASURED_INPUTS}
        forecasts = []
        for _ in output_cols:
            for cycle, period in CYCLES.items():
                position = state[f"time_of_{cycle}"] = state["date_unix"] % period
                state[f"sine_{cycle}"] = np.sin(position * math.tau / period)
                state[f"cosine_{cycle}"] = np.cos(position * math.tau / period)
            features = np.stack([*map(state.get, inputs), np.ones(len(batch))])
            prediction = tensor @ features
            while prediction.ndim > 1:
                prediction = np.einsum("...ir,ir->...r", prediction, features)
            state.update(
                zip(temperature_cols, [prediction, *map(state.get, temperature_cols)])
            )
            state["date_unix"] = state["date_unix"] + HOUR
            forecasts.append(pa.array(prediction))
        return pa.StructArray.from_arrays(forecasts, output_cols)

    forecast_udf = F.arrow_udf(
        forecast_batch, ", ".join(f"{name} double" for name in output_cols)
    )
    return (
        origins.withColumn("path", forecast_udf(F.struct(*MEASURED_INPUTS)))
        .select("*", "path.*")
        .drop("path")
    )


def city_outlooks(
    model: Polynomial, observations: DataFrame, hours: int = OUTLOOK_HOURS
) -> DataFrame:
    """Forecast the next `hours` for each city from its latest scorable reading."""
    scorable = reading_inputs(observations, horizon=0).select("city", *MEASURED_INPUTS)
    steps = [
        F.struct(
            F.lit(lead).alias("lead_hours"),
            (F.col("date_unix") + lead * HOUR).alias("valid_unix"),
            F.col(f"forecast_{lead}").alias("forecast_t2m"),
        )
        for lead in range(1, hours + 1)
    ]
    latest = last_by(scorable, ["city"], ["date_unix"])
    return forecast_recursively(model, latest, hours).select(
        "city", F.inline(F.array(*steps))
    )


def error_by_lead_time(
    model: Polynomial, history: DataFrame, hours: int = OUTLOOK_HOURS
) -> DataFrame:
    """Backtest from every origin, returning model and persistence baseline errors per lead time."""
    lead_metrics = []
    for lead in range(1, hours + 1):
        actual = F.col(future_column(lead))
        error = F.col(f"forecast_{lead}") - actual
        lead_metrics.append(
            F.struct(
                F.lit(lead).alias("lead_hours"),
                F.count(actual).alias("cases"),
                F.avg(error).alias("bias"),
                rmse(error).alias("rmse"),
                rmse(F.col("t2m") - actual).alias("baseline_rmse"),
            )
        )
    forecasts = forecast_recursively(
        model, history_inputs(history, horizon=hours), hours
    )
    return (
        forecasts.agg(F.array(*lead_metrics).alias("leads"))
        .select(F.inline("leads"))
        .filter(all_not_null("baseline_rmse"))
    )


def _weight_tensor(model: Polynomial) -> np.ndarray:
    """Build a dense weight tensor with one axis per factor.

    Each axis indexes the inputs followed by a constant 1, which pads lower-degree terms.
    """
    inputs, weights = model.inputs, model.weights
    degree = max([1, *map(len, weights)])
    tensor = np.zeros((len(inputs) + 1,) * degree)
    for factors, weight in weights.items():
        tensor[(*map(inputs.index, factors), *[-1] * (degree - len(factors)))] += weight
    return tensor
