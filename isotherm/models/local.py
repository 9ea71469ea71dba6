"""A small autoregressive temperature model for every grid point."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.operators.features import with_hourly_lags
from isotherm.operators.history import hourly_temperatures
from isotherm.schemas import LABEL_COLUMN, LAG_COLUMNS, POINT_COLUMNS

MIN_EXAMPLES = 24

_COLUMNS = ("t2m", *LAG_COLUMNS, LABEL_COLUMN)
_RESULT_COLUMNS = (
    "intercept",
    "weight_now",
    "weight_lag_1h",
    "weight_lag_2h",
    "weight_lag_3h",
    "train_rmse",
)

# Eigenvalues below this fraction of the largest, or below this value in K^2, are rounding noise.
_RELATIVE_NOISE, _ABSOLUTE_NOISE = 1e-12, 1e-20


def fit_per_point(history: DataFrame, min_examples: int = MIN_EXAMPLES) -> DataFrame:
    """Regress each point's next temperature on its current value and three hourly lags.

    Spark aggregates each point to its means and covariances, so no series is ever collected. Only
    the 4-by-4 systems are solved in Python, vectorized over a batch of points.
    """
    examples = with_hourly_lags(
        hourly_temperatures(history), POINT_COLUMNS, "date_unix"
    ).filter(all_not_null(LABEL_COLUMN))
    covariances = [
        F.covar_pop(*pair) for pair in combinations_with_replacement(_COLUMNS, 2)
    ]
    solve_udf = F.pandas_udf(
        _solve_least_squares, ", ".join(f"{name} double" for name in _RESULT_COLUMNS)
    )
    return (
        examples.groupBy(*POINT_COLUMNS)
        .agg(
            F.count("*").alias("examples"),
            F.array(*map(F.avg, _COLUMNS), *covariances).alias("moments"),
        )
        .filter(F.col("examples") >= min_examples)
        .withColumn("fit", solve_udf("moments"))
        .select(*POINT_COLUMNS, "examples", "fit.*")
    )


def _solve_least_squares(moments: pd.Series) -> pd.DataFrame:
    """Solve least squares per row, using the minimum-norm solution for rank-deficient systems."""
    size = len(_COLUMNS)
    means, upper_triangle = np.split(np.stack(moments), [size], axis=1)
    covariance, (row_idx, col_idx) = np.empty(
        (len(means), size, size)
    ), np.triu_indices(size)
    covariance[:, row_idx, col_idx] = covariance[:, col_idx, row_idx] = upper_triangle
    cov_xy = covariance[:, :-1, -1]

    eigvals, eigvecs = np.linalg.eigh(covariance[:, :-1, :-1])
    above_cutoff = eigvals > np.maximum(
        eigvals[:, -1:] * _RELATIVE_NOISE, _ABSOLUTE_NOISE
    )
    eigen_weights = np.einsum("pij,pi->pj", eigvecs, cov_xy) / np.where(
        above_cutoff, eigvals, np.inf
    )
    weights = np.einsum("pij,pj->pi", eigvecs, eigen_weights)

    intercept = means[:, -1] - (weights * means[:, :-1]).sum(axis=1)
    mse = np.maximum(covariance[:, -1, -1] - (weights * cov_xy).sum(axis=1), 0)
    return pd.DataFrame(
        np.column_stack([intercept, weights, np.sqrt(mse)]), columns=_RESULT_COLUMNS
    )
