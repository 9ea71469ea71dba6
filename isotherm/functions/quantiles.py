"""Approximate quantiles from a mergeable sketch, which avoids sorting a group in one partition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName

# Maximum rank error as a fraction of the group size. Each estimate is a value from the group.
RANK_ERROR = 0.0002


def quantiles(value: ColumnOrName, **probabilities: float) -> list[Column]:
    """Return one aggregate column per named quantile, all computed from the same sketch."""
    estimates = F.percentile_approx(
        value, list(probabilities.values()), round(1 / RANK_ERROR)
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
