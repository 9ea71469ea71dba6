"""Aggregate expressions for prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName, as_column


def rmse(error: ColumnOrName) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(_mean_squared_error(error))


def mae(error: ColumnOrName) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(error))


def varies(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike comparing variance to 0."""
    return F.min(value) < F.max(value)


def r_squared(error: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the coefficient of determination, or null if the label is constant."""
    return F.when(
        varies(label), 1 - F.try_divide(_mean_squared_error(error), F.var_pop(label))
    )


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    x, y = as_column(x), as_column(y)
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        varies(x) & varies(y), F.try_divide(F.covar_pop(x, y), stddev_product)
    )


def _mean_squared_error(error: ColumnOrName) -> Column:
    return F.avg(as_column(error) * as_column(error))
