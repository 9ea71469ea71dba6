"""Per-city robust (Huber) linear regression of station temperature on grid temperature.

All cities are fitted together, regardless of series length. Each pass over the pairs aggregates the
loss, gradient and Hessian of several candidate lines per city. The next candidates are derived from
the best one, and a city is excluded from further passes once its gradient is within tolerance.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.errors import varies
from isotherm.operators.drift import collocate
from isotherm.operators.joins import Lookup
from isotherm.operators.picks import first_by
from isotherm.workspace import materialize, stored

log = logging.getLogger(__name__)

MIN_PAIRS = 24

# Huber threshold in kelvin: the loss is quadratic for residuals up to this value and linear above.
HUBER_KELVIN = 1.0

_GRADIENT_TOLERANCE = 1e-10
# Damping factors for Newton steps, as fractions of the reweighted Hessian. With few inliers the
# loss is almost flat, so decreasing the damping also tries progressively longer steps.
_DAMPINGS = [*(2.0**-power for power in range(20)), 1e-8, 1e-12]
_CITY_COLUMNS = ("city", "pairs", "grid_mean")
_LINE_PARAMS = ("level_t2m", "slope")


def calibrate_cities(observations: DataFrame, history: DataFrame) -> DataFrame:
    """Fit each city's readings against the temperature of its nearest grid point."""
    pairs = collocate(observations, history).filter(all_not_null("grid_t2m"))
    return fit_huber_lines(pairs.select("city", "grid_t2m", "t2m"))


def fit_huber_lines(pairs: DataFrame, max_passes: int = 100) -> DataFrame:
    """Fit a Huber regression per city, returning `slope` and `level_t2m`, the fit at `grid_mean`.

    Raises `ArithmeticError` if any city has not converged after `max_passes`.
    """
    pairs = materialize(pairs)
    city_stats = pairs.groupBy("city").agg(
        F.count("*").alias("pairs"),
        F.avg("grid_t2m").alias("grid_mean"),
        F.percentile_approx(F.col("t2m") - F.col("grid_t2m"), 0.5, 100).alias("offset"),
        varies("grid_t2m").alias("varies"),
    )
    initial_line = _line_struct(F.col("grid_mean") + F.col("offset"), F.lit(1.0))
    cities = city_stats.filter(F.col("varies") & (F.col("pairs") >= MIN_PAIRS))
    candidates = cities.select(*_CITY_COLUMNS, F.array(initial_line).alias("trials"))
    converged = []
    for num_passes in range(1, max_passes + 1):
        best = stored(_select_best_trials(pairs, candidates), "calibration")
        converged.append(
            best.filter(~F.col("is_moving")).select(*_CITY_COLUMNS, *_LINE_PARAMS)
        )
        unconverged = best.filter("is_moving")
        if unconverged.isEmpty():
            log.info("The calibration converged in %d passes", num_passes)
            return reduce(DataFrame.union, converged)
        steps = F.transform(F.lit(_DAMPINGS), _damped_newton_step)
        candidates = unconverged.select(
            *_CITY_COLUMNS, F.array_distinct(steps).alias("trials")
        )
    raise ArithmeticError(
        f"{unconverged.count()} cities, such as {unconverged.first().city!r}, did not converge"
        f" in {max_passes} passes"
    )


def _select_best_trials(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each city's best candidate and its aggregates: converged first, then lowest loss."""
    x, residual = F.col("x"), F.col("residual")
    abs_error = F.abs(residual)
    weight = HUBER_KELVIN / F.greatest(abs_error, F.lit(HUBER_KELVIN))
    is_inlier = abs_error <= HUBER_KELVIN
    sums = {"loss": weight * abs_error * (abs_error - weight * abs_error / 2)}
    for name, factor in (("1", F.lit(1.0)), ("x", x), ("xx", x * x)):
        sums |= {
            f"inner_{name}": is_inlier.cast("int") * factor,
            f"weighted_{name}": weight * factor,
        }
    sums |= {"pull_1": weight * residual, "pull_x": weight * residual * x}
    gradient_norm = F.greatest(F.abs("pull_1"), F.abs("pull_x")) / F.col("pairs")
    evaluated = (
        Lookup.of(candidates)
        .attach_to(pairs, ["city"], ["grid_t2m", "t2m"])
        .select(
            *_CITY_COLUMNS,
            F.inline("trials"),
            F.expr("grid_t2m - grid_mean AS x"),
            "t2m",
        )
        .withColumn("residual", F.col("t2m") - F.col("level_t2m") - F.col("slope") * x)
        .groupBy(*_CITY_COLUMNS, *_LINE_PARAMS)
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .withColumn("is_moving", gradient_norm > _GRADIENT_TOLERANCE)
    )
    return first_by(evaluated, ["city"], ["is_moving", "loss"])


def _damped_newton_step(damping: Column) -> Column:
    """Return the line parameters after one damped Newton step."""
    a, b, c = (
        F.col(f"inner_{n}") + damping * F.col(f"weighted_{n}") for n in ("1", "x", "xx")
    )
    level_delta = F.try_divide(c * F.col("pull_1") - b * F.col("pull_x"), a * c - b * b)
    slope_delta = F.try_divide(a * F.col("pull_x") - b * F.col("pull_1"), a * c - b * b)
    return _line_struct(
        F.col("level_t2m") + F.zeroifnull(level_delta),
        F.col("slope") + F.zeroifnull(slope_delta),
    )


def _line_struct(level: Column, slope: Column) -> Column:
    return F.struct(level.alias("level_t2m"), slope.alias("slope"))
