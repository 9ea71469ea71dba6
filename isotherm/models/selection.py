"""Model selection from one scan of moments: cross-validation, backtests and feature comparison."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product
from operator import add
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import DAY, HOUR, floor_to
from isotherm.models.moments import Moments, compute_moments
from isotherm.models.polynomial import Factors, Polynomial, polynomial_terms
from isotherm.models.regression import (
    FORECASTING_RIDGE,
    NormalEquations,
    Penalty,
    TooFewExamples,
    compute_fit_metrics,
    subset_moments,
    with_label,
)
from isotherm.models.splits import SEED, TRAIN, random_fraction
from isotherm.operators.features import INPUTS
from isotherm.schemas import HISTORY_KEY
from isotherm.sources.tables import literal_table

# Hyperparameter grid: polynomial degrees, regularization strengths and L1 ratios.
DEGREES = (2, 3)
REG_PARAMS = (0.1, 0.01, 0.001)
ELASTIC_NETS = (0.0, 0.5, 1.0)
FOLDS = 3

PENALTIES = tuple(Penalty(*params) for params in product(REG_PARAMS, ELASTIC_NETS))

_TEST_PART = -1
_TUNING_REPORT_SCHEMA = """
    degree int, reg_param double, elastic_net double, examples bigint, cv_rmse double,
    is_best boolean, train_rmse double, train_r2 double, test_rmse double, test_r2 double"""


def tune(
    examples: DataFrame,
    input_cols: Sequence[str] = INPUTS,
    degrees: Sequence[int] = DEGREES,
    penalties: Sequence[Penalty] = PENALTIES,
    num_folds: int = FOLDS,
) -> tuple[Polynomial, DataFrame]:
    """Run a cross-validated grid search on the training set and refit the best model on all of it.

    `examples` must have a `split` column. Returns the refitted model and a report with one row
    per hyperparameter combination.
    """
    terms = polynomial_terms(input_cols, max(degrees))
    fold = F.floor(random_fraction(HISTORY_KEY, SEED + 1) * num_folds)
    fold_or_test = F.when(F.col("split") == TRAIN, fold).otherwise(_TEST_PART)
    moments_by_fold = compute_moments(examples, with_label(terms), fold_or_test)
    num_examples = sum(moments.count for moments in moments_by_fold.values())
    test_moments = moments_by_fold.pop(_TEST_PART, None)
    if len(moments_by_fold) < num_folds:
        raise TooFewExamples(f"There are too few examples for {num_folds} folds")

    scores = {}
    for degree in degrees:
        degree_terms = polynomial_terms(input_cols, degree)
        fold_moments = [
            subset_moments(moments_by_fold[fold], terms, degree_terms)
            for fold in range(num_folds)
        ]
        for penalty, score in _cross_validate(
            degree_terms, fold_moments, penalties
        ).items():
            scores[degree, penalty] = score

    best_params = min(scores, key=lambda params: (scores[params], params))
    best_degree, best_penalty = best_params
    best_terms = polynomial_terms(input_cols, best_degree)
    train_moments = subset_moments(
        _pool_moments(moments_by_fold.values()), terms, best_terms
    )
    model = NormalEquations(best_terms, train_moments).solve(best_penalty)
    test_metrics = (
        compute_fit_metrics(model, subset_moments(test_moments, terms, best_terms))
        if test_moments
        else (None, None)
    )
    metrics = (*compute_fit_metrics(model, train_moments), *test_metrics)

    rows = []
    for (degree, penalty), score in scores.items():
        is_best = (degree, penalty) == best_params
        rows.append(
            (
                degree,
                *penalty,
                num_examples,
                score,
                is_best,
                *(metrics if is_best else ()),
            )
        )
    return model, literal_table(examples.sparkSession, rows, _TUNING_REPORT_SCHEMA)


def backtest(
    examples: DataFrame, num_days: int = 3, penalty: Penalty = FORECASTING_RIDGE
) -> DataFrame:
    """Backtest the last `num_days` days, training each day's model only on labels known before it.

    Returns the examples for those days with `prediction` and `train_examples` columns. Moments
    are computed once per period, and each day's model pools those of the preceding periods.
    """
    day = floor_to("date_unix", DAY)
    label_hour = F.col("date_unix") + HOUR
    latest_days = (
        examples.select(day.alias("day"))
        .distinct()
        .orderBy(F.desc("day"))
        .take(num_days)
    )
    day_starts = sorted(start for (start,) in latest_days)
    terms = polynomial_terms(INPUTS, 2)
    period = sum(((label_hour >= start).cast("int") for start in day_starts), F.lit(0))
    moments_by_period = compute_moments(
        examples.filter(period < len(day_starts)), with_label(terms), period
    )

    null_columns = {
        "prediction": F.lit(None).cast("double"),
        "train_examples": F.lit(None).cast("bigint"),
    }
    scored = examples.withColumns(null_columns).filter(F.lit(False))
    for day_index, start in enumerate(day_starts):
        if prior_moments := [
            moments
            for period_index, moments in moments_by_period.items()
            if period_index <= day_index
        ]:
            train_moments = _pool_moments(prior_moments)
            model = NormalEquations(terms, train_moments).solve(penalty)
            predictions = model.score(examples.filter(day == start))
            scored = scored.unionByName(
                predictions.withColumn("train_examples", F.lit(train_moments.count))
            )
    return scored


def fit_base_and_extended(
    examples: DataFrame, extra_cols: Sequence[str], penalty: Penalty = Penalty()
) -> tuple[Polynomial, Polynomial]:
    """Fit two degree-2 models: one on the 18 base inputs and one that also uses `extra_cols`."""
    base_terms = polynomial_terms(INPUTS, 2)
    extended_terms = polynomial_terms((*INPUTS, *extra_cols), 2)
    moments = compute_moments(examples, with_label(extended_terms))
    if not moments:
        raise TooFewExamples("There are no examples to train on")
    base_model = NormalEquations(
        base_terms, subset_moments(moments[0], extended_terms, base_terms)
    ).solve(penalty)
    return base_model, NormalEquations(extended_terms, moments[0]).solve(penalty)


def _cross_validate(
    terms: Sequence[Factors], folds: Sequence[Moments], penalties: Sequence[Penalty]
) -> dict[Penalty, float]:
    """Return the mean held-out RMSE across folds for each penalty."""
    fold_rmses = {penalty: [] for penalty in penalties}
    for held_out in folds:
        equations = NormalEquations(
            terms, _pool_moments(fold for fold in folds if fold is not held_out)
        )
        for penalty in penalties:
            fold_rmses[penalty].append(
                compute_fit_metrics(equations.solve(penalty), held_out)[0]
            )
    return {penalty: fmean(values) for penalty, values in fold_rmses.items()}


def _pool_moments(moments: Iterable[Moments]) -> Moments:
    return reduce(add, moments)
