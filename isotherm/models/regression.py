"""Least squares, ridge, lasso and elastic net regression, solved from precomputed moments."""

import math
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.models.moments import Moments, compute_moments
from isotherm.models.polynomial import Factors, Polynomial, Term, polynomial_terms
from isotherm.operators.features import INPUTS
from isotherm.schemas import LABEL_COLUMN
from isotherm.sources.tables import literal_table


class TooFewExamples(ValueError):
    """Raised when the history has too few complete hours to fit a model."""


class Penalty(NamedTuple):
    """Regularization parameters for the scaled coefficients, with the same semantics as MLlib."""

    reg_param: float = 0.0
    elastic_net: float = 0.0


# Time and position are inputs, so an unregularized polynomial diverges outside its training range.
# Use this mild ridge penalty for models that must extrapolate to later hours or other locations.
FORECASTING_RIDGE = Penalty(reg_param=0.002)

# Eigenvalues below this fraction of the largest are rounding noise, e.g. from sin^2 + cos^2 - 1.
_RANK_CUTOFF = 1e-15
_OPTIMALITY_GAP = 1e-9

# Models are stored as uncentred terms, whose large contributions must cancel during scoring. The
# fit assumes this relative noise in each contribution, a few hundred times machine epsilon.
_TERM_NOISE = 1e-13

_TERM_SCALES_SCHEMA = """
    term_no int, factor_a string, factor_b string, examples bigint, term_mean double,
    std_dev double, scaled_mean double"""


def fit_polynomial(
    examples: DataFrame,
    input_cols: Sequence[str] = INPUTS,
    degree: int = 2,
    penalty: Penalty = Penalty(),
) -> Polynomial:
    """Fit a polynomial regression with an intercept and all terms up to `degree`.

    A regularized fit takes one scan. An unregularized fit takes an extra scan to centre the
    inputs, because uncentred terms are so collinear that their moments lose too much precision.
    """
    terms, input_means = polynomial_terms(input_cols, degree), {}
    if not penalty.reg_param:
        input_means = (
            examples.agg(*[F.avg(name).alias(name) for name in input_cols])
            .first()
            .asDict()
        )
    centred = examples.withColumns(
        {name: F.col(name) - F.lit(input_means[name]) for name in input_means}
    )
    moments = compute_moments(centred, with_label(terms))
    if not moments:
        raise TooFewExamples("There are no examples to train on")
    equations = NormalEquations(terms, moments[0])
    return (
        equations.solve_uncentred(input_means)
        if input_means
        else equations.solve(penalty)
    )


def term_scales(examples: DataFrame, input_cols: Sequence[str] = INPUTS) -> DataFrame:
    """Return the mean and sample standard deviation of every term up to degree 2."""
    terms = polynomial_terms(input_cols, 2)
    rows = []
    if moments := compute_moments(examples, terms).get(0):
        for factors, mean, scale in zip(terms, moments.mean, moments.std_dev):
            names = (*factors, None)[:2]
            scaled_mean = mean / scale if scale else 0.0
            rows.append(
                (len(rows) + 1, *names, moments.count, mean, scale, scaled_mean)
            )
    return literal_table(examples.sparkSession, rows, _TERM_SCALES_SCHEMA)


def with_label(terms: Sequence[Factors]) -> list[Factors]:
    """Return the terms followed by the label: the columns whose moments a fit requires."""
    return [*terms, (LABEL_COLUMN,)]


def subset_moments(
    moments: Moments, terms: Sequence[Factors], selected_terms: Sequence[Factors]
) -> Moments:
    """Restrict the moments of `terms` and the label to `selected_terms` and the label."""
    term_index = {factors: index for index, factors in enumerate(with_label(terms))}
    return moments.subset(
        [term_index[factors] for factors in with_label(selected_terms)]
    )


def compute_fit_metrics(
    model: Polynomial, moments: Moments
) -> tuple[float, float | None]:
    """Compute a fitted model's RMSE and R-squared from `moments`, without rescanning the data."""
    intercept, *terms = model.terms
    weights = [
        term.coefficient / term.std_dev if term.std_dev else 0.0 for term in terms
    ]
    residual_weights = np.array([*weights, -1.0])
    bias = intercept.coefficient + residual_weights @ moments.mean
    ss_res = (
        max(residual_weights @ moments.scatter @ residual_weights, 0.0)
        + moments.count * bias**2
    )
    ss_tot = moments.scatter[-1, -1]
    return math.sqrt(ss_res / moments.count), (
        float(1 - ss_res / ss_tot) if ss_tot else None
    )


def _expand_shifted_products(
    terms: Sequence[Factors], shift: Mapping[str, float]
) -> np.ndarray:
    """Expand each product of shifted inputs into a row of coefficients for 1 and the terms."""
    term_index = {factors: index for index, factors in enumerate([(), *terms])}
    matrix = np.zeros((len(terms), len(term_index)))
    for row, factors in zip(matrix, terms):
        for mask in product((True, False), repeat=len(factors)):
            monomial = tuple(name for name, keep in zip(factors, mask) if keep)
            row[term_index[monomial]] += math.prod(
                shift[name] for name, keep in zip(factors, mask) if not keep
            )
    return matrix


class NormalEquations:
    """Normal equations for regressing the label on standardized terms, reusable across penalties."""

    def __init__(self, terms: Sequence[Factors], moments: Moments):
        self._terms, self._moments = terms, moments
        std_dev = np.sqrt(np.diag(moments.scatter) / moments.count)
        self._label_spread = std_dev[-1] or 1.0
        self._rescale = np.divide(
            1, std_dev, out=np.zeros_like(std_dev), where=std_dev > 0
        )[:-1]
        covariance = moments.scatter / moments.count
        self._gram = covariance[:-1, :-1] * np.outer(self._rescale, self._rescale)
        self._target = covariance[:-1, -1] * self._rescale

    def solve(self, penalty: Penalty = Penalty()) -> Polynomial:
        """Solve for the given penalty, choosing the minimum-norm solution if there are several."""
        l1_penalty = penalty.reg_param * penalty.elastic_net
        l2_penalty = penalty.reg_param * (1 - penalty.elastic_net) / self._label_spread
        if l1_penalty:
            solution = self._sparse_solution(l1_penalty, l2_penalty)
        elif l2_penalty:
            solution = np.linalg.solve(
                self._gram + l2_penalty * np.eye(len(self._gram)), self._target
            )
        else:
            solution = np.linalg.lstsq(self._gram, self._target, rcond=_RANK_CUTOFF)[0]
        weights = solution * self._rescale
        mean = self._moments.mean
        scales = self._moments.std_dev[:-1]
        intercept = Term((), 1.0, float(mean[-1] - weights @ mean[:-1]))
        return Polynomial(
            (
                intercept,
                *map(Term, self._terms, scales.tolist(), (weights * scales).tolist()),
            )
        )

    def solve_uncentred(self, input_means: Mapping[str, float]) -> Polynomial:
        """Solve least squares on inputs centred by `input_means` and return an uncentred model."""
        moments, terms = self._moments, self._terms
        to_uncentred = _expand_shifted_products(terms, input_means)
        means = to_uncentred @ np.append(1, moments.mean[:-1])
        scatter = np.sum(
            to_uncentred[:, 1:] @ moments.scatter[:-1, :-1] * to_uncentred[:, 1:],
            axis=1,
        )
        scales = np.sqrt(scatter.clip(0) / max(moments.count - 1, 1))

        to_centred = _expand_shifted_products(
            terms, {name: -value for name, value in input_means.items()}
        )
        to_weights = to_centred.T * self._rescale
        noise = _TERM_NOISE * np.hypot(means, scales)[:, None] * to_weights[1:]
        # Use a square root of the Gram matrix so the noise penalty does not dominate numerically.
        eigenvalues, eigenvectors = np.linalg.eigh(self._gram)
        rank_mask = eigenvalues > _RANK_CUTOFF * eigenvalues[-1]
        singular_values = np.sqrt(eigenvalues[rank_mask])
        eigenvectors = eigenvectors[:, rank_mask].T
        system = np.vstack([singular_values[:, None] * eigenvectors, noise])
        rhs = np.append(
            eigenvectors @ self._target / singular_values, np.zeros(len(noise))
        )
        solution = eigenvectors.T @ np.linalg.lstsq(system @ eigenvectors.T, rhs)[0]

        weights = to_weights[1:] @ solution * (scales > 0)
        intercept = Term((), 1.0, float(moments.mean[-1] - weights @ means))
        fitted_terms = map(Term, terms, scales.tolist(), (weights * scales).tolist())
        return Polynomial((intercept, *fitted_terms))

    def _sparse_solution(self, l1_penalty: float, l2_penalty: float) -> np.ndarray:
        """Solve the lasso or elastic net problem with an active-set method.

        Each iteration adds the term most correlated with the residual and drops terms that change
        sign. Unlike coordinate descent, this is not slowed down by nearly collinear terms.
        """
        solution = np.zeros(len(self._target))
        for _ in range(10 * len(solution)):
            active = np.flatnonzero(solution)
            correlations = self._target - solution[active] @ self._gram[active]
            correlations[active] = 0
            entering = np.argmax(np.abs(correlations))
            if abs(correlations[entering]) <= l1_penalty + _OPTIMALITY_GAP:
                return solution
            signs = np.sign(np.append(solution[active], correlations[entering]))
            active = np.append(active, entering)
            while True:
                gram = self._gram[np.ix_(active, active)] + max(
                    l2_penalty, 1e-12
                ) * np.eye(len(active))
                candidate = np.linalg.solve(
                    gram, self._target[active] - l1_penalty * signs
                )
                sign_changes = np.flatnonzero(candidate * signs < 0)
                if not len(sign_changes):
                    solution[active] = candidate
                    break
                current = solution[active]
                step_sizes = current[sign_changes] / (
                    current[sign_changes] - candidate[sign_changes]
                )
                leaving = sign_changes[np.argmin(step_sizes)]
                solution[active] = current + step_sizes.min() * (candidate - current)
                solution[active[leaving]] = 0
                active = np.delete(active, leaving)
                signs = np.delete(signs, leaving)
        raise ArithmeticError("The penalized fit did not converge")
