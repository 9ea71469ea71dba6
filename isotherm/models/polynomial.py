"""The polynomial forecast model, stored as a table of terms."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.units import nan_to_null
from isotherm.schemas import TABLE_SCHEMAS
from isotherm.sources.tables import literal_table

Factors = tuple[str, ...]

FACTOR_COLUMNS = ("factor_a", "factor_b", "factor_c")

# The JVM does not JIT-compile methods over 8,000 bytes, and each term takes about 40 bytes.
_TERMS_PER_METHOD = 120


def polynomial_terms(inputs: Sequence[str], degree: int) -> list[Factors]:
    """Return all monomials of degree 1 to `degree`, in the order x, x*x, y, x*y, y*y."""
    monomials = [
        monomial
        for term_degree in range(1, degree + 1)
        for monomial in combinations_with_replacement(range(len(inputs)), term_degree)
    ]
    monomials.sort(key=lambda monomial: monomial[::-1])
    return [tuple(inputs[index] for index in monomial) for monomial in monomials]


class Term(NamedTuple):
    """A term with value `coefficient * product(factors) / std_dev`, or 0 if `std_dev` is 0."""

    factors: Factors
    std_dev: float
    coefficient: float


@dataclass(frozen=True)
class Polynomial:
    """A sum of terms. A term without factors is the intercept."""

    terms: tuple[Term, ...]

    @classmethod
    def from_table(cls, model_terms: DataFrame) -> "Polynomial":
        rows = sorted(model_terms.collect(), key=lambda row: row.term_no)
        if not rows:
            raise ValueError("A model needs at least one term")
        factors = [
            tuple(filter(None, map(row.asDict().get, FACTOR_COLUMNS))) for row in rows
        ]
        return cls(
            tuple(
                Term(names, row.std_dev, row.coefficient)
                for names, row in zip(factors, rows)
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        max_degree = len(FACTOR_COLUMNS)
        if any(len(term.factors) > max_degree for term in self.terms):
            raise ValueError(f"A table of terms holds models up to degree {max_degree}")
        rows = [
            (
                term_no,
                *factors,
                *[None] * (max_degree - len(factors)),
                std_dev,
                coefficient,
            )
            for term_no, (factors, std_dev, coefficient) in enumerate(self.terms)
        ]
        return literal_table(spark, rows, TABLE_SCHEMAS["model_terms"])

    @property
    def inputs(self) -> list[str]:
        return list(dict.fromkeys(name for term in self.terms for name in term.factors))

    @property
    def weights(self) -> dict[Factors, float]:
        """The coefficient of each monomial on unscaled inputs, omitting zero terms."""
        weights = defaultdict(float)
        for factors, std_dev, coefficient in self.terms:
            if std_dev and coefficient:
                weights[factors] += coefficient / std_dev
        return dict(weights)

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null if an input is missing. Supports streaming."""
        if missing_cols := sorted(set(self.inputs) - set(df.columns)):
            raise ValueError(
                f"The model has factors that are not inputs: {', '.join(missing_cols)}"
            )
        operands = dense_operands(self.inputs)
        aliases = dict(zip(self.inputs, operands))
        weights = sorted(self.weights.items())
        partial_sums = [
            F.expr(
                horner_sql(dict(weights[start : start + _TERMS_PER_METHOD]), aliases)
            )
            for start in range(0, len(weights), _TERMS_PER_METHOD)
        ]
        # Subexpression elimination moves a repeated expression into its own method. Otherwise all
        # terms end up in one method too large to JIT-compile, and scoring is ten times slower.
        prediction = sum((F.least(expr, expr) for expr in partial_sums), F.lit(0.0))
        return (
            df.withColumns(operands)
            .withColumn(output_col, nan_to_null(prediction))
            .drop(*operands)
        )


def dense_operands(inputs: Sequence[str]) -> dict[str, Column]:
    """Cast inputs to double and replace nulls with NaN, so arithmetic needs no null checks."""
    return {
        f"_x{index}": F.expr(f"coalesce(double(`{name}`), double('NaN'))")
        for index, name in enumerate(inputs)
    }


def horner_sql(weights: Mapping[Factors, float], operands: Mapping[str, str]) -> str:
    """Render a polynomial as SQL in Horner form; `operands` maps each input to its SQL."""
    nested = defaultdict(dict)
    for factors, weight in weights.items():
        if factors:
            nested[factors[0]][factors[1:]] = weight
    parts = [double_sql(weights[()])] if () in weights else []
    parts += [
        f"{operands[name]} * {horner_sql(rest, operands)}"
        for name, rest in nested.items()
    ]
    return parts[0] if len(parts) == 1 else f"({' + '.join(parts) or double_sql(0)})"


def double_sql(value: float) -> str:
    return f"{float(value)!r}D"
