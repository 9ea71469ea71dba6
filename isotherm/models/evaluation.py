"""Regression metrics and feature importance for model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName
from isotherm.functions.clock import utc_day
from isotherm.functions.errors import r_squared, rmse
from isotherm.models.polynomial import (
    Polynomial,
    dense_operands,
    double_sql,
    horner_sql,
)
from isotherm.operators.features import INPUTS
from isotherm.operators.totals import IS_DATA_ROW_COLUMN, aggregate_with_subtotals
from isotherm.schemas import HISTORY_KEY, LABEL_COLUMN
from isotherm.workspace import materialize


def regression_metrics(
    scored: DataFrame, *group_cols: ColumnOrName, prediction_col: str = "prediction"
) -> DataFrame:
    """Compute count, bias, RMSE, R-squared and the persistence baseline's RMSE per group."""
    return scored.groupBy(*group_cols).agg(*_metric_aggregates(prediction_col))


def daily_metrics(scored: DataFrame) -> DataFrame:
    """Compute regression metrics per UTC day, plus an overall row with period 'all'."""
    with_period = scored.withColumn("period", utc_day("date_unix"))
    metrics = aggregate_with_subtotals(
        with_period,
        "rollup",
        ["period"],
        *_metric_aggregates("prediction", IS_DATA_ROW_COLUMN),
    )
    return metrics.withColumn(
        "period", F.coalesce(F.col("period").cast("string"), F.lit("all"))
    )


def preview(scored: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first `num_rows` scored rows, ordered by time and location."""
    return scored.orderBy(*HISTORY_KEY).limit(num_rows)


def input_importance(model: Polynomial, examples: DataFrame) -> DataFrame:
    """Compute the RMSE with each input in turn fixed at its mean, and the full model's RMSE.

    Once the means are known, a single scan covers all inputs, because ablating an input only
    changes the terms that contain it.
    """
    scored = materialize(model.score(examples))
    means = scored.agg(*[F.avg(name).alias(name) for name in INPUTS]).first()
    operands = dense_operands(INPUTS)
    aliases = dict(zip(INPUTS, operands))

    def build_ablation_struct(name: str) -> Column:
        affected = {
            factors: weight
            for factors, weight in model.weights.items()
            if name in factors
        }
        ablated_sql = horner_sql(
            affected, {**aliases, name: double_sql(means[name] or 0)}
        )
        delta = F.expr(f"{ablated_sql} - {horner_sql(affected, aliases)}")
        return F.struct(
            F.lit(name).alias("input_name"),
            F.lit(means[name]).cast("double").alias("input_mean"),
            rmse(F.col("error") + delta).alias("rmse_held"),
        )

    return (
        scored.withColumns(
            {**operands, "error": F.col("prediction") - F.col(LABEL_COLUMN)}
        )
        .agg(
            F.array(*map(build_ablation_struct, INPUTS)).alias("inputs"),
            rmse("error").alias("rmse_full"),
        )
        .select(F.inline("inputs"), "rmse_full")
    )


def _metric_aggregates(prediction_col: str, count_col: str = "*") -> list[Column]:
    error = F.col(prediction_col) - F.col(LABEL_COLUMN)
    return [
        F.count(count_col).alias("examples"),
        F.avg(error).alias("bias"),
        rmse(error).alias("rmse"),
        r_squared(error, LABEL_COLUMN).alias("r2"),
        rmse(F.col("t2m") - F.col(LABEL_COLUMN)).alias("baseline_rmse"),
    ]
