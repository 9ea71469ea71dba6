"""The forecast model as an MLlib pipeline, for exchanging models with other Spark applications."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    PolynomialExpansion,
    StandardScaler,
    StandardScalerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame

from isotherm.models.polynomial import Factors, Polynomial, Term, polynomial_terms
from isotherm.models.regression import Penalty
from isotherm.operators.features import INPUTS
from isotherm.schemas import LABEL_COLUMN, WIRE_NAMES


def fit_stages(
    examples: DataFrame,
    inputs: Sequence[str] = INPUTS,
    degree: int = 2,
    penalty: Penalty = Penalty(),
) -> PipelineModel:
    """Fit the same model as `regression.fit_polynomial` using MLlib, which needs more scans."""
    stages = [
        VectorAssembler(inputCols=list(inputs), outputCol="inputs"),
        PolynomialExpansion(degree=degree, inputCol="inputs", outputCol="terms"),
        StandardScaler(withMean=False, inputCol="terms", outputCol="scaled_terms"),
        LinearRegression(
            featuresCol="scaled_terms",
            labelCol=LABEL_COLUMN,
            regParam=penalty.reg_param,
            elasticNetParam=penalty.elastic_net,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def as_stages(model: Polynomial) -> PipelineModel:
    """Convert `model` to an equivalent `PipelineModel` that any Spark application can apply."""
    inputs = sorted(model.inputs or ["t2m"], key=[*INPUTS, *model.inputs].index)
    degree = max(1, *(len(term.factors) for term in model.terms))

    def sort_factors(factors: Factors) -> Factors:
        return tuple(sorted(factors, key=inputs.index))

    weights = defaultdict(float)
    for factors, weight in model.weights.items():
        weights[sort_factors(factors)] += weight
    std_devs = {
        sort_factors(term.factors): term.std_dev for term in model.terms if term.std_dev
    }
    scales = {
        factors: std_devs.get(factors, 0.0)
        for factors in polynomial_terms(inputs, degree)
    }
    coefficients = Vectors.dense(
        [weights[factors] * scale for factors, scale in scales.items()]
    )

    # PySpark can only fit or load these two models, so construct them through their JVM classes.
    scaler = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.feature.StandardScalerModel",
        "scaler",
        Vectors.dense(list(scales.values())),
        Vectors.zeros(len(scales)),
    )
    regression = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.regression.LinearRegressionModel",
        "linear",
        coefficients,
        weights[()],
    )
    return PipelineModel(
        [
            VectorAssembler(inputCols=inputs, outputCol="inputs"),
            PolynomialExpansion(degree=degree, inputCol="inputs", outputCol="terms"),
            StandardScalerModel(scaler)
            .setInputCol("terms")
            .setOutputCol("scaled_terms"),
            LinearRegressionModel(regression).setFeaturesCol("scaled_terms"),
        ]
    )


def as_polynomial(pipeline_model: PipelineModel) -> Polynomial:
    """Convert a fitted assembler, expansion, scaler and regression pipeline to a `Polynomial`.

    Accepts either the internal or the wire-format name of `t2m`.
    """
    assembler, expander, scaler, regression = pipeline_model.stages
    internal_names = {wire_name: name for name, wire_name in WIRE_NAMES.items()}
    terms = polynomial_terms(
        [internal_names.get(name, name) for name in assembler.getInputCols()],
        expander.getDegree(),
    )
    scales = (
        scaler.std.toArray().tolist() if scaler.getWithStd() else [1.0] * len(terms)
    )
    feature_terms = list(
        map(Term, terms, scales, regression.coefficients.toArray().tolist())
    )
    intercept = regression.intercept
    if scaler.getWithMean():
        means = dict(zip(terms, scaler.mean.toArray().tolist()))
        intercept -= sum(
            weight * means[factors]
            for factors, weight in Polynomial(feature_terms).weights.items()
        )
    return Polynomial((Term((), 1.0, intercept), *feature_terms))
