"""Model storage. Each save adds a version, so an interrupted save leaves the last model in use."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from isotherm.models.mllib import as_polynomial, as_stages
from isotherm.models.polynomial import Polynomial
from isotherm.models.trees import Forest
from isotherm.sources import filesystem
from isotherm.sources.tables import read_table
from isotherm.sources.versions import VersionedFolder


def save_model(
    spark: SparkSession, model: Polynomial, location: str, **reports: DataFrame
) -> None:
    """Save `model` and its named reports as the latest version at `location`."""
    _commit_version(spark, model_versions(spark, location).next_path(), model, reports)


def export_model(
    spark: SparkSession, model: Polynomial, location: str, **reports: DataFrame
) -> str:
    """Like `save_model`, but also export the model as an MLlib pipeline and return its path."""
    version_path = model_versions(spark, location).next_path()
    as_stages(model).save(f"{version_path}/mllib")
    _commit_version(spark, version_path, model, reports)
    return f"{version_path}/mllib"


def save_stages(
    spark: SparkSession,
    pipeline_model: PipelineModel,
    location: str,
    **reports: DataFrame,
) -> None:
    """Save a fitted MLlib pipeline in the same layout as `export_model`."""
    version_path = model_versions(spark, location).next_path()
    pipeline_model.save(f"{version_path}/mllib")
    _commit_version(spark, version_path, as_polynomial(pipeline_model), reports)


def load_model(
    spark: SparkSession, location: str, version: int | None = None
) -> Polynomial:
    """Load a model from `save_model` output, an unversioned terms table or an MLlib pipeline."""
    versions = model_versions(spark, location)
    version = versions.latest() if version is None else version
    if version is not None:
        location = f"{versions.path(version)}/terms"
    elif filesystem.exists(spark, f"{location}/stages"):
        return as_polynomial(PipelineModel.load(location))
    return Polynomial.from_table(read_table(spark, "model_terms", location))


def load_report(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Load a report saved with the latest model version."""
    return spark.read.parquet(f"{model_versions(spark, location).latest_path()}/{name}")


def model_versions(spark: SparkSession, location: str) -> VersionedFolder:
    return VersionedFolder(spark, location, last_part="terms")


def save_forest(forest: Forest, location: str, metrics: DataFrame) -> None:
    """Save `forest` and its metrics as the latest version at `location`."""
    version_path = _forest_versions(metrics.sparkSession, location).next_path()
    forest.model.save(f"{version_path}/forest")
    metrics.write.parquet(f"{version_path}/metrics")


def load_forest(spark: SparkSession, location: str) -> Forest:
    version_path = _forest_versions(spark, location).latest_path()
    return Forest(RandomForestRegressionModel.load(f"{version_path}/forest"))


def _commit_version(
    spark: SparkSession,
    version_path: str,
    model: Polynomial,
    reports: dict[str, DataFrame],
) -> None:
    """Write the reports and terms. The terms go last because writing them commits the version."""
    for name, df in {**reports, "terms": model.to_table(spark).coalesce(1)}.items():
        df.write.parquet(f"{version_path}/{name}")


def _forest_versions(spark: SparkSession, location: str) -> VersionedFolder:
    return VersionedFolder(spark, location, last_part="metrics")
