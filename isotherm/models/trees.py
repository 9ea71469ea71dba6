"""Random forest challenger to the polynomial model."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.models.splits import SEED
from isotherm.schemas import LABEL_COLUMN, LAG_COLUMNS

# Trees cannot extrapolate, so exclude features that increase monotonically with the date.
_RECURRING_INPUTS = (
    "wind_speed",
    "ssrd",
    "tcc",
    "sine_day",
    "cosine_day",
    "time_of_day",
    "longitude",
)


@dataclass(frozen=True)
class Forest:
    """Random forest trained on the next-hour temperature change.

    The change is more stationary than the absolute temperature.
    """

    model: RandomForestRegressionModel

    @classmethod
    def fit(
        cls, examples: DataFrame, num_trees: int = 16, max_depth: int = 7
    ) -> "Forest":
        regressor = RandomForestRegressor(
            labelCol="change",
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            seed=SEED,
        )
        labelled = _with_features(examples).withColumn(
            "change", F.col(LABEL_COLUMN) - F.col("t2m")
        )
        return cls(regressor.fit(labelled))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column with the temperature forecast one hour ahead."""
        changes = self.model.transform(_with_features(df)).drop("features")
        return changes.withColumn("prediction", F.col("t2m") + F.col("prediction"))


def _with_features(df: DataFrame) -> DataFrame:
    lag_diffs = [
        F.col(newer) - F.col(older) for newer, older in pairwise(("t2m", *LAG_COLUMNS))
    ]
    return df.withColumn(
        "features", array_to_vector(F.array(*lag_diffs, *_RECURRING_INPUTS))
    )
