"""Climate zones: grid points with a similar daily temperature curve."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import utc_hour
from isotherm.models.splits import SEED
from isotherm.operators.history import hourly_temperatures
from isotherm.schemas import POINT_COLUMNS
from isotherm.sources.tables import literal_table
from isotherm.workspace import materialize

ZONES = 4

_HOURS = range(24)
_ATTEMPTS = 10
_PROFILES_PER_TASK = 50_000
_ZONE_SCHEMA = "cluster int, zone int, points bigint, mean_profile array<double>"


def daily_profiles(history: DataFrame) -> DataFrame:
    """Each point's mean temperature at the 24 hours of day; points lacking an hour are left out."""
    by_hour = [F.avg(F.when(F.col("hour") == hour, F.col("t2m"))) for hour in _HOURS]
    return (
        hourly_temperatures(history)
        .withColumn("hour", utc_hour("date_unix"))
        .groupBy(*POINT_COLUMNS)
        .agg(F.array(*by_hour).alias("profile"))
        .filter(F.forall("profile", F.isnotnull))
    )


def climate_zones(
    profiles: DataFrame, zones: int = ZONES
) -> tuple[DataFrame, DataFrame]:
    """Cluster the profiles by k-means into zones numbered from the coldest.

    Returns each point's zone and distance from the zone's mean profile, and those mean profiles.
    """
    # Rounding hides differences that come only from the order in which a mean was summed.
    rounded = F.transform("profile", lambda value: F.round(value, 9))
    clustered, clusters = _cluster_profiles(
        materialize(profiles.withColumn("rounded", rounded)), zones
    )
    clusters.sort(key=lambda row: (math.fsum(row.mean_profile), row.mean_profile))
    numbered = [
        (row.cluster, zone, row.points, row.mean_profile)
        for zone, row in enumerate(clusters, 1)
    ]
    means = literal_table(profiles.sparkSession, numbered, _ZONE_SCHEMA)
    profile = F.col("profile")
    centre = F.col("mean_profile")
    members = clustered.join(F.broadcast(means), "cluster").select(
        *POINT_COLUMNS,
        (sum(profile[hour] for hour in _HOURS) / len(_HOURS)).alias("mean_t2m"),
        "zone",
        F.sqrt(sum((profile[hour] - centre[hour]) ** 2 for hour in _HOURS)).alias(
            "distance"
        ),
    )
    return members, means.drop("cluster")


def _cluster_profiles(profiles: DataFrame, zones: int) -> tuple[DataFrame, list]:
    """The profiles with a `cluster`, and one summary row per cluster; none of them is empty."""
    distinct = profiles.groupBy("rounded").count()
    size = distinct.count()
    if size < 2 or zones < 2:
        clustered = profiles.withColumn("cluster", F.lit(0))
        return clustered, _collect_cluster_summaries(clustered)
    # The seed repeats a clustering only if the rows are laid out alike, whatever the cluster.
    tasks = max(zones, math.ceil(size / _PROFILES_PER_TASK))
    laid_out = distinct.repartition(tasks, F.xxhash64("rounded")).sortWithinPartitions(
        "rounded"
    )
    features = array_to_vector(F.col("rounded"))
    for attempt in range(_ATTEMPTS):
        kmeans = KMeans(
            k=min(zones, size),
            seed=SEED + attempt,
            initMode="random" if attempt else "k-means||",
            maxIter=500,
            tol=1e-9,
            weightCol="count",
            predictionCol="cluster",
        )
        model = kmeans.fit(laid_out.withColumn("features", features))
        clustered = model.transform(profiles.withColumn("features", features))
        if len(clusters := _collect_cluster_summaries(clustered)) == kmeans.getK():
            return clustered, clusters
    raise ArithmeticError(f"k-means left a zone empty in each of {_ATTEMPTS} attempts")


def _collect_cluster_summaries(clustered: DataFrame) -> list:
    mean_profile = F.array(*[F.avg(F.col("profile")[hour]) for hour in _HOURS])
    by_cluster = clustered.groupBy("cluster")
    return by_cluster.agg(
        F.count("*").alias("points"), mean_profile.alias("mean_profile")
    ).collect()
