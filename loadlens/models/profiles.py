"""K-means clustering of latency profiles: the breakdown of request time by server stage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, col, max_by

from loadlens.execution import run_concurrently
from loadlens.reports.figures import LOG_KEY, SERVER_STAGES

SHARE_COLUMNS = tuple(f"{stage}_share" for stage in SERVER_STAGES)

Centroid = Sequence[float]

_SEEDS = (1, 2, 3)


def stage_time_profiles(metrics: DataFrame) -> DataFrame:
    """Normalize each complete report's five server stage durations to shares of their total."""
    stages = [col(f"{stage}_us").cast("double") for stage in SERVER_STAGES]
    total = sum(stages)
    shares = (
        (stage / total).alias(name)
        for stage, name in zip(stages, SHARE_COLUMNS, strict=True)
    )
    return metrics.filter(total > 0).select(*LOG_KEY, *shares)


def fit_centroids(profiles: DataFrame, num_clusters: int) -> list[Centroid]:
    """Return the sorted centroids of the best k-means restart, at most one per distinct profile."""
    if num_clusters < 2:
        raise ValueError(f"at least two clusters are needed, not {num_clusters}")
    points = profiles.select(array(*SHARE_COLUMNS).alias("features"))
    distinct_points = points.distinct().limit(num_clusters + 1).collect()
    if len(distinct_points) <= num_clusters:
        return sorted(row.features for row in distinct_points)

    vectors = points.withColumn("features", array_to_vector(col("features")))
    estimators = (KMeans(k=num_clusters, seed=seed, maxIter=100) for seed in _SEEDS)
    models = run_concurrently(
        *(partial(estimator.fit, vectors) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    sizes = best_model.summary.clusterSizes
    centroids = [
        centroid.tolist()
        for centroid, size in zip(best_model.clusterCenters(), sizes)
        if size
    ]
    # Sampling can miss a rare profile and leave a cluster empty; reseed it with the farthest point.
    while len(centroids) < num_clusters:
        distance = array_min(_squared_distances(centroids))
        centroids.append(
            profiles.agg(max_by(array(*SHARE_COLUMNS), distance)).first()[0]
        )
    return sorted(centroids)


def centroids_to_df(spark: SparkSession, centroids: Sequence[Centroid]) -> DataFrame:
    """Convert the centroids to a DataFrame with one row per ``cluster``."""
    schema = pa.schema(
        {"cluster": pa.int32(), **dict.fromkeys(SHARE_COLUMNS, pa.float64())}
    )
    rows = [
        dict(zip(schema.names, (index, *centroid)))
        for index, centroid in enumerate(centroids)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)


def assign_clusters(profiles: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the index of each profile's nearest centroid as ``cluster``."""
    distances = _squared_distances(centroids)
    nearest_index = array_position(distances, array_min(distances)) - 1
    return profiles.withColumn("cluster", nearest_index.cast("int"))


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    def squared_distance_to(centroid: Centroid) -> Column:
        return sum(
            (col(name) - share) ** 2
            for name, share in zip(SHARE_COLUMNS, centroid, strict=True)
        )

    return array(*map(squared_distance_to, centroids)).cast("array<double>")
