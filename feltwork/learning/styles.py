"""Cluster players by playing style."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, col

from feltwork.operators.tendencies import STYLE_FEATURES
from feltwork.schemas import DOUBLE, INT, build_schema
from feltwork.sources.tables import read_table, create_local_df, write_table

Centroids = Sequence[Sequence[float]]

CENTROIDS_SCHEMA = build_schema(cluster=INT, **dict.fromkeys(STYLE_FEATURES, DOUBLE))


def fit(features: DataFrame, k: int = 4, n_init: int = 2) -> Centroids:
    """Return the ``k`` centroids from the best of ``n_init`` k-means runs, tightest playing style first."""
    distinct_points = features.select(*STYLE_FEATURES).distinct().limit(k + 1).collect()
    if len(distinct_points) <= k:
        return sorted(map(tuple, distinct_points))
    vectors = features.select(array_to_vector(array(*STYLE_FEATURES)).alias("features"))
    models = (
        KMeans(k=k, seed=seed, maxIter=200, tol=1e-4).fit(vectors)
        for seed in range(n_init)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(tuple(centroid.tolist()) for centroid in best_model.clusterCenters())


def assign_clusters(features: DataFrame, centroids: Centroids) -> DataFrame:
    """Add ``cluster``, the index of the nearest centroid."""
    distances = array(
        *(
            sum(
                (col(name) - value) ** 2
                for name, value in zip(STYLE_FEATURES, centroid)
            )
            for centroid in centroids
        )
    )
    distances = distances.cast("array<double>")
    return features.withColumn(
        "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def save(spark: SparkSession, centroids: Centroids, path: str) -> None:
    """Overwrite the table at ``path`` with one row per centroid."""
    write_table(
        create_local_df(
            spark,
            [(cluster, *centroid) for cluster, centroid in enumerate(centroids)],
            CENTROIDS_SCHEMA,
        ),
        path,
    )


def load(spark: SparkSession, path: str) -> Centroids:
    """Load the centroids written by ``save``."""
    return [
        tuple(row[1:])
        for row in sorted(read_table(spark, path, CENTROIDS_SCHEMA).collect())
    ]
