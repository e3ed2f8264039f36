"""Cluster IPs by their distribution of actions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.operators.events import filter_action, filter_not_null, is_action
from doorward.schemas import ACTIONS, Schema
from doorward.session import pin
from doorward.sources.catalog import create_literal_dataframe

SHARE_COLUMN_ACTIONS = dict(
    zip(("ok_share", "fail_share", "connect_share", "scan_share"), ACTIONS, strict=True)
)
CENTROID_SCHEMA: Schema = {
    "cluster": "int",
    **dict.fromkeys(SHARE_COLUMN_ACTIONS, "double"),
}

Centroids = list[list[float]]


def compute_action_shares(events: DataFrame) -> DataFrame:
    """Compute the relative frequency of each known action per IP."""
    return (
        filter_not_null(filter_action(events, *ACTIONS), "ip")
        .groupBy("ip")
        .agg(
            *[
                (F.count_if(is_action(action)) / F.count("*")).alias(name)
                for name, action in SHARE_COLUMN_ACTIONS.items()
            ]
        )
    )


def fit_centroids(shares: DataFrame, k: int = 5, n_init: int = 3) -> Centroids:
    """Return up to ``k`` centroids from the lowest-cost of ``n_init`` k-means runs.

    Many IPs have identical action shares, so feature vectors are deduplicated and weighted by count.
    """
    points = pin(
        shares.groupBy(*SHARE_COLUMN_ACTIONS)
        .count()
        .select(
            array_to_vector(F.array(*SHARE_COLUMN_ACTIONS)).alias("features"), "count"
        )
    )
    sample = points.head(k + 1)
    if len(sample) <= k:
        return sorted(point.features.tolist() for point in sample)
    models = [
        KMeans(k=k, weightCol="count", seed=seed, maxIter=100, tol=1e-3).fit(points)
        for seed in range(n_init)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def centroids_to_dataframe(spark: SparkSession, centroids: Centroids) -> DataFrame:
    return create_literal_dataframe(
        spark,
        [(cluster, *centroid) for cluster, centroid in enumerate(centroids)],
        CENTROID_SCHEMA,
    )


def with_cluster(shares: DataFrame, centroids: Centroids) -> DataFrame:
    """Add ``cluster``: the index of the nearest centroid."""
    distances = F.array(
        *[
            sum(
                (F.col(name) - value) ** 2
                for name, value in zip(SHARE_COLUMN_ACTIONS, centroid)
            )
            for centroid in centroids
        ]
    ).cast("array<double>")
    return shares.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
