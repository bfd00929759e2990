"""K-means over weighted vectors, with a repeatable result and no empty cluster."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemill.functions.literals import literal_array

POINTS_PER_TASK = 2_000
MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Clustering:
    """``points`` with ``cluster_id`` and squared ``distance``, and each cluster's mean vector."""

    points: DataFrame
    means: list[list[float]]


def cluster_vectors(points: DataFrame, clusters: int) -> Clustering:
    """Divide rows of ``id, vector, weight`` into clusters. The vectors must all be different.

    There are as many clusters as asked for, or one per point if the points are fewer.
    """
    if clusters < 2:
        raise ValueError("ask for at least two clusters")
    count = points.count()
    points = points.withColumn("features", array_to_vector(F.col("vector")))
    if count <= clusters:
        return compute_cluster_metrics(points.withColumn("cluster_id", F.col("id")))
    # Seeding depends on how the points are laid out, so fix that whatever the cluster's size.
    laid_out = points.repartition(math.ceil(count / POINTS_PER_TASK), "id")
    model = KMeans(
        k=clusters,
        seed=0,
        weightCol="weight",
        predictionCol="cluster_id",
        maxIter=MAX_ITERATIONS,
    ).fit(laid_out.sortWithinPartitions("id"))
    return fill_empty_clusters(
        compute_cluster_metrics(model.transform(points)), clusters
    )


def compute_cluster_metrics(points: DataFrame) -> Clustering:
    """Number the clusters in use from 0, and measure each point against its cluster's mean."""
    mean = Summarizer.mean(F.col("features"), F.col("weight")).alias("mean")
    found = (
        points.groupBy("cluster_id").agg(mean, F.min("id").alias("first_id")).collect()
    )
    found.sort(key=lambda cluster: cluster.first_id)
    means = [cluster.mean.toArray().tolist() for cluster in found]
    in_use = literal_array((cluster.cluster_id for cluster in found), "bigint")
    number = F.array_position(in_use, F.col("cluster_id")).cast("int") - 1
    squares = "zip_with(vector, mean, (x, m) -> (x - m) * (x - m))"
    measured = (
        points.withColumn("cluster_id", number)
        .withColumn("mean", F.get(literal_array(means, "array<double>"), "cluster_id"))
        .withColumn(
            "distance", F.expr(f"aggregate({squares}, 0D, (total, x) -> total + x)")
        )
        .drop("mean")
    )
    return Clustering(measured, means)


def fill_empty_clusters(clustering: Clustering, clusters: int) -> Clustering:
    """K-means can end with fewer clusters than asked for; the farthest points found new ones."""
    while len(clustering.means) < clusters:
        farthest = clustering.points.selectExpr("max(struct(distance, id)).id").first()[
            0
        ]
        moved = F.expr(f"IF(id = {farthest}, {len(clustering.means)}, cluster_id)")
        clustering = compute_cluster_metrics(
            clustering.points.withColumn("cluster_id", moved)
        )
    return clustering
