"""Neighbourhood typology: k-means clustering of units on their four index scores."""

from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, desc, expr, lit, when

from zoneweave.domain import DIMENSIONS
from zoneweave.operators.units import select_finite_scores
from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.staging import stage


def assign_clusters(index: DataFrame, n_clusters: int = 5, seed: int = 1) -> DataFrame:
    """Return each fully scored unit's mean scores, ``cluster_id`` and centroid ``distance_sq``.

    No cluster is empty as long as there are at least ``n_clusters`` distinct points.
    """
    means = [avg(dimension).alias(dimension) for dimension in DIMENSIONS]
    points = stage(select_finite_scores(index).dropna().groupBy("da_id").agg(*means))
    if points.isEmpty():
        return _with_centroid_distances(points.withColumn("cluster_id", lit(0)))
    features = points.withColumn("features", array_to_vector(array(*DIMENSIONS)))
    k_means = KMeans(
        k=n_clusters, seed=seed, maxIter=30, tol=1e-3, predictionCol="cluster_id"
    )
    model = k_means.fit(features)
    assignments = model.transform(features).drop("features")
    nonempty_clusters = {
        cluster for cluster, size in enumerate(model.summary.clusterSizes) if size
    }
    for empty_cluster in sorted(set(range(n_clusters)) - nonempty_clusters):
        assignments = _reassign_farthest_point(assignments, empty_cluster)
    return _with_centroid_distances(assignments)


def summarize_clusters(assignments: DataFrame) -> DataFrame:
    """Return the unit count and mean scores of each cluster."""
    means = [avg(dimension).alias(f"mean_{dimension}") for dimension in DIMENSIONS]
    return assignments.groupBy("cluster_id").agg(expr("count(*) AS n_units"), *means)


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    distance_expr = " + ".join(
        f"pow({dimension} - mean_{dimension}, 2)" for dimension in DIMENSIONS
    )
    return join_lookup(
        assignments, summarize_clusters(assignments), ["cluster_id"]
    ).selectExpr(*assignments.columns, f"{distance_expr} AS distance_sq")


def _reassign_farthest_point(assignments: DataFrame, cluster_id: int) -> DataFrame:
    """Move the point farthest from its centroid to a cluster that k-means left empty."""
    farthest = (
        _with_centroid_distances(assignments)
        .orderBy(desc("distance_sq"), "da_id")
        .first()
    )
    is_farthest = reduce(
        and_, (col(dimension) == farthest[dimension] for dimension in DIMENSIONS)
    )
    return assignments.withColumn(
        "cluster_id", when(is_farthest, cluster_id).otherwise(col("cluster_id"))
    )
