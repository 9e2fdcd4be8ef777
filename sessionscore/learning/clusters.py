"""Cluster products into interest areas with k-means on their normalized vectors."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.vectors import array_literal, squared_distance, vector_mean
from sessionscore.operators.catalogue import (
    DIRECTION_COLUMNS,
    normalize_vectors,
    vector_width,
)
from sessionscore.operators.skew import lookup_join
from sessionscore.sources.scratch import materialize

NUM_CLUSTERS = 20

# Clustering has converged if reassigning all products reduces the cost by at most this fraction.
MAX_GAIN = 0.005

_POINTS_PER_TASK = 10_000
_MAX_ATTEMPTS = 8


def _with_centroid_distances(assignments: DataFrame, dim: int) -> DataFrame:
    """Return each point's ``cluster_id`` and squared distances to its own and nearest centroids."""
    clusters = (
        assignments.groupBy("cluster")
        .agg(F.min("first_word"), vector_mean("vector", dim, "copies"))
        .collect()
    )
    labels, cluster_ids, centroids = map(list, zip(*clusters))
    cluster_pos = F.array_position(F.lit(labels), F.col("cluster")).cast("int")
    distances = F.transform(
        array_literal(centroids, 2),
        lambda centroid: squared_distance(centroid, "vector"),
    )
    return assignments.withColumn("to_each", distances).select(
        *DIRECTION_COLUMNS,
        "copies",
        F.element_at(F.lit(cluster_ids), cluster_pos).alias("cluster_id"),
        F.element_at("to_each", cluster_pos).alias("distance"),
        F.array_min("to_each").alias("least_distance"),
    )


def _fit_kmeans(points: DataFrame, num_points: int, k: int) -> DataFrame:
    """Fit k-means and return the ``cluster_id`` and ``distance`` of each direction.

    MLlib may stop early or leave a cluster empty, so the result is validated and such a run is
    retried with a different initialization and a tighter tolerance.
    """
    dim = vector_width(points)
    # Initialization samples per partition. Repartition and sort so it depends only on the data.
    points = (
        points.repartition(math.ceil(num_points / _POINTS_PER_TASK), "first_word")
        .sortWithinPartitions("first_word")
        .withColumn("features", array_to_vector("vector"))
    )
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            weightCol="copies",
            predictionCol="cluster",
            k=k,
            initSteps=2 + attempt,
            tol=0.01 / 10**attempt,
            maxIter=200,
            seed=attempt,
        )
        assignments = materialize(
            _with_centroid_distances(kmeans.fit(points).transform(points), dim),
            "clusters",
        )
        num_clusters, cost, reassigned_cost = assignments.agg(
            F.count_distinct("cluster_id"),
            F.sum(F.col("distance") * F.col("copies")),
            F.sum(F.col("least_distance") * F.col("copies")),
        ).first()
        if num_clusters == k and cost - reassigned_cost <= MAX_GAIN * cost:
            return assignments
    raise RuntimeError(
        f"k-means found no {k} stable clusters in {_MAX_ATTEMPTS} attempts"
    )


def product_clusters(vectors: DataFrame, k: int = NUM_CLUSTERS) -> DataFrame:
    """Return each product's cluster and its squared distance to the centroid.

    A cluster's ID is its minimum ``word``. Products with the same direction are clustered as one
    weighted point. With at most ``k`` directions, each forms a cluster. Zero vectors are excluded.
    """
    products = normalize_vectors(vectors)
    directions = products.groupBy(*DIRECTION_COLUMNS).agg(
        F.min_by("vector", "word").alias("vector"),
        F.min("word").alias("first_word"),
        F.count("*").alias("copies"),
    )
    points = materialize(directions, "directions")
    num_points = points.count()
    if num_points > k:
        assignments = _fit_kmeans(points, num_points, k)
    else:
        assignments = points.withColumns(
            {"cluster_id": F.col("first_word"), "distance": F.lit(0.0)}
        )
    assignments = assignments.select(*DIRECTION_COLUMNS, "cluster_id", "distance")
    return lookup_join(products, assignments, DIRECTION_COLUMNS).select(
        "word", "cluster_id", "distance"
    )
