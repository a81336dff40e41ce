"""Weighted k-means for 2D points.

MLlib's k-means ignores weights during initialization, so low-weight outliers can get their own
clusters, and it may leave clusters empty. This version initializes centroids from a coarse weighted
grid, then runs Lloyd's algorithm on all points until each centroid is the mean of its cluster.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    floor,
    greatest,
    lit,
    max_by,
    struct,
)

from cartlake.functions.measures import weighted_mean, weighted_sum
from cartlake.sources.scratch import materialize_with_metric

Point = tuple[float, float]

_GRID_SIZE = 64
_NUM_INIT_RUNS = 12
_GRID_ITERATIONS = 25


def weighted_kmeans(points: DataFrame, k: int, tolerance: float) -> DataFrame:
    """Add ``cluster``, ``hub_x`` and ``hub_y`` to rows with a finite ``x``, ``y`` and ``weight``.

    Each row is assigned to its nearest centroid, which lies within ``tolerance`` of the cluster's
    weighted mean. No cluster is empty; fewer than ``k`` are returned only if there are fewer than
    ``k`` distinct points.
    """
    extent = greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    points, extent = materialize_with_metric(points, extent)
    centroids = (
        _init_centroids(points, k, extent / _GRID_SIZE) if extent else [(0.0, 0.0)]
    )
    while True:
        assignments = _assign_clusters(points, centroids)
        clusters = _summarize_clusters(assignments).collect()
        means = [tuple(cluster.mean) for cluster in sorted(clusters)]
        splittable = [cluster for cluster in clusters if cluster.is_divisible]
        if len(clusters) < k and splittable:
            means.append(
                tuple(max(splittable, key=lambda cluster: cluster.error).farthest)
            )
        elif not clusters or (
            len(clusters) == len(centroids)
            and _max_centroid_shift(centroids, means) <= tolerance
        ):
            return assignments.drop("squared_distance")
        centroids = means


def _max_centroid_shift(
    old_centroids: list[Point], new_centroids: list[Point]
) -> float:
    return max(map(math.dist, old_centroids, new_centroids))


def _assign_clusters(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add each row's nearest centroid and the ``squared_distance`` to it."""
    candidates = [
        struct(
            ((col("x") - x) ** 2 + (col("y") - y) ** 2).alias("squared_distance"),
            lit(cluster_id).alias("cluster"),
            lit(x).alias("hub_x"),
            lit(y).alias("hub_y"),
        )
        for cluster_id, (x, y) in enumerate(centroids)
    ]
    nearest = array_min(array(*candidates))
    return points.withColumn("nearest", nearest).select(*points.columns, "nearest.*")


def _summarize_clusters(assignments: DataFrame) -> DataFrame:
    """Return each cluster's weighted mean, squared error, splittable flag and farthest point."""
    x = col("x")
    y = col("y")
    sq_dist = col("squared_distance")
    return assignments.groupBy("cluster").agg(
        array(weighted_mean(x, "weight"), weighted_mean(y, "weight")).alias("mean"),
        weighted_sum(sq_dist, "weight").alias("error"),
        ((F.min(x) < F.max(x)) | (F.min(y) < F.max(y))).alias("is_divisible"),
        max_by(array(x, y), struct(sq_dist, x, y)).alias("farthest"),
    )


def _init_centroids(points: DataFrame, k: int, cell_size: float) -> list[Point]:
    """Return the best centroids from several k-means++ runs on a grid of at most 66 x 66 cells.

    Coordinates are encoded as complex numbers, so the distance between two points is ``abs(a - b)``.
    """
    cells = points.groupBy(
        floor(col("x") / cell_size), floor(col("y") / cell_size)
    ).agg(weighted_mean("x", "weight"), weighted_mean("y", "weight"), F.sum("weight"))
    *_, x, y, weights = np.array(sorted(cells.collect())).T
    coords = x + 1j * y
    rng = np.random.default_rng(0)

    def compute_costs(centroids: np.ndarray) -> np.ndarray:
        return weights[:, None] * abs(coords[:, None] - centroids) ** 2

    def run_kmeans() -> np.ndarray:
        centroids = np.empty(0, complex)
        sampling_weights = weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.append(
                centroids,
                rng.choice(coords, p=sampling_weights / sampling_weights.sum()),
            )
            sampling_weights = compute_costs(centroids).min(axis=1)
        for _ in range(_GRID_ITERATIONS):
            labels = compute_costs(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (member_weights * coords).sum(axis=1) / member_weights.sum(
                axis=1
            )
        return centroids

    runs = [run_kmeans() for _ in range(_NUM_INIT_RUNS)]
    best_centroids = min(
        runs, key=lambda centroids: compute_costs(centroids).min(axis=1).sum()
    )
    return [
        (float(centroid.real), float(centroid.imag))
        for centroid in np.sort(best_centroids)
    ]
