"""k-means clustering implemented as iterative aggregations.

Spark ML's ``KMeans`` may leave clusters empty, and its initialization depends on partitioning. This
implementation samples initial centroids by hashing IDs and reinitializes empty clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Centroids = list[list[float]]

_CANDIDATES_PER_CLUSTER = 30
_NUM_INIT_TRIALS = 10


def k_means(
    df: DataFrame,
    id_column: str,
    features: Sequence[Column],
    num_clusters: int,
    seed: int = 0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Cluster rows by finite ``features``, returning ``id``, ``cluster`` and ``squared_distance``.

    Produces ``num_clusters`` non-empty clusters, or one per distinct vector if there are fewer.
    Distances are measured to the mean of the returned cluster. ``tolerance`` is the maximum
    fraction of rows that may be closer to another cluster's mean.
    """
    feature_cols = [f"x{i}" for i in range(len(features))]
    samples = df.select(id_column, *(x.cast("double") for x in features)).toDF(
        "id", *feature_cols
    )
    randomized = samples.orderBy(F.xxhash64(F.lit(seed), "id"), "id").select(
        feature_cols
    )
    candidates = randomized.take(num_clusters * _CANDIDATES_PER_CLUSTER)
    if not candidates:
        return samples.selectExpr("id", "0 AS cluster", "0D AS squared_distance")

    centroids = _init_centroids(
        np.array(candidates), num_clusters, np.random.default_rng(seed)
    )
    prev_centroids = None
    while True:
        assigned = _assign_clusters(samples, centroids, "cluster")
        stats = _summarize_clusters(
            _assign_clusters(assigned, prev_centroids or centroids, "before"),
            feature_cols,
        )
        reassigned_fraction = sum(row.moved for row in stats) / sum(
            row.size for row in stats
        )
        if len(stats) < len(centroids):
            prev_centroids, centroids = None, [centroids[row.cluster] for row in stats]
        elif not any(row.farthest for row in stats):
            prev_centroids = centroids
            break
        elif len(centroids) < num_clusters:
            outlier = (
                assigned.orderBy(F.desc("cluster_distance"), "id")
                .select(feature_cols)
                .first()
            )
            prev_centroids, centroids = None, [*centroids, list(outlier)]
        elif prev_centroids and reassigned_fraction <= tolerance:
            break
        else:
            prev_centroids, centroids = centroids, [row.mean for row in stats]

    # The current centroids are the means of the clusters assigned using the previous centroids.
    cluster_mean = [F.lit(list(values))[F.col("cluster")] for values in zip(*centroids)]
    squared_distance = sum(
        (F.col(name) - mean) ** 2 for name, mean in zip(feature_cols, cluster_mean)
    )
    clustered = _assign_clusters(samples, prev_centroids, "cluster")
    return clustered.select("id", "cluster", squared_distance.alias("squared_distance"))


def _init_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> Centroids:
    """Return the lowest-cost result of several k-means++ initializations on a small sample."""
    trials = []
    for _ in range(_NUM_INIT_TRIALS):
        centroids = [rng.choice(points)]
        sq_distances = ((points - centroids[0]) ** 2).sum(axis=1)
        while len(centroids) < num_clusters and sq_distances.any():
            centroids.append(rng.choice(points, p=sq_distances / sq_distances.sum()))
            sq_distances = np.minimum(
                sq_distances, ((points - centroids[-1]) ** 2).sum(axis=1)
            )
        trials.append((sq_distances.sum(), np.array(centroids).tolist()))
    return min(trials)[1]


def _squared_distance_sql(centroid: list[float]) -> str:
    return " + ".join(
        f"(x{i} - ({x!r}D)) * (x{i} - ({x!r}D))" for i, x in enumerate(centroid)
    )


def _assign_clusters(
    samples: DataFrame, centroids: Centroids, output_col: str
) -> DataFrame:
    """Add the nearest centroid's index (``output_col``) and squared ``<output_col>_distance``."""
    distances = {
        f"_to{n}": F.expr(_squared_distance_sql(centroid))
        for n, centroid in enumerate(centroids)
    }
    min_distance = f"least(_to0, {', '.join(distances)})"
    when_clauses = " ".join(
        f"WHEN {column} THEN {n}" for n, column in enumerate(distances)
    )
    return samples.withColumns(distances).selectExpr(
        *samples.columns,
        f"CASE {min_distance} {when_clauses} END AS {output_col}",
        f"{min_distance} AS {output_col}_distance",
    )


def _summarize_clusters(assigned: DataFrame, feature_cols: list[str]) -> list[Row]:
    """Collect summary statistics for each non-empty cluster, sorted by cluster index."""
    stats = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("cluster") != F.col("before")).alias("moved"),
        F.array(*map(F.avg, feature_cols)).alias("mean"),
        F.max("cluster_distance").alias("farthest"),
    )
    return sorted(stats.collect())
