"""Cluster communities by mean sentiment using k-means."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.operators import tallies
from threadmood.scaling.scratch import materialize
from threadmood.schemas import MEAN_COLUMNS, SENTIMENTS

# Clustering has converged once every cluster's mean is within this distance of its centroid.
TOLERANCE = 1e-3
_MAX_REFINEMENTS = 100

Point = Sequence[float]


def build_community_profiles(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the three mean sentiment scores per community, dropping rows with any null."""
    totals = tallies.by_community(posts, comments)
    return totals.select(
        "subreddit_name", *tallies.mean_score_columns(SENTIMENTS)
    ).dropna()


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add each profile's ``cluster`` and its ``distance`` to the mean of that cluster.

    Produces ``num_clusters`` non-empty clusters, or one per distinct profile if there are fewer.
    """
    profiles = materialize(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    features = profiles.select(
        array_to_vector(F.array(*MEAN_COLUMNS)).alias("features")
    )
    model = KMeans(k=num_clusters, seed=seed, tol=TOLERANCE).fit(features)
    centroids, means = _refine_centroids(
        profiles,
        [centroid.tolist() for centroid in model.clusterCenters()],
        num_clusters,
    )
    distance = F.sqrt(F.get(_squared_distances(means), "cluster"))
    return profiles.withColumn("cluster", _nearest_centroid(centroids)).withColumn(
        "distance", distance
    )


def _refine_centroids(
    profiles: DataFrame, centroids: list[Point], num_clusters: int
) -> tuple[list[Point], list[Point]]:
    """Return the converged centroids and the actual means of their clusters.

    MLlib may stop early or leave a cluster empty. One pass usually confirms that neither happened.
    """
    profile = F.array(*MEAN_COLUMNS)
    for _ in range(_MAX_REFINEMENTS):
        cluster_stats = profiles.groupBy(
            _nearest_centroid(centroids).alias("cluster")
        ).agg(
            F.array(*map(F.avg, MEAN_COLUMNS)).alias("mean"),
            F.min(profile).alias("least"),
            F.max(profile).alias("greatest"),
        )
        clusters = sorted(cluster_stats.collect())  # one row per non-empty cluster
        means = [cluster.mean for cluster in clusters]
        splittable = next(
            (cluster for cluster in clusters if cluster.least != cluster.greatest), None
        )
        if len(clusters) < num_clusters and splittable:
            other_means = [
                cluster.mean for cluster in clusters if cluster is not splittable
            ]
            centroids = [*other_means, splittable.least, splittable.greatest]
        elif (
            len(clusters) < len(centroids)
            or max(map(math.dist, centroids, means)) > TOLERANCE
        ):
            centroids = means
        else:
            return centroids, means
    raise RuntimeError(f"Clusters did not settle in {_MAX_REFINEMENTS} steps")


def _squared_distances(points: Sequence[Point]) -> Column:
    def squared_distance(point: Point) -> Column:
        return sum(
            (F.col(name) - coordinate) ** 2
            for name, coordinate in zip(MEAN_COLUMNS, point)
        )

    return F.array(*map(squared_distance, points))


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
