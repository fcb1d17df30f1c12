"""Clustering of zones by their hourly pickup distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    broadcast,
    col,
    collect_list,
    count_distinct,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from tripflow.storage.scratch import checkpoint

_MAX_INIT_ATTEMPTS = 20


def cluster_zones_by_profile(
    trips: DataFrame,
    num_clusters: int = 4,
    seed: int = 42,
    num_partitions: int = 4,
    max_steps: int = 1000,
) -> DataFrame:
    """Return each pickup zone's ``cluster_id`` and distance to its centroid, using weighted k-means.

    A zone's profile is its fraction of trips in each of the 24 pickup hours, and its weight is its trip count.
    Clusters are numbered from 1 by their lowest zone id. Their count is capped at the number of distinct profiles.

    Initial centroids are sampled, so reproducible results require the same ``seed`` and ``num_partitions``; increase
    the latter for millions of zones. Raises RuntimeError if k-means does not converge within ``max_steps``.
    """
    zones_df = checkpoint(_hourly_profiles(trips))
    zone_count, profile_count = zones_df.agg(
        F.count("*"), count_distinct("profile")
    ).first()
    num_clusters = min(num_clusters, profile_count)
    if num_clusters < 2:
        assigned_df = zones_df.withColumn("cluster", lit(0))
    else:
        sorted_df = zones_df.repartition(
            num_partitions, "location_id"
        ).sortWithinPartitions("location_id")
        features_df = checkpoint(
            sorted_df.withColumn("features", array_to_vector("profile"))
        )
        assigned_df = _run_kmeans(features_df, num_clusters, seed, max_steps)

    trips_by_hour = (F.sum(col("profile")[hour] * col("trips")) for hour in range(24))
    centroids_df = assigned_df.groupBy("cluster").agg(
        array(*(count / F.sum("trips") for count in trips_by_hour)).alias("centre"),
        F.min("location_id").alias("lowest_zone"),
    )
    min_zone_ids = centroids_df.agg(sort_array(collect_list("lowest_zone"))).scalar()
    return assigned_df.join(broadcast(centroids_df), "cluster").select(
        "location_id",
        "trips",
        array_position(min_zone_ids, col("lowest_zone")).alias("cluster_id"),
        _euclidean_distance("profile", "centre").alias("centre_distance"),
    )


def _hourly_profiles(trips: DataFrame) -> DataFrame:
    hourly_df = trips.groupBy(
        col("pulocationid").alias("location_id"), "pickup_hour"
    ).count()
    zones_df = hourly_df.groupBy("location_id").agg(
        F.sum("count").alias("trips"),
        map_from_entries(collect_list(struct("pickup_hour", "count"))).alias("by_hour"),
    )
    hourly_fractions = transform(
        sequence(lit(0), lit(23)),
        lambda hour: zeroifnull(col("by_hour")[hour]) / col("trips"),
    )
    return zones_df.select("location_id", "trips", hourly_fractions.alias("profile"))


def _run_kmeans(
    zones_df: DataFrame, num_clusters: int, seed: int, max_steps: int
) -> DataFrame:
    """Run k-means to convergence. In the rare case of an empty cluster, retry with a new seed and more init steps."""
    kmeans = KMeans(
        k=num_clusters,
        weightCol="trips",
        predictionCol="cluster",
        tol=1e-12,
        maxIter=max_steps + 1,
    )
    for attempt in range(_MAX_INIT_ATTEMPTS):
        kmeans.setParams(seed=seed + attempt, initSteps=2 + attempt)
        model = kmeans.fit(zones_df)
        if model.summary.numIter > max_steps:
            raise RuntimeError(f"The clusters did not settle within {max_steps} steps")
        assigned_df = checkpoint(model.transform(zones_df).drop("features"))
        if assigned_df.select("cluster").distinct().count() == num_clusters:
            return assigned_df
    raise RuntimeError(
        f"Found no {num_clusters} non-empty clusters in {_MAX_INIT_ATTEMPTS} starts"
    )


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = zip_with(left_col, right_col, lambda a, b: (a - b) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
