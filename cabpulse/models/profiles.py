"""Cluster zones by their daily demand profile using k-means.

Lloyd's algorithm is initialised by grouping zones by their busiest quarter of the day. Unlike random
initialisation, this is deterministic, and the result is never worse than the initial heuristic. Each iteration
is one aggregation over the zones; only per-cluster summaries are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabpulse.sources.scratch import materialize

NUM_CLUSTERS = 4
_HOURS = range(24)

# Differences between shares within this tolerance are treated as floating-point error.
_SHARE_TOLERANCE = 1e-12


def hourly_profiles(pickups: DataFrame) -> DataFrame:
    """Compute each zone's ``profile`` (its share of pickups in each hour of the day) and ``busiest_quarter``."""
    hourly_counts = pickups.groupBy(
        "location_id", F.hour("pickup_time").alias("hour")
    ).count()
    zone_counts = hourly_counts.groupBy("location_id").agg(
        F.sum("count").alias("trip_count"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("hours"),
    )
    counts = F.transform(
        F.lit(list(_HOURS)),
        lambda hour: F.coalesce(F.try_element_at("hours", hour), F.lit(0)),
    )
    quarter_totals = F.transform(
        F.lit([1, 7, 13, 19]),
        lambda start: F.aggregate(
            F.slice("counts", start, 6), F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ),
    )
    return zone_counts.withColumn("counts", counts).select(
        "location_id",
        "trip_count",
        F.transform("counts", lambda count: count / F.col("trip_count")).alias(
            "profile"
        ),
        (F.array_position(quarter_totals, F.array_max(quarter_totals)) - 1)
        .cast("int")
        .alias("busiest_quarter"),
    )


def _assign_clusters(
    profiles: DataFrame, centroids: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Add the nearest centroid's ``cluster_id`` and the squared ``distance`` to it."""

    def build_candidate(cluster_id: int) -> Column:
        squared_diffs = F.zip_with(
            "profile",
            F.lit(np.array(centroids[cluster_id])),
            lambda a, b: (a - b) * (a - b),
        )
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(
            distance.alias("distance"), F.lit(cluster_id).alias("cluster_id")
        )

    return profiles.withColumn(
        "nearest", F.array_min(F.array(*map(build_candidate, centroids)))
    ).select("*", "nearest.*")


def cluster_zones(pickups: DataFrame) -> DataFrame:
    """Assign zones to four clusters, or fewer only if there are fewer than four distinct profiles."""
    profiles = materialize(hourly_profiles(pickups))
    aggregations = [
        F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias("centre"),
        F.max(F.struct("distance", "profile")).alias("farthest"),
    ]
    assignments = profiles.withColumns(
        {"cluster_id": F.col("busiest_quarter"), "distance": F.lit(0.0)}
    )
    centroids: dict[int, Sequence[float]] = {}
    while True:
        clusters = assignments.groupBy("cluster_id").agg(*aggregations).collect()
        new_centroids = {cluster.cluster_id: cluster.centre for cluster in clusters}
        empty_cluster_ids = set(range(NUM_CLUSTERS)) - set(new_centroids)
        max_distance, farthest_profile = max(
            (cluster.farthest for cluster in clusters), default=(0.0, None)
        )
        if empty_cluster_ids and max_distance > _SHARE_TOLERANCE**2:
            new_centroids[min(empty_cluster_ids)] = farthest_profile
        if new_centroids.keys() == centroids.keys() and all(
            np.allclose(new_centroids[c], centroids[c], 0, _SHARE_TOLERANCE)
            for c in new_centroids
        ):
            return assignments.select(
                "location_id", "trip_count", "cluster_id", "distance"
            )
        centroids = new_centroids
        assignments = _assign_clusters(profiles, centroids)
