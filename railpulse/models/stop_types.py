"""Cluster stops by their distribution of early, on-time and late arrivals."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
)

from railpulse.functions.delays import punctuality_conditions
from railpulse.operators.filters import filter_not_null
from railpulse.scratch import materialize

Profile = list[float]

NUM_CLUSTERS = 4
MIN_STOP_DELAYS = 5
STOPS_PER_TASK = 100_000
SEED = 1

# Maps each share column to its punctuality band, ordered from early to major delay.
SHARE_COLUMNS = {
    "early_share": "early",
    "on_time_share": "on_time",
    "minor_share": "minor_delay",
    "major_share": "major_delay",
}


def stop_delay_clusters(trips: DataFrame, k: int = NUM_CLUSTERS) -> DataFrame:
    """Return each stop's delay profile and k-means cluster, with ids in order of lateness."""
    conditions = punctuality_conditions(col("arrival_delay"))
    shares = [
        (count_if(conditions[band]) / count("*")).alias(name)
        for name, band in SHARE_COLUMNS.items()
    ]
    profiles_df = (
        filter_not_null(trips, "stop_id", "arrival_delay")
        .groupBy("stop_id")
        .agg(count("*").alias("delays"), *shares)
        .filter(col("delays") >= MIN_STOP_DELAYS)
    )
    profiles_df = materialize(profiles_df.drop("delays"), "profiles")
    centroids = sorted(_fit_centroids(profiles_df, k), key=_lateness_score)
    return profiles_df.withColumn(
        "cluster_id", _nearest_centroid(centroids)["id"] if centroids else lit(0)
    )


def _lateness_score(profile: Profile) -> float:
    return sum(band_index * share for band_index, share in enumerate(profile))


def _fit_centroids(profiles_df: DataFrame, k: int) -> list[Profile]:
    """Fit min(k, number of distinct profiles) centroids, leaving no cluster empty."""
    num_stops = profiles_df.count()
    if num_stops == 0:
        return []
    # Seeded sampling depends on row order, so materialize a fixed one for reruns and task retries.
    num_partitions = 1 + num_stops // STOPS_PER_TASK
    sorted_df = profiles_df.repartition(num_partitions, "stop_id").sortWithinPartitions(
        "stop_id"
    )
    features = array_to_vector(array(*SHARE_COLUMNS)).alias("features")
    features_df = materialize(sorted_df, "points").select(features)
    centroids = [
        centroid.tolist()
        for centroid in KMeans(k=k, seed=SEED).fit(features_df).clusterCenters()
    ]
    # K-means may leave a cluster empty. Reseed it with the profile farthest from its centroid.
    while True:
        assigned_df = profiles_df.select(
            _nearest_centroid(centroids).alias("fit"),
            array(*SHARE_COLUMNS).alias("profile"),
        )
        used_ids, farthest = assigned_df.agg(
            collect_set("fit.id"), F.max(struct("fit.distance", "profile"))
        ).first()
        centroids = [centroids[i] for i in sorted(used_ids)]
        if len(centroids) == k or farthest.distance == 0:
            return centroids
        centroids.append(farthest.profile)


def _nearest_centroid(centroids: list[Profile]) -> Column:
    """Return a struct with the squared `distance` to a stop's nearest centroid and its `id`."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        distance = sum(
            (col(name) - share) ** 2 for name, share in zip(SHARE_COLUMNS, centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(cluster_id).alias("id"))
        )
    return array_min(array(*candidates))
