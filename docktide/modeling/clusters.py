"""Cluster stations by their weekday net-flow profiles."""

from functools import partial
from itertools import cycle

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.aggregates import total
from docktide.functions.clock import HOURS_PER_DAY, is_weekend
from docktide.parallel import run_concurrently
from docktide.plans.flows import valid_trip_legs, net_flow
from docktide.storage.scratch import materialize

MORNING_HOURS = (6, 9)


def weekday_profiles(trips: DataFrame) -> DataFrame:
    """Compute each station's weekday net flow by hour of day, normalized by its total weekday traffic."""
    hour, traffic = F.col("hour"), F.sum("traffic")
    return (
        valid_trip_legs(trips)
        .where(is_weekend(F.col("event_time")) == 0)
        .groupBy("station_id", F.hour("event_time").alias("hour"))
        .agg(F.count("*").alias("traffic"), net_flow().alias("net"))
        .groupBy("station_id")
        .agg(
            traffic.alias("weekday_traffic"),
            (total("net", where=hour.between(*MORNING_HOURS)) / traffic).alias(
                "morning_balance"
            ),
            F.array(
                *[total("net", where=hour == h) / traffic for h in range(HOURS_PER_DAY)]
            ).alias("profile"),
        )
    )


def cluster_station_profiles(
    trips: DataFrame, n_clusters: int = 3, restarts: int = 8, seed: int = 42
) -> DataFrame:
    """Run k-means on the weekday profiles, keeping the best of several restarts.

    Clusters are numbered from 0 by ascending mean morning balance, so cluster 0 holds the stations with the strongest
    net outflow during the morning commute. There are fewer than ``n_clusters`` only if there are fewer distinct
    profiles.
    """
    profiles = materialize(weekday_profiles(trips))
    assigned = _assign_clusters(profiles, n_clusters, restarts, seed)
    mean_profile = F.array(
        *[F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY)]
    )
    centroids = assigned.groupBy("cluster").agg(
        F.avg("morning_balance").alias("morning"), mean_profile.alias("centre")
    )

    cluster_id = F.lit(None).cast("int")
    centroid = F.lit(None).cast("array<double>")
    for rank, row in enumerate(centroids.orderBy("morning", "centre").collect()):
        is_member = F.col("cluster") == row.cluster
        cluster_id = F.when(is_member, rank).otherwise(cluster_id)
        centroid = F.when(is_member, F.lit(row.centre)).otherwise(centroid)
    squared_diffs = F.zip_with(
        "profile", centroid, lambda value, mean: (value - mean) ** 2
    )
    return assigned.select(
        "station_id",
        "weekday_traffic",
        "morning_balance",
        cluster_id.alias("cluster_id"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "centre_distance"
        ),
    )


def _assign_clusters(
    profiles: DataFrame, n_clusters: int, restarts: int, seed: int
) -> DataFrame:
    """Add an arbitrarily numbered ``cluster`` label to ``profiles``.

    Identical profiles are deduplicated into one weighted point, so initialization cannot pick the same centroid twice.
    """
    distinct_profiles = materialize(profiles.groupBy("profile").count())
    n_clusters = min(n_clusters, distinct_profiles.count())
    if n_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features = {"features": array_to_vector("profile")}
    points = distinct_profiles.withColumns(features)
    common_params = {
        "k": n_clusters,
        "maxIter": 100,
        "tol": 1e-6,
        "weightCol": "count",
        "predictionCol": "cluster",
    }
    # k-means|| favours outlier stations with very few rides, so alternate it with random initialization.
    estimators = [
        KMeans(**common_params, initMode=mode, seed=seed + restart)
        for restart, mode in zip(range(restarts), cycle(["k-means||", "random"]))
    ]
    models = run_concurrently(
        profiles.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(profiles.withColumns(features))
