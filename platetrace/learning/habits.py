"""Cluster vehicles by their hourly driving profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.operators.tracks import track_points
from platetrace.scale.parallelism import run_concurrently
from platetrace.scale.ranking import with_global_rank
from platetrace.scale.scratch import materialize

_HOURS = range(24)
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-3


def build_hourly_profiles(passages: DataFrame, min_points: int = 20) -> DataFrame:
    """Return ``plate, points, busiest_hour, profile`` for plates with at least ``min_points``.

    ``profile`` holds the fraction of the plate's track points in each hour of the day.
    """
    counts = F.array(*(F.count_if(F.col("hour") == hour) for hour in _HOURS))
    busiest_hour = F.array_position("counts", F.array_max("counts")) - 1
    return (
        track_points(passages)
        .withColumn("hour", F.hour("pass_time"))
        .groupBy("plate")
        .agg(F.count("*").alias("points"), counts.alias("counts"))
        .filter(F.col("points") >= min_points)
        .select(
            "plate",
            "points",
            busiest_hour.cast("int").alias("busiest_hour"),
            F.transform("counts", lambda count: count / F.col("points")).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 6, restarts: int = 6
) -> DataFrame:
    """Add ``cluster_no`` from the best k-means restart. Identical profiles share a cluster."""
    profiles = materialize(profiles, "profiles")
    distinct = materialize(profiles.groupBy("profile").count(), "distinct-profiles")
    if distinct.count() <= clusters:
        ranked = with_global_rank(distinct.select("profile"), ["profile"], "place")
        cluster_no = (F.col("place") - 1).cast("int").alias("cluster_no")
        return profiles.join(ranked.select("profile", cluster_no), "profile")

    fit_tasks = (
        partial(_fit_kmeans, distinct, clusters, seed) for seed in range(restarts)
    )
    model = min(
        run_concurrently(profiles.sparkSession, *fit_tasks), key=_model_selection_key
    )
    return model.transform(_with_features(profiles)).drop("features")


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return ``cluster_no, plates, mean_profile`` for each cluster."""
    mean_profile = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    return clustered.groupBy("cluster_no").agg(
        F.count("*").alias("plates"), mean_profile.alias("mean_profile")
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector("profile"))


def _fit_kmeans(distinct: DataFrame, clusters: int, seed: int) -> KMeansModel:
    estimator = KMeans(
        k=clusters,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        weightCol="count",
        predictionCol="cluster_no",
    )
    return estimator.fit(_with_features(distinct))


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, breaking ties by lowest training cost."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
