"""Queries that train models on historical data and compare predictions with held-out actuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platetrace.intervals import TimestampLike, to_utc
from platetrace.learning import clone_classifier, flow_forecast, habits
from platetrace.learning.next_device import next_device_model
from platetrace.learning.travel_time import TravelTimeModel
from platetrace.operators import tracks
from platetrace.plans.defaults import HELD_OUT_DAY, REVIEW_CUTOFF, output_folder
from platetrace.scale.scratch import materialize
from platetrace.sinks.tables import write_table
from platetrace.sources.dataset import Dataset


def forecast_hourly_flow(
    spark: SparkSession, data_dir: str, day: TimestampLike = HELD_OUT_DAY
) -> DataFrame:
    """Return the forecast and actual hourly vehicle counts per device for ``day``."""
    passages = Dataset(spark, data_dir).passages
    forecast = flow_forecast.forecast_hourly_flow(passages, day)
    return flow_forecast.with_actual_counts(forecast, passages, to_utc(day))


def classify_cloned_plates(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = REVIEW_CUTOFF
) -> DataFrame:
    """Score each plate's likelihood of being cloned, using officers' verdicts as labels."""
    data = Dataset(spark, data_dir)
    features = clone_classifier.build_plate_features(data.passages, data.locations)
    labels = clone_classifier.build_plate_labels(data.reviews, cutoff)
    return clone_classifier.score_plates(features, labels)


def predict_travel_time(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = HELD_OUT_DAY
) -> DataFrame:
    """Return the predicted and actual duration of each leg starting at or after ``cutoff``."""
    legs = materialize(tracks.legs(Dataset(spark, data_dir).passages), "legs")
    cutoff_time = F.lit(to_utc(cutoff))
    model = TravelTimeModel.fit(legs.filter(F.col("to_time") < cutoff_time))
    test_legs = legs.filter(F.col("from_time") >= cutoff_time).drop("to_time")
    return model.predict(test_legs.withColumnRenamed("duration_s", "actual_s"))


def predict_next_device(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = HELD_OUT_DAY
) -> DataFrame:
    """Predict the next device from the previous two and measure accuracy from ``cutoff`` on."""
    return next_device_model(Dataset(spark, data_dir).passages, cutoff)


def cluster_plate_habits(
    spark: SparkSession, data_dir: str, clusters: int = 6, out_dir: str | None = None
) -> DataFrame:
    """Cluster plates by hourly activity and write each cluster's mean profile to ``habits``."""
    profiles = habits.build_hourly_profiles(Dataset(spark, data_dir).passages)
    clustered = habits.cluster_profiles(profiles, clusters)
    write_table(
        habits.summarize_clusters(clustered), f"{output_folder(spark, out_dir)}/habits"
    )
    return clustered.select("plate", "points", "busiest_hour", "cluster_no")
