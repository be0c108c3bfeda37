"""Approximate queries that trade a small, bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from platetrace.operators import similarity, sketches
from platetrace.plans.defaults import output_folder
from platetrace.sinks.tables import write_table
from platetrace.sources.dataset import Dataset


def approx_distinct_plates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct plates per device and day and in total from stored, mergeable sketches."""
    daily_sketches = sketches.daily_plate_sketches(Dataset(spark, data_dir).passages)
    stored_sketches = write_table(
        daily_sketches, f"{output_folder(spark, out_dir)}/plate_sketches"
    )
    return sketches.distinct_plate_estimates(stored_sketches)


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median, 85th and 95th percentile speeds per device and hour of day."""
    return sketches.speed_percentiles(Dataset(spark, data_dir).passages)


def approx_frequent_plates(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find plate values so frequent that they are probably undeclared placeholders."""
    return sketches.frequent_plates(Dataset(spark, data_dir).passages, one_in)


def approx_device_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of plates shared by each pair of devices."""
    return sketches.device_overlap(Dataset(spark, data_dir).passages)


def approx_similar_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of plates seen at similar locations and hours."""
    return similarity.similar_plates(Dataset(spark, data_dir).passages)
