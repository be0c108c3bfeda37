"""Individual steps of the main job, each run over the full log so its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platetrace.functions import text
from platetrace.intervals import Interval, TimestampLike
from platetrace.operators import detection, hops, passages, state
from platetrace.plans.defaults import INTERVAL_END, PERIOD_BEGIN
from platetrace.sources.dataset import Dataset


def filter_ingest_interval(
    spark: SparkSession,
    data_dir: str,
    begin: TimestampLike = PERIOD_BEGIN,
    end: TimestampLike = INTERVAL_END,
) -> DataFrame:
    """Return the raw passages that one run of the main job reads."""
    passages_df = Dataset(spark, data_dir).passages
    return passages.filter_ingest_interval(passages_df, Interval.of(begin, end))


def filter_nonzero_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw passages whose speed is not marked as unmeasured."""
    return passages.filter_nonzero_speed(Dataset(spark, data_dir).passages)


def filter_valid_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw passages whose plate was read successfully."""
    return passages.filter_valid_plates(Dataset(spark, data_dir).passages)


def device_minute_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable passage with the flow cell row key for its device and minute."""
    row_key = text.device_minute_key(F.col("device_id"), F.col("pass_time"))
    usable_df = passages.filter_usable_passages(Dataset(spark, data_dir).passages)
    return usable_df.select("plate", "pass_time", "device_id", row_key.alias("row_key"))


def read_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sightings from the stored plate state."""
    return Dataset(spark, data_dir).last_seen


def last_seen_per_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's last sighting in the log and its sighting count."""
    return state.last_seen_per_plate(Dataset(spark, data_dir).passages)


def previous_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sighting with the previous one in arrival order."""
    return hops.previous_sighting(Dataset(spark, data_dir).passages)


def hops_from_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's hops between devices, starting from its stored sighting."""
    dataset = Dataset(spark, data_dir)
    return hops.hops_from_state(dataset.passages, dataset.last_seen)


def hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hop with its Manhattan distance."""
    return hops.hop_distance(
        hops_from_state(spark, data_dir), Dataset(spark, data_dir).locations
    )


def attach_device_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hop with the names of both devices."""
    names_df = Dataset(spark, data_dir).names
    return detection.attach_device_names(hops_from_state(spark, data_dir), names_df)


def filter_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hops that exceed both the speed and distance thresholds for a single vehicle."""
    dataset = Dataset(spark, data_dir)
    return detection.find_impossible_hops(
        dataset.passages, dataset.locations, dataset.last_seen
    )
