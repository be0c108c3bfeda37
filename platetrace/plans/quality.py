"""Data quality queries for reads, devices and device files."""

from pyspark.sql import DataFrame, SparkSession

from platetrace.operators import health, network, reads, routes, tracks
from platetrace.sources.dataset import Dataset


def collapse_repeated_reads(
    spark: SparkSession, data_dir: str, max_gap_s: int = 5
) -> DataFrame:
    """Collapse duplicate and double-triggered reads into one row per actual passage."""
    return reads.collapse_repeated_reads(Dataset(spark, data_dir).passages, max_gap_s)


def plate_misread_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rarely seen plates to common plates that differ by one character."""
    return reads.plate_misread_candidates(Dataset(spark, data_dir).passages)


def device_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unread plates, invalid times, missing speeds and duplicates per device and day."""
    return health.device_quality_report(Dataset(spark, data_dir).passages)


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingest lag per device, to choose lateness thresholds and detect clock skew."""
    return health.ingest_lag_profile(Dataset(spark, data_dir).passages)


def device_silences(
    spark: SparkSession, data_dir: str, longer_than_s: int = 7200
) -> DataFrame:
    """Find periods in which a device sent no data, and count the reads it delivered afterwards."""
    return health.device_silences(Dataset(spark, data_dir).passages, longer_than_s)


def device_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with the device files to find unlisted devices and idle listed ones."""
    dataset = Dataset(spark, data_dir)
    return health.device_coverage_audit(
        dataset.passages, dataset.location_lines, dataset.name_lines
    )


def device_miss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of passing vehicles that each device fails to read."""
    return routes.device_miss_rates(Dataset(spark, data_dir).passages)


def estimate_device_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate device locations from their neighbours in traffic, to validate the location file."""
    dataset = Dataset(spark, data_dir)
    return network.estimate_device_locations(
        tracks.legs(dataset.passages), dataset.locations
    )
