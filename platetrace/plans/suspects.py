"""Queries for investigating suspect plates."""

from pyspark.sql import DataFrame, SparkSession

from platetrace.operators import companions, suspects, vehicles
from platetrace.operators.detection import find_impossible_hops
from platetrace.sources.dataset import Dataset


def rank_suspect_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the plates suspected of being cloned, strongest evidence first."""
    return suspects.rank_suspect_plates(_warnings(Dataset(spark, data_dir)))


def suspect_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suspect plate's full track, with device locations and names for mapping."""
    dataset = Dataset(spark, data_dir)
    return suspects.suspect_tracks(
        dataset.passages, _warnings(dataset), dataset.locations, dataset.names
    )


def split_cloned_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each suspect plate's sightings to the vehicles inferred to share that plate."""
    dataset = Dataset(spark, data_dir)
    return vehicles.split_cloned_tracks(dataset.passages, dataset.locations)


def split_cloned_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each suspect plate's sightings to vehicles independently for each date."""
    dataset = Dataset(spark, data_dir)
    return vehicles.split_cloned_tracks(
        dataset.passages, dataset.locations, by_day=True
    )


def suspect_companions(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the vehicles most often seen with each suspect plate."""
    dataset = Dataset(spark, data_dir)
    entries_df = companions.build_bucket_entries(dataset.passages)
    return companions.suspect_companions(entries_df, _warnings(dataset), limit)


def _warnings(data: Dataset) -> DataFrame:
    return find_impossible_hops(data.passages, data.locations)
