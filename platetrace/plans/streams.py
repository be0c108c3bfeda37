"""Queries that backfill a streaming job from the log in batches and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from platetrace.jobs.updates import Detector, seed_last_seen
from platetrace.plans.defaults import output_folder
from platetrace.sources.dataset import Dataset
from platetrace.streaming.companions import CompanionStream
from platetrace.streaming.flow import FlowStream, SlidingFlowStream
from platetrace.streaming.intake import PassageStream, ResendFilterStream
from platetrace.streaming.plates import (
    ClonedPlateStream,
    LastSeenStream,
    SuspectAlertStream,
)
from platetrace.streaming.replay import replay
from platetrace.streaming.trips import TripStream


def stream_passages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each usable incoming passage exactly once, with typed columns."""
    job = PassageStream(spark, output_folder(spark, out_dir))
    return replay(job, Dataset(spark, data_dir).passages)


def stream_drop_resends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate reads that devices resend within an hour."""
    job = ResendFilterStream(spark, output_folder(spark, out_dir))
    return replay(job, Dataset(spark, data_dir).passages)


def stream_traffic_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update traffic flow per device and minute as passages arrive."""
    job = FlowStream(spark, output_folder(spark, out_dir))
    return replay(job, Dataset(spark, data_dir).passages)


def stream_sliding_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate flow in 15-minute windows with a 5-minute slide, quarantining untimely rows."""
    job = SlidingFlowStream(spark, output_folder(spark, out_dir))
    return replay(job, Dataset(spark, data_dir).passages)


def stream_companion_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the companion index as passages arrive."""
    job = CompanionStream(spark, output_folder(spark, out_dir))
    return replay(job, Dataset(spark, data_dir).passages)


def stream_cloned_plates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit cloned-plate warnings as passages arrive, starting from the stored plate state."""
    dataset = Dataset(spark, data_dir)
    detector = Detector(dataset.locations, dataset.names).loaded()
    job = ClonedPlateStream(spark, output_folder(spark, out_dir), detector)
    seed_last_seen(job.stores, dataset.last_seen)
    return replay(job, dataset.passages)


def stream_last_seen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each plate's last sighting, for lookups while the stream runs."""
    dataset = Dataset(spark, data_dir)
    job = LastSeenStream(spark, output_folder(spark, out_dir))
    seed_last_seen(job.stores, dataset.last_seen)
    return replay(job, dataset.passages)


def stream_suspect_sightings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report every sighting of a plate from its first warning onwards."""
    dataset = Dataset(spark, data_dir)
    detector = Detector(dataset.locations, dataset.names).loaded()
    return replay(
        SuspectAlertStream(spark, output_folder(spark, out_dir), detector),
        dataset.passages,
    )


def stream_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update trips incrementally, extending or merging them when late sightings fill a gap."""
    job = TripStream(spark, output_folder(spark, out_dir))
    return replay(job, Dataset(spark, data_dir).passages)
