"""Queries that run the main job and report on its runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platetrace.functions.clock import DAY_S, floor_to_slot
from platetrace.intervals import DAY, SECOND, Interval, TimestampLike
from platetrace.jobs import interval as interval_job
from platetrace.jobs import retention
from platetrace.jobs.updates import Detector, seed_last_seen
from platetrace.operators import health
from platetrace.plans.defaults import (
    INTERVAL_END,
    PERIOD_BEGIN,
    RETENTION_CUTOFF,
    output_folder,
)
from platetrace.sinks.stores import Stores, build_overview
from platetrace.sources.dataset import Dataset

_CENTURY = 36_525 * DAY


def process_interval(
    spark: SparkSession,
    data_dir: str,
    begin: TimestampLike = PERIOD_BEGIN,
    end: TimestampLike = INTERVAL_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Update flow, warnings, companions and plate state for one interval and return an overview."""
    interval = Interval.of(begin, end)
    data = Dataset(spark, data_dir)
    stores = Stores(spark, output_folder(spark, out_dir))
    seed_last_seen(stores, data.last_seen)
    detector = Detector(data.locations, data.names)
    interval_job.process_interval(stores, data.passages, interval, detector)
    return build_overview({name: table.read() for name, table in stores.named.items()})


def catch_up_intervals(
    spark: SparkSession,
    data_dir: str,
    interval_s: int = DAY_S,
    until: TimestampLike | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Process the log interval by interval, resuming from saved progress, and return the ledger.

    An interval processed in several batches is aggregated into one row.
    """
    data = Dataset(spark, data_dir)
    stores = Stores(spark, output_folder(spark, out_dir))
    seed_last_seen(stores, data.last_seen)
    detector = Detector(data.locations, data.names).loaded()
    interval_job.catch_up(stores, data.passages, detector, interval_s * SECOND, until)
    last_slot = floor_to_slot(F.max("interval_end") - F.lit(SECOND), interval_s)
    return (
        interval_job.ledger_with_store_sizes(stores)
        .groupBy(floor_to_slot("interval_begin", interval_s).alias("interval_begin"))
        .agg(
            (last_slot + F.lit(interval_s * SECOND)).alias("interval_end"),
            *(F.sum(c).alias(c) for c in ("passages", "sightings", "warnings")),
            *(
                F.max(c).alias(c)
                for c in ("flow_rows", "companion_buckets", "state_plates")
            ),
        )
    )


def purge_expired_records(
    spark: SparkSession,
    data_dir: str,
    cutoff: TimestampLike = RETENTION_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Delete plate records older than ``cutoff`` and return the remaining ones.

    Confirmed clones are exempt. Any unprocessed log data is first ingested as a single interval.
    """
    data = Dataset(spark, data_dir)
    stores = Stores(spark, output_folder(spark, out_dir))
    seed_last_seen(stores, data.last_seen)
    interval_job.catch_up(
        stores, data.passages, Detector(data.locations, data.names), _CENTURY
    )
    held_plates = retention.get_held_plates(data.reviews)
    retention.purge(stores, cutoff, held_plates)
    return (
        build_overview({name: table.read() for name, table in stores.named.items()})
        .filter(F.col("store") != "flow")
        .join(held_plates, "plate", "left")
        .select("store", "plate", "device_id", "direction", "event_time", "held")
        .fillna(False, ["held"])
    )


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per minute of ingest time: rows, sightings and known device pairs."""
    data = Dataset(spark, data_dir)
    return health.run_counts(data.passages, data.locations)
