"""Queries that detect cloned plates and tune the detector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platetrace.functions.clock import DAY_S
from platetrace.intervals import SECOND, TimestampLike
from platetrace.jobs.progress import Progress, resume
from platetrace.jobs.repair import repair_warnings
from platetrace.jobs.updates import (
    Detector,
    detect_batch,
    seed_last_seen,
    write_warnings,
)
from platetrace.operators import (
    conflicts,
    detection,
    devices,
    hops,
    network,
    tracks,
    tuning,
)
from platetrace.operators.passages import filter_sightings
from platetrace.operators.state import ARRIVAL_ORDER
from platetrace.plans.defaults import output_folder
from platetrace.scale.scratch import materialize
from platetrace.sinks.keyed import FIRST_BATCH
from platetrace.sinks.stores import Stores
from platetrace.sinks.tables import write_table
from platetrace.sources.dataset import Dataset


def detect_cloned_plates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Warn when a plate is seen at two devices too far apart for the elapsed time."""
    data = Dataset(spark, data_dir)
    detector = Detector(data.locations, data.names)
    warnings = detection.detect_cloned_plates(
        data.passages, detector.locations, detector.names
    )
    written = write_table(
        detector.stamped(warnings), f"{output_folder(spark, out_dir)}/warnings"
    )
    return written.select(*detection.WARNING_COLUMNS)


def detect_cloned_plates_incremental(
    spark: SparkSession,
    data_dir: str,
    interval_s: int = DAY_S,
    until: TimestampLike | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Detect cloned plates incrementally, resuming from each plate's last stored sighting."""
    data = Dataset(spark, data_dir)
    stores = Stores(spark, output_folder(spark, out_dir))
    seed_last_seen(stores, data.last_seen)
    detector = Detector(data.locations, data.names).loaded()
    resume(
        Progress(stores),
        data.passages,
        prepare=lambda df: filter_sightings(df).select("plate", *ARRIVAL_ORDER),
        apply=lambda df, interval: detect_batch(stores, df, interval.label, detector),
        length=interval_s * SECOND,
        until=until,
    )
    return stores.warnings.read().drop("detected_at")


def detect_cloned_plates_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cloned plates in event-time order, so late data neither hides nor causes warnings."""
    data = Dataset(spark, data_dir)
    return detection.detect_in_event_order(data.passages, data.locations, data.names)


def detect_cloned_plates_by_travel_time(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Detect cloned plates using observed travel times instead of device coordinates."""
    steps = materialize(tracks.track_steps(Dataset(spark, data_dir).passages), "steps")
    travel_times = network.fastest_travel_times(tracks.legs_from_steps(steps))
    return detection.detect_by_travel_time(steps, travel_times)


def plate_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sighting with its predecessor and add distance, padded gap and implied speed."""
    data = Dataset(spark, data_dir)
    return hops.measure_hops(hops.previous_sighting(data.passages), data.locations)


def conflicting_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impossible travel between same-second or non-consecutive sightings."""
    data = Dataset(spark, data_dir)
    return conflicts.conflicting_sightings(data.passages, data.locations)


def warning_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warnings and suspect plates over a grid of speed and distance thresholds."""
    return tuning.warning_threshold_sweep(_load_measured_hops(Dataset(spark, data_dir)))


def warning_rate_by_device_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warning rate for each device pair with at least one warning."""
    return tuning.warning_rate_by_device_pair(
        _load_measured_hops(Dataset(spark, data_dir))
    )


def recheck_after_location_fix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the warnings withdrawn or added by corrections in the location file.

    The ``warnings`` table is repaired in place. If it does not exist yet, it is first built with
    each device's original location.
    """
    data = Dataset(spark, data_dir)
    stores = Stores(spark, output_folder(spark, out_dir))
    location_entries = devices.parse_location_lines(data.location_lines)
    old_locations = devices.dedupe_devices(location_entries, keep_first=True)
    if stores.warnings.last_batch() is None:
        write_warnings(
            stores, data.passages, FIRST_BATCH, Detector(old_locations, data.names)
        )
    changes = repair_warnings(
        stores, data.passages, old_locations, Detector(data.locations, data.names)
    )
    return changes.filter(F.col("outcome") != "remeasured").select(
        *hops.PAIR_COLUMNS,
        "old_speed_mps",
        F.col("speed_mps").alias("new_speed_mps"),
        "outcome",
    )


def _load_measured_hops(data: Dataset) -> DataFrame:
    return hops.measure_hops(hops.hops_from_state(data.passages), data.locations)
