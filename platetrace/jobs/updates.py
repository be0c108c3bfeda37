"""Per-batch store updates shared by the interval and streaming jobs.

Each step reads the stores as they were before its batch, so a retry computes the same rows
regardless of what the failed attempt wrote.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platetrace.intervals import TimestampLike, to_utc
from platetrace.operators import flow
from platetrace.operators.companions import build_bucket_entries
from platetrace.operators.detection import detect_cloned_plates
from platetrace.operators.passages import filter_flow_passages, filter_valid_plates
from platetrace.operators.state import last_seen_per_plate
from platetrace.scale.parallelism import run_concurrently
from platetrace.scale.scratch import materialize
from platetrace.settings import DEFAULT_RULE, DetectionRule
from platetrace.sinks.keyed import FIRST_BATCH
from platetrace.sinks.stores import Stores
from platetrace.sources.device_files import read_device_locations, read_device_names


@dataclass(frozen=True)
class Detector:
    """Reference data and settings for cloned plate detection.

    Attributes:
        locations: ``device_id, x, y``.
        names: ``device_id, device_name``.
        rule: the detection thresholds.
        detected_at: the timestamp recorded on warnings; defaults to the time of each write.
    """

    locations: DataFrame
    names: DataFrame
    rule: DetectionRule = DEFAULT_RULE
    detected_at: TimestampLike | None = None

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        location_file: str,
        name_file: str,
        rule: DetectionRule = DEFAULT_RULE,
    ) -> "Detector":
        """Build a detector from a snapshot of both device files, unaffected by later changes."""
        tables = read_device_locations(spark, location_file), read_device_names(
            spark, name_file
        )
        return cls(*tables, rule).loaded()

    def loaded(self) -> "Detector":
        """Return a copy with the device tables materialized for reuse across batches."""
        locations, names = run_concurrently(
            self.locations.sparkSession,
            partial(materialize, self.locations, "locations"),
            partial(materialize, self.names, "names"),
        )
        return replace(self, locations=locations, names=names)

    def stamped(self, warnings: DataFrame) -> DataFrame:
        """Add the ``detected_at`` column to the warnings."""
        if self.detected_at is None:
            return warnings.withColumn("detected_at", F.current_timestamp())
        return warnings.withColumn("detected_at", F.lit(to_utc(self.detected_at)))


def seed_last_seen(stores: Stores, initial_state: DataFrame) -> None:
    """Seed the plate state with sightings from a legacy system, unless it already has a batch."""
    if stores.last_seen.last_batch() is None:
        stores.last_seen.upsert(initial_state, FIRST_BATCH)


def merge_flow(
    stores: Stores, passages: DataFrame, before: str | None = None
) -> DataFrame:
    """Return the flow rows changed by the passages, with any previous values in ``was``."""
    # Pre-aggregate by date, because collect_set makes Spark sort its input.
    batch_totals = (
        filter_flow_passages(passages)
        .groupBy(
            "device_id", flow.pass_minute(), F.to_date("ingest_time").alias("date")
        )
        .agg(*flow.totals(), F.max("ingest_time").alias("last_ingest_time"))
        .groupBy(*flow.FLOW_KEY)
        .agg(
            *flow.sum_totals_exprs(),
            F.collect_set("date").alias("dates"),
            F.max("last_ingest_time").alias("last_ingest_time"),
        )
    )
    batch_totals = materialize(batch_totals, "flow-load")
    additive_cols = (*flow.TOTAL_COLUMNS, "loads")
    stored = stores.flow.lookup(batch_totals.select(*flow.FLOW_KEY), before)
    previous = stored.select(
        *flow.FLOW_KEY, F.struct(*additive_cols, "last_ingest_time").alias("was")
    )
    # An ingest date that was already partially merged does not count as a new load.
    new_dates = F.array_except("dates", F.array(F.to_date("was.last_ingest_time")))
    return (
        batch_totals.join(previous, list(flow.FLOW_KEY), "left")
        .withColumn("loads", F.size(new_dates))
        .withColumns(
            {c: F.zeroifnull(c) + F.zeroifnull(f"was.{c}") for c in additive_cols}
        )
        .withColumn(
            "last_ingest_time", F.greatest("last_ingest_time", "was.last_ingest_time")
        )
    )


def write_flow(stores: Stores, passages: DataFrame, batch: str) -> None:
    """Upsert the batch into the flow table: insert new minutes and increment existing totals."""
    stores.flow.upsert(merge_flow(stores, passages, before=batch), batch)


def write_warnings(
    stores: Stores, passages: DataFrame, batch: str, detector: Detector
) -> None:
    """Upsert the batch's warnings, comparing each plate's first sighting with its stored state."""
    plates = materialize(
        filter_valid_plates(passages).select("plate").distinct(), "plates"
    )
    previous_state = stores.last_seen.lookup(plates, before=batch)
    warnings = detect_cloned_plates(
        passages, detector.locations, detector.names, previous_state, detector.rule
    )
    stores.warnings.upsert(detector.stamped(warnings), batch)


def write_companion_index(stores: Stores, passages: DataFrame, batch: str) -> None:
    """Upsert the batch's bucket entries into the companion index, preserving earlier entries."""
    stores.companions.upsert(build_bucket_entries(passages).distinct(), batch)


def write_last_seen(stores: Stores, passages: DataFrame, batch: str) -> None:
    """Upsert each plate's last sighting in the batch, whether or not it triggered a warning."""
    stores.last_seen.upsert(last_seen_per_plate(passages), batch)


def detect_batch(
    stores: Stores, passages: DataFrame, batch: str, detector: Detector
) -> None:
    """Run detection only: write the batch's warnings and update the plate state."""
    run_concurrently(
        stores.spark,
        partial(write_warnings, stores, passages, batch, detector),
        partial(write_last_seen, stores, passages, batch),
    )
