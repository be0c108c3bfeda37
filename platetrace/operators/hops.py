"""Build hops (pairs of consecutive sightings of a plate) and compute their implied speed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.functions.clock import seconds_between
from platetrace.functions.travel import (
    grid_distance_km,
    implied_speed_mps,
    padded_gap_seconds,
)
from platetrace.operators.passages import filter_valid_plates, filter_sightings
from platetrace.operators.state import ARRIVAL_ORDER, STATE_COLUMNS
from platetrace.scale.fanout import explode_range
from platetrace.scale.timeline import Timeline
from platetrace.settings import DEFAULT_RULE, DetectionRule

PAIR_COLUMNS = ("plate", "prev_time", "prev_device_id", "pass_time", "device_id")
MEASURE_COLUMNS = ("distance_km", "gap_s", "speed_mps")


def arrival_timeline(passages: DataFrame) -> Timeline:
    """Build a timeline of each plate's sightings in ingestion order."""
    return Timeline.cutting_bursts(
        filter_valid_plates(passages), ["plate"], ARRIVAL_ORDER
    )


def previous_sighting(passages: DataFrame) -> DataFrame:
    """Pair each sighting after a plate's first with the previous one.

    A duplicate is paired with the identical sighting that precedes it.
    """
    timeline = arrival_timeline(passages)
    sightings = filter_sightings(passages).select(
        "plate", *ARRIVAL_ORDER, F.lit(1).alias("copies")
    )
    paired = timeline.with_previous(sightings, merge=[F.sum("copies").alias("copies")])
    duplicates = explode_range(
        paired.filter(timeline.is_sliced), F.lit(2), F.col("copies"), "copy_no"
    )
    self_pairs = duplicates.select(
        "plate", "pass_time", "device_id", "pass_time", "device_id"
    )
    return (
        filter_has_previous(paired)
        .select(*PAIR_COLUMNS)
        .union(self_pairs.toDF(*PAIR_COLUMNS))
    )


def hops_from_state(passages: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Return hops between different devices, with their ``ingest_time``.

    Only these hops can trigger a warning. A plate's sighting in ``state`` is ordered before all
    of its passages, regardless of its timestamp.
    """
    sightings = filter_sightings(passages).select("plate", *ARRIVAL_ORDER)
    if state is not None:
        sightings = sightings.unionByName(
            state.select(*STATE_COLUMNS), allowMissingColumns=True
        )
    paired = filter_has_previous(
        arrival_timeline(passages).distinct_with_previous(sightings)
    )
    device_changed = F.col("prev_device_id") != F.col("device_id")
    return paired.filter(device_changed).select(*PAIR_COLUMNS, "ingest_time")


def filter_has_previous(df: DataFrame) -> DataFrame:
    """Keep timeline rows that have a previous row, renaming ``prev_pass_time`` to ``prev_time``."""
    return df.withColumnRenamed("prev_pass_time", "prev_time").filter(
        F.isnotnull("prev_time")
    )


def hop_distance(
    hops: DataFrame, locations: DataFrame, col_name: str = "distance_km"
) -> DataFrame:
    """Add the distance from ``prev_device_id`` to ``device_id``, 0 if either has no location."""
    points = locations.select("device_id", "x", "y")
    distance = grid_distance_km(F.col("_x1"), F.col("_y1"), F.col("_x2"), F.col("_y2"))
    return (
        hops.join(points.toDF("prev_device_id", "_x1", "_y1"), "prev_device_id", "left")
        .join(points.toDF("device_id", "_x2", "_y2"), "device_id", "left")
        .select(*hops.columns, F.coalesce(distance, F.lit(0.0)).alias(col_name))
    )


def measure_hops(
    hops: DataFrame, locations: DataFrame, rule: DetectionRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``distance_km``, the padded ``gap_s`` and the implied ``speed_mps``."""
    return (
        hop_distance(hops, locations)
        .withColumn(
            "gap_s", padded_gap_seconds(seconds_between("prev_time", "pass_time"), rule)
        )
        .withColumn(
            "speed_mps", implied_speed_mps(F.col("distance_km"), F.col("gap_s"))
        )
    )
