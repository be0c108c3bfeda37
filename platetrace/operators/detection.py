"""Detect cloned plates: the same plate seen at two devices too far apart for the elapsed time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.functions.clock import seconds_between
from platetrace.functions.travel import is_impossible_travel
from platetrace.operators.hops import (
    MEASURE_COLUMNS,
    PAIR_COLUMNS,
    hops_from_state,
    measure_hops,
    filter_has_previous,
)
from platetrace.operators.tracks import track_steps
from platetrace.scale.scratch import materialize
from platetrace.settings import DEFAULT_RULE, DetectionRule

WARNING_COLUMNS = (
    "plate",
    "prev_time",
    "prev_device_id",
    "prev_device_name",
    "pass_time",
    "device_id",
    "device_name",
    *MEASURE_COLUMNS,
)


def warning_condition(rule: DetectionRule = DEFAULT_RULE) -> Column:
    """Return a predicate that is true for measured hops that trigger a warning."""
    return is_impossible_travel(F.col("distance_km"), F.col("speed_mps"), rule)


def filter_impossible_travel(
    hops: DataFrame, rule: DetectionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the measured hops that trigger a warning."""
    return hops.filter(warning_condition(rule))


def attach_device_names(hops: DataFrame, names: DataFrame) -> DataFrame:
    """Left-join the names of both devices, so a missing name is null and no warning is dropped."""
    names = names.select("device_id", "device_name")
    return (
        hops.join(
            names.toDF("prev_device_id", "prev_device_name"), "prev_device_id", "left"
        )
        .join(names, "device_id", "left")
        .select(*hops.columns, "prev_device_name", "device_name")
    )


def find_impossible_hops(
    passages: DataFrame,
    locations: DataFrame,
    state: DataFrame | None = None,
    rule: DetectionRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the measured hops that trigger a warning, pairing sightings in ingestion order."""
    hops = measure_hops(hops_from_state(passages, state), locations, rule)
    return filter_impossible_travel(hops, rule)


def find_impossible_steps(
    passages: DataFrame, locations: DataFrame, rule: DetectionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the measured track steps that trigger a warning, pairing points in event-time order."""
    steps = filter_has_previous(track_steps(passages)).select(*PAIR_COLUMNS)
    return filter_impossible_travel(measure_hops(steps, locations, rule), rule)


def detect_cloned_plates(
    passages: DataFrame,
    locations: DataFrame,
    names: DataFrame,
    state: DataFrame | None = None,
    rule: DetectionRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the warnings that live detection emits, each with its sighting's ``ingest_time``.

    Each sighting is compared with the plate's previously ingested sighting, falling back to the
    one in ``state`` if there is none.
    """
    warnings = attach_device_names(
        find_impossible_hops(passages, locations, state, rule), names
    )
    return warnings.select(*WARNING_COLUMNS, "ingest_time")


def detect_in_event_order(
    passages: DataFrame,
    locations: DataFrame,
    names: DataFrame,
    rule: DetectionRule = DEFAULT_RULE,
) -> DataFrame:
    """Return warnings for historical data by event time, so upload delays do not affect them."""
    warnings = attach_device_names(
        find_impossible_steps(passages, locations, rule), names
    )
    return warnings.select(*WARNING_COLUMNS)


def detect_by_travel_time(
    steps: DataFrame,
    travel_times: DataFrame,
    speedup: int = 3,
    rule: DetectionRule = DEFAULT_RULE,
) -> DataFrame:
    """Return track steps more than ``speedup`` times faster than their device pair's baseline.

    ``travel_times`` has ``from_device, to_device, fastest_s``. Coordinates are not used, so
    incorrect or missing ones cause neither false positives nor false negatives.
    """
    baselines = travel_times.select(
        F.col("from_device").alias("prev_device_id"),
        F.col("to_device").alias("device_id"),
        "fastest_s",
    )
    join_keys = ["prev_device_id", "device_id"]
    gap_s = seconds_between("prev_time", "pass_time") + rule.pad_s
    gaps = filter_has_previous(steps).withColumn("gap_s", gap_s)
    is_too_fast = F.col("gap_s") * speedup < F.col("fastest_s")
    # Join only the few device pairs whose fastest step triggers a warning, to avoid shuffling
    # the full log.
    min_gaps = gaps.groupBy(join_keys).agg(F.min("gap_s").alias("gap_s"))
    limits = materialize(
        min_gaps.join(baselines, join_keys).filter(is_too_fast).drop("gap_s"), "limits"
    )
    return (
        gaps.join(limits, join_keys)
        .filter(is_too_fast)
        .select(*PAIR_COLUMNS, "gap_s", "fastest_s")
    )
