"""Build tracks (each plate's sightings in event-time order) and the legs between their points."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.functions.clock import seconds_between
from platetrace.operators.passages import filter_valid_plates, filter_sightings
from platetrace.scale.timeline import Timeline, lag_column_name
from platetrace.settings import TRIP_GAP_S

TRACK_ORDER = ("pass_time", "device_id")
LINK_KEY = ("from_device", "to_device")


def track_timeline(passages: DataFrame) -> Timeline:
    """Build a timeline keyed by plate and ordered by event time."""
    return Timeline.of(filter_valid_plates(passages), ["plate"], TRACK_ORDER)


def track_points(passages: DataFrame) -> DataFrame:
    """Return the distinct ``plate, pass_time, device_id`` rows of the sightings."""
    return filter_sightings(passages).select("plate", *TRACK_ORDER).distinct()


def track_steps(passages: DataFrame, depth: int = 1) -> DataFrame:
    """Return each track point with ``depth`` lags of its time and device, null where absent."""
    return track_timeline(passages).distinct_with_previous(
        filter_sightings(passages), depth
    )


def last_steps_are_legs(num_steps: int) -> Column:
    """Build a predicate on :func:`track_steps` that the last ``num_steps`` steps are all legs."""

    def is_leg(offset: int) -> Column:
        duration = seconds_between(
            *(lag_column_name("pass_time", n) for n in (offset + 1, offset))
        )
        from_device, to_device = (
            F.col(lag_column_name("device_id", n)) for n in (offset + 1, offset)
        )
        return (from_device != to_device) & duration.between(1, TRIP_GAP_S)

    return reduce(and_, map(is_leg, range(num_steps)))


def legs(passages: DataFrame) -> DataFrame:
    """Return ``plate, from_time, from_device, to_time, to_device, duration_s`` for each leg."""
    return legs_from_steps(track_steps(passages))


def legs_from_steps(steps: DataFrame) -> DataFrame:
    """Derive :func:`legs` from precomputed track steps."""
    return steps.filter(last_steps_are_legs(1)).select(
        "plate",
        F.col("prev_pass_time").alias("from_time"),
        F.col("prev_device_id").alias("from_device"),
        F.col("pass_time").alias("to_time"),
        F.col("device_id").alias("to_device"),
        seconds_between("prev_pass_time", "pass_time").alias("duration_s"),
    )
