"""Type casting and filtering of the camera log."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.functions.clock import slot_number, floor_to_slot
from platetrace.functions.parsing import has_plate, parse_number, parse_time
from platetrace.intervals import DAY, SECOND, Interval, TimestampLike, to_utc
from platetrace.scale.scratch import materialize_partitions
from platetrace.settings import UNMEASURED_SPEED


def cast_passages(passages: DataFrame) -> DataFrame:
    """Add ``pass_time`` and ``speed``, null if unparseable. Typed input is returned unchanged."""
    if "pass_time" in passages.columns:
        return passages
    # Spark inlines a plain expression into every filter on it. The one-element explode blocks that
    # predicate pushdown, so each timestamp is parsed once; other filters still reach the scan.
    pass_time = F.explode(F.array(parse_time(F.col("pass_time_raw"))))
    speed = parse_number(F.col("speed_raw"))
    return passages.select("*", pass_time.alias("pass_time"), speed.alias("speed"))


def normalize_passages(passages: DataFrame) -> DataFrame:
    """Cast all passages, adding ``has_plate`` and a ``reject_reason`` for unusable rows."""
    reason = F.when(F.isnull("device_id"), "no_device").when(
        F.isnull("pass_time"), "bad_time"
    )
    return cast_passages(passages).withColumns(
        {"has_plate": has_plate(F.col("plate")), "reject_reason": reason}
    )


def filter_usable_passages(passages: DataFrame) -> DataFrame:
    """Cast passages and keep those with a non-null ``device_id`` and ``pass_time``."""
    return cast_passages(passages).filter(
        F.isnotnull("device_id") & F.isnotnull("pass_time")
    )


def filter_ingest_interval(passages: DataFrame, interval: Interval) -> DataFrame:
    """Keep passages ingested within ``interval``."""
    return passages.filter(interval.contains("ingest_time"))


def filter_nonzero_speed(passages: DataFrame) -> DataFrame:
    """Drop passages whose raw speed is exactly the string ``0``; ``0.0`` and null are kept."""
    return passages.filter(~F.col("speed_raw").eqNullSafe(UNMEASURED_SPEED))


def filter_valid_plates(passages: DataFrame) -> DataFrame:
    """Drop passages whose plate is null or a placeholder."""
    return passages.filter(has_plate(F.col("plate")))


def filter_sightings(passages: DataFrame) -> DataFrame:
    """Keep usable passages with a valid plate, including duplicates."""
    return filter_usable_passages(filter_valid_plates(passages))


def filter_flow_passages(passages: DataFrame) -> DataFrame:
    """Keep usable passages that count towards traffic flow, regardless of plate."""
    return filter_usable_passages(filter_nonzero_speed(passages))


def filter_speed_readings(passages: DataFrame) -> DataFrame:
    """Keep usable passages with a positive speed, regardless of plate."""
    return filter_usable_passages(passages).filter(F.col("speed") > 0)


def split_by_interval(
    passages: DataFrame, length: timedelta, until: TimestampLike | None = None
) -> Iterator[tuple[Interval, DataFrame]]:
    """Yield each non-empty, clock-aligned ingestion interval with its passages, oldest first.

    The log is partitioned into one directory per interval in a single pass, so processing a
    backlog reads it twice in total, regardless of the number of intervals. Only intervals shorter
    than a day are numerous enough to need a shuffle to avoid many small files.

    Args:
        until: the time up to which the log is complete; intervals that end later are excluded.
            Omit it only for a log that no longer grows.
    """
    if length < SECOND or length % SECOND:
        raise ValueError(
            "the interval length must be a positive number of whole seconds"
        )
    slot_s = length // SECOND
    if until is not None:
        passages = passages.filter(
            F.col("ingest_time") < floor_to_slot(F.lit(to_utc(until)), slot_s)
        )
    slots = slot_number("ingest_time", slot_s)
    for slot, batch in materialize_partitions(
        passages, slots, "backlog", gathered=length < DAY
    ):
        yield Interval.from_seconds(slot * slot_s, (slot + 1) * slot_s), batch
