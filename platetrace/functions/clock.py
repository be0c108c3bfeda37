"""Timestamp arithmetic at second precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platetrace.intervals import SECOND, Interval

MINUTE_S = 60
QUARTER_HOUR_S = 900
HOUR_S = 3600
DAY_S = 86_400


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, truncating each timestamp to the second."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def slot_number(timestamp: Column | str, slot_s: int) -> Column:
    """Return the index of the timestamp's ``slot_s``-second slot, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / slot_s)


def floor_to_slot(timestamp: Column | str, slot_s: int) -> Column:
    """Round the timestamp down to a multiple of ``slot_s`` seconds."""
    return F.timestamp_seconds(slot_number(timestamp, slot_s) * slot_s)


def slot_starts(period: Interval, slot_s: int) -> Column:
    """Return an array of slot start times for a period that must be non-empty and slot-aligned."""
    if (
        period.is_empty
        or period.begin.timestamp() % slot_s
        or period.end.timestamp() % slot_s
    ):
        raise ValueError(f"the period must consist of whole slots of {slot_s} seconds")
    return F.sequence(
        F.lit(period.begin), F.lit(period.end - SECOND), F.lit(slot_s * SECOND)
    )


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return F.weekday(timestamp) >= 5
