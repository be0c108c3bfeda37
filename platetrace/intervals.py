"""Half-open time intervals, used to extract and process the camera log in batches."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

TimestampLike = datetime | str

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(moment: TimestampLike) -> datetime:
    """Convert a datetime or an ISO string such as ``2024-02-26 08:00:00`` to a UTC datetime.

    Values without a time zone are assumed to be UTC.
    """
    if isinstance(moment, str):
        try:
            moment = datetime.fromisoformat(moment)
        except ValueError:
            raise ValueError(
                f"not a time of the form yyyy-MM-dd HH:mm:ss: {moment!r}"
            ) from None
    if not isinstance(moment, datetime):
        raise ValueError(f"a time is required, got {moment!r}")
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def format_time_label(timestamp: datetime) -> str:
    """Format a timestamp at second precision as a path-safe string that sorts chronologically."""
    return f"{timestamp.year:04d}{timestamp:%m%dT%H%M%S}"


@dataclass(frozen=True, order=True)
class Interval:
    """A half-open time range ``[begin, end)``, so adjacent intervals never share a row."""

    begin: datetime
    end: datetime

    @classmethod
    def of(cls, begin: TimestampLike, end: TimestampLike) -> "Interval":
        """Build an interval, rejecting bounds that are missing, malformed or not whole seconds."""
        interval = cls(to_utc(begin), to_utc(end))
        if interval.begin.microsecond or interval.end.microsecond:
            raise ValueError("interval bounds must be whole seconds")
        return interval

    @classmethod
    def from_seconds(cls, begin: int, end: int) -> "Interval":
        """Build an interval from seconds since the epoch."""
        return cls(datetime.fromtimestamp(begin, UTC), datetime.fromtimestamp(end, UTC))

    @classmethod
    def from_label(cls, label: str) -> "Interval":
        """Parse an interval from its :attr:`label`."""
        return cls.of(*label.split("-"))

    @property
    def label(self) -> str:
        """The name of the interval's batch in a table."""
        return f"{format_time_label(self.begin)}-{format_time_label(self.end)}"

    @property
    def is_empty(self) -> bool:
        return self.end <= self.begin

    def overlaps(self, other: "Interval") -> bool:
        return max(self.begin, other.begin) < min(self.end, other.end)

    def contains(self, column: str) -> Column:
        """Return a range filter on a timestamp column that supports predicate pushdown."""
        return (F.col(column) >= F.lit(self.begin)) & (F.col(column) < F.lit(self.end))

    def widened(self, length: timedelta) -> "Interval":
        """Expand the interval to the enclosing epoch-aligned multiples of ``length``."""
        return Interval(
            self.begin - (self.begin - _EPOCH) % length,
            self.end + (_EPOCH - self.end) % length,
        )

    def split(self, parts: int) -> list["Interval"]:
        """Split at whole seconds into at most ``parts`` adjacent, non-empty intervals."""
        if parts < 1:
            raise ValueError("parts must be at least 1")
        seconds = max((self.end - self.begin) // SECOND, 0)
        bounds = sorted(
            {self.begin + seconds * i // parts * SECOND for i in range(parts + 1)}
        )
        return [Interval(begin, end) for begin, end in pairwise(bounds)]


def in_any_interval(intervals: Sequence[Interval], column: str) -> Column:
    """Return whether a timestamp falls in any of the sorted, non-overlapping intervals.

    The overall range filter can be pushed down. Rows within it are matched by binary search.
    """

    def binary_search(candidates: Sequence[Interval]) -> Column:
        if len(candidates) == 1:
            return candidates[0].contains(column)
        mid = len(candidates) // 2
        is_left = F.col(column) < F.lit(candidates[mid].begin)
        return F.when(is_left, binary_search(candidates[:mid])).otherwise(
            binary_search(candidates[mid:])
        )

    if not intervals:
        return F.lit(False)
    return Interval(intervals[0].begin, intervals[-1].end).contains(
        column
    ) & binary_search(intervals)
