"""Progress checkpointing and the resume logic shared by all interval jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.intervals import SECOND, Interval, TimestampLike
from platetrace.operators.passages import filter_ingest_interval, split_by_interval
from platetrace.scale.scratch import materialize, scratch_scope
from platetrace.sinks.journal import Journal
from platetrace.sinks.stores import Stores

Result = TypeVar("Result")


class Progress:
    """Tracks the intervals started and finished by the job that writes to the given stores."""

    def __init__(self, stores: Stores) -> None:
        self._journal = Journal(stores.spark, f"{stores.folder}/_progress")
        self._backfills = stores.backfills

    def finished(self) -> Interval | None:
        """Return the last interval fully written to the stores, if any."""
        return self._interval("finished")

    def unfinished(self) -> Interval | None:
        """Return the interval left partially written by an interrupted run, if any."""
        return self._interval("begun")

    @contextmanager
    def running(
        self, interval: Interval, last_second_rows: int | None = None
    ) -> Iterator[None]:
        """Mark the interval as started, then as finished if the block succeeds."""
        if self._backfills.newest().get("begun"):
            raise ValueError("finish the interrupted backfill first")
        entry = self._journal.newest()
        if entry.get("begun") != interval.label:
            entry |= {"begun": interval.label, "last_second_rows": last_second_rows}
            self._journal.append(entry)
        with scratch_scope():
            yield
        self._journal.append(entry | {"begun": None, "finished": interval.label})

    def check_nothing_was_missed(self, passages: DataFrame) -> None:
        """Raise ``ValueError`` if late rows have arrived for the previous run's final second."""
        expected_count = self._journal.newest().get("last_second_rows")
        finished = self.finished()
        if expected_count is None or self.unfinished():
            return
        if (
            filter_ingest_interval(
                passages, Interval(finished.end - SECOND, finished.end)
            ).count()
            > expected_count
        ):
            raise ValueError(
                f"rows were added to the last second of the finished {finished.label}; "
                "process a log that is being written to with an until time"
            )

    def _interval(self, key: str) -> Interval | None:
        label = self._journal.newest().get(key)
        return Interval.from_label(label) if label else None


def resume(
    progress: Progress,
    passages: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    apply: Callable[[DataFrame, Interval], Result],
    length: timedelta,
    until: TimestampLike | None = None,
) -> dict[Interval, Result]:
    """Retry any unfinished interval, then process each non-empty interval after the checkpoint.

    Earlier passages are filtered out at the scan.

    Args:
        prepare: reduces raw passages to the input of ``apply``, preserving ``ingest_time``.
        apply: writes one interval's rows to the stores. Must be idempotent.
        length: interval ends are aligned to multiples of this duration. May change between calls.
        until: the time up to which the log is complete; intervals that end later are deferred to
            the next call. If omitted, the last interval ends after the log's latest second, so the
            next call processes the rest of that minute or day.
    """
    results = {}
    if unfinished := progress.unfinished():
        with progress.running(unfinished):
            batch_df = materialize(
                prepare(filter_ingest_interval(passages, unfinished)), "interval"
            )
            results[unfinished] = apply(batch_df, unfinished)
    progress.check_nothing_was_missed(passages)

    if finished := progress.finished():
        passages = passages.filter(F.col("ingest_time") >= F.lit(finished.end))
    last_second, last_second_rows = (
        _get_latest_second(passages) if until is None else (None, None)
    )
    if last_second:
        passages = passages.filter(F.col("ingest_time") < F.lit(last_second.end))
    with scratch_scope():
        for slot, batch_df in split_by_interval(prepare(passages), length, until):
            is_last = last_second is not None and last_second.end <= slot.end
            begin = max(slot.begin, finished.end) if finished else slot.begin
            interval = Interval(begin, last_second.end if is_last else slot.end)
            with progress.running(interval, last_second_rows if is_last else None):
                results[interval] = apply(batch_df, interval)
    return results


def _get_latest_second(passages: DataFrame) -> tuple[Interval, int] | tuple[None, None]:
    counts_by_second = passages.groupBy(
        F.unix_seconds("ingest_time").alias("second")
    ).count()
    for second, row_count in counts_by_second.orderBy(F.desc("second")).take(1):
        return Interval.from_seconds(second, second + 1), row_count
    return None, None
