"""The main job: incrementally update all four stores, one ingest-time interval at a time."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platetrace.intervals import MINUTE, Interval, TimestampLike
from platetrace.jobs import updates
from platetrace.jobs.progress import Progress, resume
from platetrace.jobs.updates import Detector
from platetrace.operators.companions import BUCKET_KEYS
from platetrace.operators.health import control_totals
from platetrace.operators.passages import filter_ingest_interval, cast_passages
from platetrace.scale.parallelism import run_concurrently
from platetrace.scale.scratch import materialize
from platetrace.sinks.stores import Stores

logger = logging.getLogger(__name__)

ExportCallback = Callable[[Interval], None]


@dataclass(frozen=True)
class IntervalReport:
    """Control totals for one interval."""

    passages: int = 0
    sightings: int = 0
    device_pairs: int = 0
    warnings: int = 0


def process_interval(
    stores: Stores,
    passages: DataFrame,
    interval: Interval,
    detector: Detector,
    export: ExportCallback | None = None,
) -> IntervalReport:
    """Update flow, warnings, companions and plate state with one interval's passages.

    The source is read once, so all stores see the same rows. ``export`` runs after the updates and
    is retried with them. Rerunning a finished interval is a no-op; rerunning a partially written
    one completes it.

    Raises:
        ValueError: if the interval is out of sequence, which would cause rows to be double
            counted, processed out of order or skipped.
    """
    if interval.is_empty:
        return IntervalReport()
    progress = Progress(stores)
    if stores.ledger.has(interval.label) and progress.unfinished() != interval:
        saved_totals = stores.ledger.read(interval.label).drop(
            "interval_begin", "interval_end"
        )
        return IntervalReport(**saved_totals.first().asDict())
    _validate_next_interval(progress, passages, interval)
    with progress.running(interval):
        rows = materialize(
            _prepare_passages(filter_ingest_interval(passages, interval)), "interval"
        )
        return _update_stores(stores, detector, export, rows, interval)


def catch_up(
    stores: Stores,
    passages: DataFrame,
    detector: Detector,
    length: timedelta = MINUTE,
    until: TimestampLike | None = None,
    export: ExportCallback | None = None,
) -> dict[Interval, IntervalReport]:
    """Process all non-empty intervals after the last finished one, in chronological order.

    See :func:`platetrace.jobs.progress.resume` for ``length`` and ``until``.
    """
    update = partial(_update_stores, stores, detector, export)
    return resume(Progress(stores), passages, _prepare_passages, update, length, until)


def ledger_with_store_sizes(stores: Stores) -> DataFrame:
    """Return the ledger with the flow row, bucket and plate counts stored after each interval.

    Sizes are computed from the stores on demand, so interval runs avoid the cost of counting.
    """
    inserts_by_store = {
        "flow_rows": stores.flow.inserted_per_batch(),
        "companion_buckets": stores.companions.inserted_per_batch(BUCKET_KEYS),
        "state_plates": stores.last_seen.inserted_per_batch(),
    }
    ledger = stores.ledger.read_batches(stores.ledger.batches())
    deltas = ledger.select(
        "batch",
        F.lit(0).alias("inserted"),
        F.explode(F.lit(list(inserts_by_store))).alias("store"),
    )
    for store, inserted in inserts_by_store.items():
        deltas = deltas.unionByName(inserted.withColumn("store", F.lit(store)))
    size = F.sum("inserted").over(Window.partitionBy("store").orderBy("batch"))
    sizes = (
        deltas.withColumn("size", size)
        .groupBy("batch")
        .pivot("store", list(inserts_by_store))
        .max("size")
    )
    return ledger.join(sizes, "batch").drop("batch")


def _prepare_passages(passages: DataFrame) -> DataFrame:
    return cast_passages(passages).drop("pass_time_raw", "lane")


def _update_stores(
    stores: Stores,
    detector: Detector,
    export: ExportCallback | None,
    rows: DataFrame,
    interval: Interval,
) -> IntervalReport:
    batch = interval.label
    totals, *_ = run_concurrently(
        stores.spark,
        control_totals(rows, detector.locations).first,
        partial(updates.write_warnings, stores, rows, batch, detector),
        partial(updates.write_flow, stores, rows, batch),
        partial(updates.write_companion_index, stores, rows, batch),
        partial(updates.write_last_seen, stores, rows, batch),
    )
    if export:
        export(interval)
    report = IntervalReport(
        **totals.asDict(), warnings=stores.warnings.written(batch).count()
    )
    entry = {
        "interval_begin": interval.begin,
        "interval_end": interval.end,
        **asdict(report),
    }
    columns = (F.lit(value).alias(name) for name, value in entry.items())
    stores.ledger.append(stores.spark.range(1, numPartitions=1).select(*columns), batch)
    logger.info("finished %s: %s", batch, report)
    return report


def _validate_next_interval(
    progress: Progress, passages: DataFrame, interval: Interval
) -> None:
    unfinished = progress.unfinished()
    finished = progress.finished()
    if unfinished not in (None, interval):
        raise ValueError(
            f"finish the interval {unfinished.label} before {interval.label}"
        )
    if finished and interval.begin < finished.end:
        raise ValueError(
            f"{interval.label} begins before the end of the finished {finished.label}"
        )
    if (
        finished
        and not filter_ingest_interval(
            passages, Interval(finished.end, interval.begin)
        ).isEmpty()
    ):
        raise ValueError(
            f"{interval.label} would skip passages inserted after {finished.label}"
        )
    progress.check_nothing_was_missed(passages)
