"""Backfill missed intervals into stores that already contain later data.

All changes are computed and staged before any store is modified. They are absolute values rather
than deltas, so the staged changes can safely be replayed after a failure.
"""

import uuid
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.intervals import Interval, in_any_interval
from platetrace.jobs.progress import Progress
from platetrace.jobs.updates import Detector, merge_flow
from platetrace.operators.companions import build_bucket_entries
from platetrace.operators.detection import detect_cloned_plates
from platetrace.operators.hops import PAIR_COLUMNS
from platetrace.operators.passages import filter_sightings, cast_passages
from platetrace.operators.state import ARRIVAL_ORDER, STATE_COLUMNS, last_seen_per_plate
from platetrace.operators.suspects import filter_suspect_sightings
from platetrace.scale.parallelism import run_concurrently
from platetrace.scale.scratch import materialize, scratch_scope
from platetrace.sinks.keyed import FIRST_BATCH, KeyedTable
from platetrace.sinks.stores import Stores
from platetrace.sinks.tables import write_table


def backfill(
    stores: Stores,
    passages: DataFrame,
    missed_intervals: Sequence[Interval],
    detector: Detector,
) -> dict[str, DataFrame]:
    """Update the stores as if the missed intervals had been processed in order.

    Returns each store's changed rows with an ``outcome``: added, updated or withdrawn. Previously
    backfilled intervals are skipped, and no run can start until a backfill has finished.

    Args:
        passages: the full log. Outside the missed intervals, only rows for the affected plates are
            needed, since a missed sighting also changes the next sighting's predecessor.

    Raises:
        ValueError: if intervals overlap each other or backfilled ones, or if regular runs have
            yet to process them, which would double-count rows.
    """
    if stores.backfills.newest().get("begun"):
        changes = _apply_saved_changes(stores)
        if not _get_pending_intervals(stores, missed_intervals):
            return changes
    intervals = _get_pending_intervals(stores, missed_intervals)
    progress = Progress(stores)
    completed = progress.finished()
    if (
        not completed
        or progress.unfinished()
        or any(i.end > completed.end for i in intervals)
    ):
        raise ValueError(
            "only intervals before the end of the finished runs can be backfilled"
        )

    staging_dir = f"{stores.folder}/_backfilled/id={uuid.uuid4().hex}"
    history_df = passages.filter(F.col("ingest_time") < F.lit(completed.end))
    with scratch_scope():
        changes = _compute_changes(stores, history_df, intervals, detector)
        writes = (
            partial(write_table, df, f"{staging_dir}/{name}")
            for name, df in changes.items()
        )
        run_concurrently(stores.spark, *writes)
    labels = [
        interval.label for interval in (*_get_backfilled_intervals(stores), *intervals)
    ]
    stores.backfills.append({"intervals": labels, "begun": staging_dir})
    return _apply_saved_changes(stores)


def _get_backfilled_intervals(stores: Stores) -> list[Interval]:
    return [
        Interval.from_label(label)
        for label in stores.backfills.newest().get("intervals", [])
    ]


def _get_pending_intervals(
    stores: Stores, requested: Sequence[Interval]
) -> list[Interval]:
    backfilled = _get_backfilled_intervals(stores)
    pending = sorted(
        {interval for interval in requested if not interval.is_empty} - {*backfilled}
    )
    for earlier, later in pairwise(sorted(pending + backfilled)):
        if earlier.overlaps(later):
            raise ValueError(f"{earlier.label} overlaps {later.label}")
    return pending


def _compute_changes(
    stores: Stores, history_df: DataFrame, intervals: list[Interval], detector: Detector
) -> dict[str, DataFrame]:
    missed_df = materialize(
        cast_passages(history_df.filter(in_any_interval(intervals, "ingest_time"))),
        "missed",
    )
    plates = materialize(
        filter_sightings(missed_df).select("plate").distinct(), "missed-plates"
    )
    sightings = materialize(
        filter_suspect_sightings(history_df, plates).select("plate", *ARRIVAL_ORDER),
        "arrivals",
    )

    entries = build_bucket_entries(missed_df)
    current_state = stores.last_seen.lookup(plates)
    state_updates = (
        last_seen_per_plate(sightings).select(*STATE_COLUMNS).subtract(current_state)
    )
    existing_df = current_state.select("plate", F.lit(True).alias("was"))
    outcome = F.when(F.isnull("was"), "added").otherwise("updated").alias("outcome")
    return {
        "flow": merge_flow(stores, missed_df).select(*stores.flow.columns, outcome),
        "warning": _compute_warning_changes(stores, plates, sightings, detector),
        "companion": _with_outcome(
            entries.subtract(stores.companions.lookup(entries)), "added"
        ),
        "state": state_updates.join(existing_df, "plate", "left").select(
            *STATE_COLUMNS, outcome
        ),
    }


def _compute_warning_changes(
    stores: Stores, plates: DataFrame, sightings: DataFrame, detector: Detector
) -> DataFrame:
    initial_state = stores.last_seen.written(FIRST_BATCH).join(
        plates, "plate", "left_semi"
    )
    expected_df = detect_cloned_plates(
        sightings, detector.locations, detector.names, initial_state, detector.rule
    )
    expected_df = materialize(detector.stamped(expected_df), "due-warnings")
    stored_df = stores.warnings.read().join(plates, "plate", "left_semi")
    join_keys = [*PAIR_COLUMNS, "ingest_time"]
    added_df = expected_df.join(stored_df, join_keys, "left_anti")
    withdrawn_df = stored_df.join(expected_df, join_keys, "left_anti")
    return _with_outcome(added_df, "added").unionByName(
        _with_outcome(withdrawn_df, "withdrawn")
    )


def _apply_saved_changes(stores: Stores) -> dict[str, DataFrame]:
    def merge(table: KeyedTable, changes_df: DataFrame) -> None:
        upserts = changes_df.filter(F.col("outcome") != "withdrawn")
        deletes = changes_df.filter(F.col("outcome") == "withdrawn")
        table.amend(upserts, remove=deletes.join(upserts, table.keys, "left_anti"))

    entry = stores.backfills.newest()
    changes = {
        name: stores.spark.read.parquet(f"{entry['begun']}/{name}")
        for name in stores.named
    }
    run_concurrently(
        stores.spark, *(partial(merge, stores.named[n], changes[n]) for n in changes)
    )
    stores.backfills.append(entry | {"begun": None})
    return changes | {"warning": _get_net_warning_changes(changes["warning"])}


def _get_net_warning_changes(changes_df: DataFrame) -> DataFrame:
    """Return the net added and withdrawn warnings for each sighting pair.

    A warning is not reported if it merely moved to an earlier duplicate of the same sighting.
    """
    delta = F.sum(F.when(F.col("outcome") == "added", 1).otherwise(-1)).cast("int")
    outcomes = F.array_repeat(
        F.when(delta > 0, "added").otherwise("withdrawn"), F.abs(delta)
    )
    net_df = changes_df.groupBy(*PAIR_COLUMNS).agg(F.max("speed_mps"), outcomes)
    return net_df.toDF(*PAIR_COLUMNS, "speed_mps", "outcome").withColumn(
        "outcome", F.explode("outcome")
    )


def _with_outcome(df: DataFrame, outcome: str) -> DataFrame:
    return df.withColumn("outcome", F.lit(outcome))
