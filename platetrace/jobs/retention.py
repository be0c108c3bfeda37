"""Purge expired plate records from the stores, retaining the evidence for confirmed clones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.intervals import TimestampLike, to_utc
from platetrace.jobs.progress import Progress
from platetrace.scale.joins import broadcast_if_small
from platetrace.scale.parallelism import run_concurrently
from platetrace.scale.scratch import scratch_scope
from platetrace.sinks.keyed import KeyedTable
from platetrace.sinks.stores import Stores


def get_held_plates(reviews: DataFrame) -> DataFrame:
    """Return the plates on retention hold: those whose latest non-null verdict confirms a clone."""
    verdict = F.max_by("is_cloned", F.struct("reviewed_at", "review_id")).alias("held")
    return (
        reviews.filter(F.isnotnull("is_cloned"))
        .groupBy("plate")
        .agg(verdict)
        .filter("held")
    )


def purge(stores: Stores, cutoff: TimestampLike, held_plates: DataFrame) -> list[str]:
    """Purge warnings, companion entries and state older than ``cutoff``, except for held plates.

    Flow contains no plates and is retained; exported cells are their owners' responsibility. A
    failed purge can be retried, and later runs resume from the purged stores. Stop any running
    stream first.

    Returns:
        The folders of superseded versions, which are no longer read. Purged records remain there
        until you delete the folders, since the library never deletes output from an earlier run.
    """
    if Progress(stores).unfinished() or stores.backfills.newest().get("begun"):
        raise ValueError(
            "finish the interrupted run first, since its retry needs the old versions"
        )

    def purge_table(table: KeyedTable, time_col: str) -> None:
        is_expired = (F.col(time_col) < F.lit(to_utc(cutoff))).eqNullSafe(True)
        should_retain = ~is_expired | F.isnotnull("held")
        table.retain(
            lambda df: df.join(hold_flags, "plate", "left")
            .filter(should_retain)
            .drop("held")
        )

    with scratch_scope():
        hold_flags = (
            held_plates.select("plate").distinct().withColumn("held", F.lit(True))
        )
        hold_flags = broadcast_if_small(hold_flags, "held-plates")
        run_concurrently(
            stores.spark,
            partial(purge_table, stores.warnings, "pass_time"),
            partial(purge_table, stores.companions, "minute"),
            partial(purge_table, stores.last_seen, "pass_time"),
        )
    return stores.superseded()
