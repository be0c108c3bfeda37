"""Export the stores as plain Parquet key/value tables for consumers that expect that layout."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platetrace import schemas
from platetrace.intervals import SECOND, Interval
from platetrace.operators.flow import compute_flow_metrics
from platetrace.operators.state import last_seen_per_plate
from platetrace.scale.joins import broadcast_if_small
from platetrace.scale.parallelism import run_concurrently
from platetrace.sinks import cells
from platetrace.sinks.keyed import FIRST_BATCH, KeyedTable
from platetrace.sinks.stores import Stores
from platetrace.sinks.tables import (
    DAY_COLUMN,
    BatchTable,
    PublishedTable,
    day_partition,
)


class CellTable:
    """A table at ``<folder>/<name>`` with one cell per key, derived from a separate history table.

    Plain Parquet cannot be updated in place, so each write republishes the whole table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, schema: str = schemas.CELLS
    ) -> None:
        self._history = KeyedTable(
            spark, f"{folder}/_history/{name}", schema, ["row_key"]
        )
        self._published = PublishedTable(spark, folder, name, schema)

    def seed(self, df: DataFrame) -> None:
        """Load initial cells if the table has no batches. They are published on the first write."""
        if self._history.last_batch() is None:
            self._history.upsert(df, FIRST_BATCH)

    def write(self, df: DataFrame) -> None:
        """Upsert cells, one per key, and republish the table."""
        self._history.amend(df)
        self.publish()

    def publish(self) -> None:
        self._published.replace(self._history.read())

    def read(self) -> DataFrame:
        """Read the published Parquet files. The result is valid until the next write."""
        return self._published.read()

    def snapshot(self) -> DataFrame:
        """Return a snapshot of the current cells that stays valid after later writes."""
        return self._history.read()

    def superseded(self) -> list[str]:
        """List obsolete folders that are safe to delete while no job is using the table."""
        return self._history.superseded() + self._published.superseded()


class CellStores:
    """Cell exports of the four stores in ``<stores>/cells``. Pass :meth:`export` to the interval job.

    Args:
        length: the job's interval length. A run's detection time is the end of its interval, even
            if the log ends earlier.
    """

    def __init__(self, stores: Stores, length: timedelta = SECOND) -> None:
        spark = stores.spark
        folder = f"{stores.folder}/cells"
        self._stores, self._length = stores, length
        self.flow = PublishedTable(spark, folder, "flow", schemas.CELLS)
        self.warnings = BatchTable(spark, f"{folder}/warnings", schemas.CELLS)
        self.companions = BatchTable(spark, f"{folder}/companions", schemas.CELLS)
        self.state = CellTable(spark, folder, "state")

    def export(self, interval: Interval) -> None:
        """Export one interval's changes from the stores to the cell tables. Idempotent."""
        steps = (self._flow, self._warnings, self._companions, self._state)
        run_concurrently(
            self._stores.spark, *(partial(step, interval) for step in steps)
        )

    def superseded(self) -> list[str]:
        """List obsolete folders that are safe to delete while no job is using the cell tables."""
        return self.flow.superseded() + self.state.superseded()

    def _flow(self, interval: Interval) -> None:
        table = self._stores.flow
        changed_days = compute_flow_metrics(
            table.read_parts_of(table.written(interval.label))
        )
        self.flow.replace_days(
            cells.flow_cells(changed_days, day_partition("minute").alias(DAY_COLUMN))
        )

    def _warnings(self, interval: Interval) -> None:
        new_warnings = self._stores.warnings.written(interval.label)
        detected_at = interval.widened(self._length).end
        self.warnings.append(
            cells.to_warning_cells(new_warnings, detected_at), interval.label
        )

    def _companions(self, interval: Interval) -> None:
        """Append new companion cells. Deduplicate by cell, since buckets can share a row key."""
        table = self._stores.companions
        batch = interval.label
        entries = table.written(batch)
        existing = table.lookup(entries.select("minute", "plate"), before=batch)
        existing = broadcast_if_small(cells.to_companion_cells(existing), "known-cells")
        new_cells = cells.to_companion_cells(entries, are_distinct=True).join(
            existing, existing.columns, "anti"
        )
        self.companions.append(new_cells, batch)

    def _state(self, interval: Interval) -> None:
        self.state.write(
            cells.state_cells(self._stores.last_seen.written(interval.label))
        )


def export_flow(flow: DataFrame, folder: str) -> CellTable:
    """Upsert one cell per flow row into ``flow_cells``. Re-exporting a minute replaces its cell."""
    table = CellTable(flow.sparkSession, folder, "flow_cells")
    table.write(cells.flow_cells(flow))
    return table


def upsert_state_cells(
    existing: DataFrame, passages: DataFrame, folder: str
) -> CellTable:
    """Upsert sightings into ``state_cells``, seeded with all existing cells, even malformed ones.

    Only the last sighting per plate is stored (last write wins); ``writes`` counts all sightings.
    """
    table = CellTable(
        passages.sparkSession, folder, "state_cells", f"{schemas.CELLS}, writes long"
    )
    table.seed(existing.withColumn("writes", F.lit(0)))
    table.write(
        cells.state_cells(last_seen_per_plate(passages), F.expr("sightings AS writes"))
    )
    return table
