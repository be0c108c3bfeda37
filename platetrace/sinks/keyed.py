"""A Parquet table with one row per key and last-write-wins upserts.

A batch stores only changed rows, so write cost scales with the batch size, not the table size.
Batches are periodically compacted into a snapshot partitioned by key. Each write is committed by
one journal entry that lists the snapshot partitions and subsequent batches, so writes are atomic
and idempotent, and never require listing the table's history.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platetrace.folders import Folder
from platetrace.functions.clock import MINUTE_S, slot_number
from platetrace.scale.joins import (
    broadcast_if_small,
    fits_broadcast,
    estimate_hash_table_bytes,
    apply_bloom_filter,
)
from platetrace.scale.scratch import materialize
from platetrace.sinks.journal import Journal
from platetrace.sinks.tables import BATCH_COLUMN, day_partition, empty_dataframe

# Batch name of a table's initial load; it sorts before every other batch.
FIRST_BATCH = "0"
# Separates a batch name from its amendment number; it sorts before every digit.
_AMENDMENT_SEPARATOR = "."

_PART_COLUMN = "part"
_TOMBSTONE_COLUMN = "removed"
_MAX_RANGES = 32


@dataclass(frozen=True)
class _Version:
    """A table version, stored as one journal entry.

    Attributes:
        batch: the name of the latest batch.
        changes: the folders of the batches written since the snapshot.
        snapshot: the folder of each snapshot partition.
        initial: the folder of the initial load, used as the baseline for repairs.
        retriable: whether a retry of the latest batch may still need the previous version.
    """

    batch: str = ""
    changes: list[str] = field(default_factory=list)
    snapshot: dict[str, str] = field(default_factory=dict)
    initial: str | None = None
    retriable: bool = True


class KeyedTable:
    """A single-writer, merge-on-read table. Batch names must sort in write order.

    Args:
        dated_by: a non-null timestamp key column to partition by date. If omitted, rows are
            hash-partitioned on the first key column. Files are sorted by the column used.
        buckets: the number of hash partitions without ``dated_by``. Must not change for a table.
        compact_every: the number of batches after which the affected partitions are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        dated_by: str | None = None,
        compact_every: int = 30,
        buckets: int = 16,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._stored = StructType.fromDDL(
            f"{schema}, {_TOMBSTONE_COLUMN} boolean, {BATCH_COLUMN} string"
        )
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, self._folder / "_journal")
        self._compact_every = compact_every
        self._is_dated = dated_by is not None
        self._sorted_by = dated_by or self.keys[0]
        partition = (
            day_partition(dated_by)
            if dated_by
            else F.pmod(F.xxhash64(self._sorted_by), buckets)
        )
        self._part = partition.cast("string").alias(_PART_COLUMN)

    def last_batch(self) -> str | None:
        """Return the name of the latest batch, or None if the table was never written."""
        return self._version().batch or None

    def has(self, batch: str) -> bool:
        return self._written_by(batch) is not None

    def upsert(
        self, df: DataFrame, batch: str, remove: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` (one row per key) and delete the keys in ``remove``, which must not overlap."""
        if self.has(batch):
            return
        current = self._version()
        if batch < current.batch:
            raise ValueError(
                f"batch {batch} comes before {current.batch}, which is written"
            )
        changes = df.select(*self.columns).withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if remove is not None:
            tombstones = remove.select(*self.keys).withColumn(
                _TOMBSTONE_COLUMN, F.lit(True)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        folder = self._write(changes, batch)
        initial = folder if batch == FIRST_BATCH else current.initial
        self._commit(
            _Version(batch, [*current.changes, folder], current.snapshot, initial)
        )
        if len(current.changes) + 1 >= self._compact_every:
            self.compact()

    def amend(self, df: DataFrame, remove: DataFrame | None = None) -> str:
        """Upsert a batch that sorts between a job's latest and next batches, and return its name."""
        batch = self._next_amendment()
        self.upsert(df, batch, remove)
        return batch

    def compact(self) -> None:
        """Merge pending batches into the snapshot, rewriting only the affected partitions."""
        current = self._version()
        if not current.changes:
            return
        changed = self._scan(current.changes).select(self._part).distinct()
        partitions = {row[_PART_COLUMN] for row in changed.collect()}
        folders = self._folders(current, partitions)

        folder = f"snapshots/id={uuid.uuid4().hex}"
        compacted = self._folded(folders).select("*", self._part)
        if len(folders) > 1:
            compacted = compacted.hint("rebalance", _PART_COLUMN)
        compacted = compacted.sortWithinPartitions(_PART_COLUMN, self._sorted_by)
        compacted.write.partitionBy(_PART_COLUMN).parquet(self._folder / folder)
        written = Folder(self.spark, self._folder / folder).partition_values(
            _PART_COLUMN
        )
        snapshot = {
            part: path
            for part, path in current.snapshot.items()
            if part not in partitions
        }
        snapshot |= {part: f"{folder}/{_PART_COLUMN}={part}" for part in written}
        self._commit(replace(current, changes=[], snapshot=snapshot))

    def retain(self, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Keep only the rows selected by ``filter_fn``. :meth:`superseded` folders are not purged."""
        current = self._version()
        batch = self._next_amendment()
        retained_folder = self._store(
            filter_fn(self._folded(self._folders(current))), batch
        )
        initial = current.initial
        if initial:
            initial = self._store(filter_fn(self._scan([initial])), FIRST_BATCH)
        self._commit(
            _Version(batch, [retained_folder], initial=initial, retriable=False)
        )
        self.compact()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current version, or the version preceding the batch ``before``."""
        version = self._version(before)
        return self._resolved(self._scan(self._folders(version)), version)

    def read_parts_of(self, df: DataFrame) -> DataFrame:
        """Read all current rows in the partitions (days or buckets) covered by ``df``."""
        version = self._version()
        partitions = {
            row[_PART_COLUMN] for row in df.select(self._part).distinct().collect()
        }
        stored = self._scan(self._folders(version, partitions)).filter(
            self._part.isin(sorted(partitions))
        )
        return self._resolved(stored, version)

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows of :meth:`read` that match a row of ``keys_df``.

        ``keys_df`` must contain only key columns, including the one used for partitioning. The scan
        is pruned to the matching partitions and the row groups within the key range. If its measured
        size allows, ``keys_df`` is broadcast so that only matching rows are shuffled. For a
        date-partitioned table, only keys whose minute exists in the table count towards that size.
        """
        version = self._version(before)
        if not version.batch:
            return self.read(before)
        stored, can_broadcast = self._candidates(version, keys_df)
        if not can_broadcast and self._is_dated:
            minute = slot_number(self._sorted_by, MINUTE_S)
            minutes = broadcast_if_small(
                stored.select(minute.alias("_at")).distinct(), "minutes"
            )
            keys_df = keys_df.join(minutes, minute == F.col("_at"), "left_semi")
            keys_df = materialize(keys_df.distinct(), "wanted")
            stored, can_broadcast = self._candidates(version, keys_df)
            if not can_broadcast:
                stored = apply_bloom_filter(
                    stored, keys_df.to(stored.select(keys_df.columns).schema)
                )
        if can_broadcast:
            keys_df = F.broadcast(keys_df)
        elif set(keys_df.columns) == set(self.keys):
            return self._newest_of(stored, keys_df)
        join_condition = [
            F.col(f"s.{c}").eqNullSafe(F.col(f"w.{c}")) for c in keys_df.columns
        ]
        matching = stored.alias("s").join(
            keys_df.alias("w"), join_condition, "left_semi"
        )
        return self._resolved(matching, version)

    def written(self, batch: str) -> DataFrame:
        """Return the rows upserted by a batch, or an empty DataFrame if it does not exist."""
        folder = self._written_by(batch)
        return (
            self._scan([folder] if folder else [])
            .filter(~F.col(_TOMBSTONE_COLUMN))
            .select(*self.columns)
        )

    def inserted_per_batch(self, keys: Sequence[str] | None = None) -> DataFrame:
        """Count new keys per batch as ``batch, inserted``, optionally on a subset of key columns."""
        return (
            self._scan(self._folders(self._version()))
            .groupBy(*(keys or self.keys))
            .agg(F.min(BATCH_COLUMN).alias(BATCH_COLUMN))
            .groupBy(BATCH_COLUMN)
            .agg(F.count("*").alias("inserted"))
        )

    def superseded(self) -> list[str]:
        """List the folders that are safe to delete while no job is using the table.

        Excludes folders needed for the current rows, a retry of the latest batch or the initial load.
        """
        current = self._version()
        referenced = {*self._folders(current), current.initial}
        if current.retriable:
            referenced.update(self._folders(self._version(before=current.batch)))
            referenced.add(self._written_by(current.batch))
        all_folders = [
            f"{subfolder}/id={name}"
            for subfolder, partition_cols in (
                ("changes", ["id"]),
                ("snapshots", ["id", _PART_COLUMN]),
            )
            for name in Folder(self.spark, self._folder / subfolder).partition_values(
                *partition_cols
            )
        ]
        return [
            self._folder / folder for folder in all_folders if folder not in referenced
        ]

    def _next_amendment(self) -> str:
        base_batch, _, number = (self.last_batch() or FIRST_BATCH).partition(
            _AMENDMENT_SEPARATOR
        )
        return f"{base_batch}{_AMENDMENT_SEPARATOR}{int(number or 0) + 1:09d}"

    def _write(self, changes: DataFrame, batch: str) -> str:
        return self._store(changes.withColumn(BATCH_COLUMN, F.lit(batch)), batch)

    def _store(self, df: DataFrame, batch: str) -> str:
        folder = f"changes/id={batch}-{uuid.uuid4().hex}"
        df = df.to(self._stored).sortWithinPartitions(self._sorted_by)
        df.write.parquet(self._folder / folder)
        return folder

    def _folded(self, folders: list[str]) -> DataFrame:
        """Return the latest row per key in the folders, with the batch that first inserted the key."""
        df = self._scan(folders)
        if len(folders) <= 1:
            return df.filter(~F.col(_TOMBSTONE_COLUMN))
        df = df.withColumn(
            "_first", F.min(BATCH_COLUMN).over(Window.partitionBy(*self.keys))
        )
        return (
            self._newest(df).withColumn(BATCH_COLUMN, F.col("_first")).to(self._stored)
        )

    def _commit(self, version: _Version) -> None:
        self._journal.append(asdict(version))

    def _version(self, before: str | None = None) -> _Version:
        count = len(self._journal) if before is None else self._entries_before(before)
        return _Version(**self._journal[count - 1]) if count else _Version()

    def _written_by(self, batch: str) -> str | None:
        """Return the folder written by a batch, or None if the batch does not exist."""
        if batch == FIRST_BATCH:
            return self._version().initial
        if (index := self._entries_before(batch)) == len(self._journal):
            return None
        version = _Version(**self._journal[index])
        return version.changes[-1] if version.batch == batch else None

    def _entries_before(self, batch: str) -> int:
        count = len(self._journal)
        if not count or self._journal[count - 1][BATCH_COLUMN] < batch:
            return count
        return bisect_left(self._journal, batch, hi=count, key=itemgetter(BATCH_COLUMN))

    def _folders(
        self, version: _Version, partitions: set[str] | None = None
    ) -> list[str]:
        selected = (
            version.snapshot.keys()
            if partitions is None
            else version.snapshot.keys() & partitions
        )
        return [*map(version.snapshot.get, sorted(selected)), *version.changes]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self._stored)
        return self.spark.read.schema(self._stored).parquet(
            *(self._folder / f for f in folders)
        )

    def _candidates(
        self, version: _Version, keys_df: DataFrame
    ) -> tuple[DataFrame, bool]:
        """Return a scan pruned by partition and key range, and whether to broadcast ``keys_df``."""
        bounds = (agg_fn(self._sorted_by).cast("string") for agg_fn in (F.min, F.max))
        ranges = keys_df.groupBy(self._part).agg(
            estimate_hash_table_bytes(keys_df), *bounds
        )
        ranges = ranges.toDF(_PART_COLUMN, "size", "low", "high").collect()
        stored = self._scan(
            self._folders(version, {row[_PART_COLUMN] for row in ranges})
        )
        if len(ranges) <= _MAX_RANGES:
            stored = stored.filter(
                reduce(or_, map(self._within, ranges), F.isnull(self._sorted_by))
            )
        return stored, fits_broadcast(sum(row["size"] for row in ranges))

    def _within(self, key_range: Row) -> Column:
        dtype = self._stored[self._sorted_by].dataType
        return F.col(self._sorted_by).between(
            *(F.lit(key_range[bound]).cast(dtype) for bound in ("low", "high"))
        )

    def _resolved(self, stored: DataFrame, version: _Version) -> DataFrame:
        if len(version.changes) + bool(version.snapshot) > 1:
            stored = self._newest(stored)
        return stored.filter(~F.col(_TOMBSTONE_COLUMN)).select(*self.columns)

    def _newest(self, stored: DataFrame) -> DataFrame:
        next_batch = F.lead(BATCH_COLUMN).over(
            Window.partitionBy(*self.keys).orderBy(BATCH_COLUMN)
        )
        return stored.withColumn("_next", next_batch).filter(
            F.isnull("_next") & ~F.col(_TOMBSTONE_COLUMN)
        )

    def _newest_of(self, stored: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Match and deduplicate in one shuffle by sorting each lookup key right after its latest row."""
        window = Window.partitionBy(*self.keys).orderBy(F.asc_nulls_last(BATCH_COLUMN))
        return (
            stored.unionByName(keys_df, allowMissingColumns=True)
            .withColumn("_wanted", F.lead(F.isnull(BATCH_COLUMN)).over(window))
            .filter(F.col("_wanted") & ~F.col(_TOMBSTONE_COLUMN))
            .select(*self.columns)
        )
