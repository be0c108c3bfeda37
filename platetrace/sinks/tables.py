"""Plain Parquet tables whose writes are safe to retry.

Rows are written to a hidden staging folder and then renamed into place, so readers never see a
partial write and a failed write leaves the table unchanged. Nothing is ever overwritten or deleted.
Each table supports one writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from platetrace.folders import Folder
from platetrace.sinks.journal import Journal

BATCH_COLUMN = "batch"
DAY_COLUMN = "day"
_REPLACED = "_replaced"


def day_partition(time_col: str) -> Column:
    """Return the date partition value for a timestamp column."""
    return F.to_date(time_col).cast("string")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    nulls = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*nulls).limit(0)


def write_table(rows: DataFrame, path: str, dated_by: str | None = None) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists.

    ``dated_by`` names a timestamp column used to partition the files by date.
    """
    if dated_by is None:
        rows.write.parquet(path)
    else:
        partitioned = rows.withColumn(DAY_COLUMN, day_partition(dated_by)).hint(
            "rebalance", DAY_COLUMN
        )
        partitioned.write.partitionBy(DAY_COLUMN).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_tables(
    rows: DataFrame, folder: str, conditions: dict[str, Column]
) -> DataFrame:
    """Split rows into new tables in one pass, routing each row by its first matching condition.

    Returns the rows read back from all the tables.
    """
    target = Folder(rows.sparkSession, folder)
    staging_path = _new_staging_path()
    name = F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    rows.withColumn("table", name).write.partitionBy("table").parquet(
        target / staging_path
    )
    for name in conditions:
        Folder(rows.sparkSession, target / f"{staging_path}/table={name}").create()
        target.rename(f"{staging_path}/table={name}", name)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        *(target / n for n in conditions)
    )


class BatchTable:
    """An append-only table that stores each batch exactly once, in a ``batch=<name>`` partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self._journal = Journal(spark, self.folder / "_journal")

    def batches(self) -> list[str]:
        """List the names of all published batches, in order."""
        return self.folder.partition_values(BATCH_COLUMN)

    def newest_first(self) -> Iterator[tuple[str, dict]]:
        """Yield batch names and metadata, newest first. Cost scales only with the number consumed."""
        seen = set()
        for entry in reversed(self._journal):
            if entry[BATCH_COLUMN] not in seen and self.has(entry[BATCH_COLUMN]):
                seen.add(entry[BATCH_COLUMN])
                yield entry.pop(BATCH_COLUMN), entry

    def has(self, batch: str) -> bool:
        return self.folder.has(f"{BATCH_COLUMN}={batch}")

    def append(self, rows: DataFrame, batch: str) -> None:
        """Publish the rows as a batch, unless a batch with that name already exists."""
        if not self.has(batch):
            self.publish(self.draft(rows), batch)

    def draft(self, rows: DataFrame) -> str:
        """Write rows to a staging folder hidden from readers, and return its relative path."""
        staging_path = _new_staging_path()
        rows.to(self.schema).write.parquet(self.folder / staging_path)
        return staging_path

    def publish(self, staging_path: str, batch: str, **metadata: object) -> None:
        """Publish staged rows as a batch. The journal is written first so it never misses a batch."""
        self._journal.append({BATCH_COLUMN: batch, **metadata})
        self.folder.rename(staging_path, f"{BATCH_COLUMN}={batch}")

    def read(self, batch: str | None = None) -> DataFrame:
        """Read one batch, or all batches by default."""
        return self.read_batches(self.batches() if batch is None else [batch]).drop(
            BATCH_COLUMN
        )

    def read_batches(self, batches: Sequence[str]) -> DataFrame:
        """Read the given batches, including the ``batch`` column."""
        schema = StructType(
            [*self.schema.fields, StructField(BATCH_COLUMN, StringType())]
        )
        if not batches:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(
            *(self.folder / f"{BATCH_COLUMN}={batch}" for batch in batches)
        )


class PublishedTable:
    """A plain Parquet table of current rows at ``<folder>/<name>``, for external consumers.

    Files are swapped using two renames, so the target path is briefly missing in between.
    Previous versions are archived in ``<folder>/_replaced``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, schema: str
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._folder = Folder(spark, folder)
        self._name = name

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        staging_path = _new_staging_path()
        rows.to(self.schema).write.parquet(self._folder / staging_path)
        self._swap(staging_path, self._name)

    def replace_days(self, rows: DataFrame) -> None:
        """Replace the ``day`` partitions present in ``rows``, leaving the others unchanged."""
        staging_path = _new_staging_path()
        partitioned = rows.select(*self.schema.names, DAY_COLUMN).hint(
            "rebalance", DAY_COLUMN
        )
        partitioned.write.partitionBy(DAY_COLUMN).parquet(self._folder / staging_path)
        for day in Folder(self.spark, self._folder / staging_path).partition_values(
            DAY_COLUMN
        ):
            self._swap(
                f"{staging_path}/{DAY_COLUMN}={day}", f"{self._name}/{DAY_COLUMN}={day}"
            )

    def read(self) -> DataFrame:
        """Read the published rows as plain Parquet."""
        if not self._folder.has(self._name):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self._folder / self._name)
            .drop(DAY_COLUMN)
        )

    def superseded(self) -> list[str]:
        """List the folders of archived versions, which are no longer read."""
        archive = Folder(self.spark, self._folder / f"{_REPLACED}/{self._name}")
        return [archive / f"id={name}" for name in archive.partition_values("id")]

    def _swap(self, staging_path: str, target_path: str) -> None:
        archive_path = f"{_REPLACED}/{self._name}/id={uuid.uuid4().hex}"
        try:
            if self._folder.has(target_path):
                self._folder.rename(target_path, archive_path)
            self._folder.rename(staging_path, target_path)
        finally:
            if self._folder.has(archive_path) and not self._folder.has(target_path):
                self._folder.rename(archive_path, target_path)


def _new_staging_path() -> str:
    return f"_drafts/{uuid.uuid4().hex}"
