"""Storage for intermediate results that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from platetrace.folders import Folder

_SCOPE: ContextVar[list[Folder]] = ContextVar("scratch_scope")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, grouped by application for retention."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_root(spark)}/platetrace-{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute the rows once, write them to Parquet and read them back.

    Besides truncating the lineage, this gives the optimizer accurate size statistics, so it
    broadcasts the result only when it is small.
    """
    spark = rows.sparkSession
    path = _scratch_folder(spark, purpose).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_partition_files(rows: DataFrame, purpose: str) -> list[str]:
    """Write each partition as one Parquet file for tasks to open, and return the files' URIs."""
    spark = rows.sparkSession
    path = _scratch_folder(spark, purpose).path
    rows.write.option("maxRecordsPerFile", 0).parquet(path)
    return sorted(spark.read.schema(rows.schema).parquet(path).inputFiles())


def materialize_partitions(
    rows: DataFrame, partition_expr: Column, purpose: str, gathered: bool = True
) -> Iterator[tuple[int, DataFrame]]:
    """Like :func:`materialize`, but partition the rows by the integer ``partition_expr``.

    Yields ``(partition value, DataFrame)`` pairs in ascending order. If ``gathered`` is true, a
    shuffle rebalances the rows first. Otherwise each task writes a file per value it holds.
    """
    spark = rows.sparkSession
    folder = _scratch_folder(spark, purpose)
    partitioned_df = rows.withColumn("part", partition_expr)
    if gathered:
        partitioned_df = partitioned_df.hint("rebalance", "part")
    partitioned_df.write.partitionBy("part").parquet(folder.path)
    for value in sorted(map(int, folder.partition_values("part"))):
        yield value, spark.read.schema(rows.schema).parquet(folder / f"part={value}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across several writes. Blocks lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit.

    Long-running jobs wrap each batch in a scope so that intermediate tables do not accumulate.
    """
    created_folders: list[Folder] = []
    token = _SCOPE.set(created_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in created_folders:
            folder.remove()


def _scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    folder = Folder(spark, new_scratch_path(spark, purpose))
    _SCOPE.get([]).append(folder)
    return folder


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="platetrace-"))
    return sc.getCheckpointDir()
