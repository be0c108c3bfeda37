"""Readers for the two device files: tab-separated UTF-8 text with no header or quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platetrace.operators import devices


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a folder's files in name order, as ``line_no, line_text``.

    ``line_no`` is a sort key rather than a sequential number. It preserves file order regardless
    of how Spark splits the files, so the read stays parallel.
    """
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path, lineSep="\n").select(
        position.alias("line_no"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def read_device_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read ``device_id, x, y`` from the last well-formed line for each device."""
    return devices.device_locations(read_lines(spark, path))


def read_device_names(spark: SparkSession, path: str) -> DataFrame:
    """Read ``device_id, device_name`` from the last well-formed line for each device."""
    return devices.device_names(read_lines(spark, path))
