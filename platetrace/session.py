"""Spark session settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Camera timestamps have no time zone. UTC stops daylight saving from shifting or dropping any.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, these timestamps have statistics that let scans skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins on a plate or device rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid writing a small cached batch as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Let a task write to a few output partitions without first sorting its rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "20",
}

# Interval jobs repeat the same few hundred small stages. Caching their generated code, and not
# recording a Python stack trace for every expression, substantially reduces run time.
_TUNING_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("platetrace").config(
        "spark.ui.enabled", "false"
    )
    if master is not None:
        builder = builder.master(master)
    return configure(
        builder.config(map={**_TUNING_SETTINGS, **(settings or {})}).getOrCreate()
    )
