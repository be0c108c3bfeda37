"""Default parameters of the built-in queries, overridable through each query's arguments."""

from pyspark.sql import SparkSession

from platetrace.scale.scratch import new_scratch_path

PERIOD_BEGIN = "2024-02-26 00:00:00"
PERIOD_END = "2024-03-05 00:00:00"
INTERVAL_END = "2024-03-04 08:00:00"
RETENTION_CUTOFF = "2024-03-01 00:00:00"
# Models are trained on traffic before this day and on verdicts before the review cutoff.
HELD_OUT_DAY = "2024-03-04"
REVIEW_CUTOFF = "2024-03-12"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch path on shared storage."""
    return (
        new_scratch_path(spark, "output")
        if out_dir is None
        else str(out_dir).rstrip("/")
    )
