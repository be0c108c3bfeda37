"""Handle read-level data quality issues: double triggers, resent duplicates and misread plates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.intervals import SECOND
from platetrace.operators.passages import filter_valid_plates, filter_sightings
from platetrace.operators.tracks import track_points
from platetrace.scale.scratch import materialize
from platetrace.scale.timeline import Timeline
from platetrace.schemas import READ_COLUMNS


def collapse_repeated_reads(passages: DataFrame, max_gap_s: int = 5) -> DataFrame:
    """Sessionize reads by plate and device using ``max_gap_s``, returning one row per session."""
    keys = ["plate", "device_id"]
    timeline = Timeline.of(filter_valid_plates(passages), keys, ["pass_time"])
    reads = filter_sightings(passages).select(
        *keys,
        "pass_time",
        F.lit(1).alias("reads"),
        F.col("ingest_time").alias("first_ingest_time")
    )
    aggs = [
        F.sum("reads").alias("reads"),
        F.min("first_ingest_time").alias("first_ingest_time"),
    ]
    return (
        timeline.with_run_number(
            timeline.with_previous(reads, aggs), "passing_no", max_gap_s
        )
        .groupBy(*keys, "passing_no")
        .agg(
            F.min("pass_time").alias("pass_time"),
            F.max("pass_time").alias("last_time"),
            *aggs
        )
        .drop("passing_no")
    )


def drop_resends(raw_passages: DataFrame, within_s: int = 3600) -> DataFrame:
    """Drop duplicate reads ingested within ``within_s`` of the previous occurrence.

    The previous occurrence counts even if it was itself dropped.
    """
    timeline = Timeline.of(raw_passages, READ_COLUMNS, ["ingest_time"])
    outside_window = F.col("ingest_time") > F.col("prev_ingest_time") + F.lit(
        within_s * SECOND
    )
    return (
        timeline.distinct_with_previous(raw_passages)
        .filter(F.isnull("prev_ingest_time") | outside_window)
        .select(*READ_COLUMNS, "ingest_time")
    )


def plate_misread_candidates(
    passages: DataFrame, max_rare_count: int = 2, min_common_count: int = 10
) -> DataFrame:
    """Match each rare plate to the most frequent common plate at Hamming distance 1.

    Deleting the differing character gives both plates the same join key. Common plates are
    aggregated to one row per pattern and position before the join to avoid many-to-many fan-out.
    """
    if max_rare_count >= min_common_count:
        raise ValueError("a plate cannot be both rare and common")
    plates = track_points(passages).groupBy("plate").agg(F.count("*").alias("points"))
    plates = materialize(plates.withColumn("length", F.length("plate")), "plate-points")
    rare_plates = plates.filter(F.col("points") <= max_rare_count)
    common_plates = plates.filter(F.col("points") >= min_common_count)

    sort_key = F.struct(
        (-F.col("points")).alias("order"), "plate", "points", "position"
    )
    best_per_pattern = (
        _generate_deletion_variants(common_plates, rare_plates)
        .groupBy("pattern", "position")
        .agg(F.count("*").alias("candidates"), F.min(sort_key).alias("best"))
    )
    return (
        _generate_deletion_variants(rare_plates, common_plates)
        .join(best_per_pattern, ["pattern", "position"])
        .groupBy("plate", "points")
        .agg(F.sum("candidates").alias("candidates"), F.min("best").alias("best"))
        .select(
            "plate",
            "points",
            "candidates",
            F.col("best.plate").alias("likely_plate"),
            F.col("best.points").alias("likely_points"),
            F.col("best.position").alias("differs_at"),
        )
    )


def _generate_deletion_variants(
    plates: DataFrame, other_plates: DataFrame
) -> DataFrame:
    """Generate all single-character deletions of plates whose length occurs in ``other_plates``."""
    lengths = other_plates.select("length").filter(F.col("length") > 0).distinct()
    return (
        plates.join(lengths, "length", "left_semi")
        .withColumn("position", F.explode(F.sequence(F.lit(1), "length")))
        .withColumn("pattern", F.overlay("plate", F.lit(""), "position", 1))
    )
