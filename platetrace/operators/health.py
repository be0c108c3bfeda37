"""Health and data quality metrics for the cameras and the ingestion feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platetrace.functions.clock import (
    HOUR_S,
    MINUTE_S,
    seconds_between,
    slot_number,
    floor_to_slot,
)
from platetrace.functions.parsing import has_plate
from platetrace.operators.devices import parse_location_lines, parse_name_lines
from platetrace.operators.passages import cast_passages, filter_usable_passages
from platetrace.scale.parallelism import shuffle_partitions
from platetrace.scale.quantiles import FREQUENCY, percentiles
from platetrace.scale.scratch import materialize
from platetrace.schemas import READ_COLUMNS
from platetrace.settings import UNMEASURED_SPEED

_READS_PER_TASK = 500_000


def control_totals(
    passages: DataFrame, locations: DataFrame, *group_cols: Column
) -> DataFrame:
    """Count input rows, sightings and device pairs with a distance, per group or overall."""
    is_sighting = (
        has_plate(F.col("plate")) & F.isnotnull("device_id") & F.isnotnull("pass_time")
    )
    device_pairs = locations.agg(F.count("*") * F.count("*")).scalar()
    return (
        cast_passages(passages)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("passages"), F.count_if(is_sighting).alias("sightings"))
        .withColumn("device_pairs", device_pairs)
    )


def run_counts(passages: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute control totals for each non-empty one-minute run."""
    run_begin = floor_to_slot("ingest_time", MINUTE_S).alias("run_begin")
    return control_totals(passages, locations, run_begin)


def device_quality_report(raw_passages: DataFrame) -> DataFrame:
    """Count unread plates, bad times, zero/bad speeds and duplicates per device and ingest date."""

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    # Nearly all reads are unique, so partial aggregation before the shuffle would waste memory.
    reads = raw_passages.select(
        *READ_COLUMNS, F.to_date("ingest_time").alias("ingest_date")
    )
    num_tasks = max(
        shuffle_partitions(reads.sparkSession), reads.count() // _READS_PER_TASK + 1
    )
    reads = reads.repartition(num_tasks, *reads.columns)
    reads = reads.groupBy(*reads.columns).agg(F.count("*").alias("copies"))
    return (
        cast_passages(reads)
        .groupBy("device_id", "ingest_date")
        .agg(
            F.sum("copies").alias("passages"),
            count_where(~has_plate(F.col("plate"))).alias("unread_plates"),
            count_where(F.isnull("pass_time")).alias("bad_times"),
            count_where(F.col("speed_raw") == UNMEASURED_SPEED).alias("zero_speeds"),
            count_where(F.isnull("speed")).alias("bad_speeds"),
            F.sum(F.col("copies") - 1).alias("repeats"),
        )
        .withColumn("unread_rate", F.col("unread_plates") / F.col("passages"))
    )


def ingest_lag_profile(passages: DataFrame, late_after_s: int = 600) -> DataFrame:
    """Profile ingestion lag in seconds per device. Negative lag indicates a fast device clock."""
    lag = F.col("lag_s")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(FREQUENCY)).otherwise(0))

    profile = percentiles(
        filter_usable_passages(passages).withColumn(
            "lag_s", seconds_between("pass_time", "ingest_time")
        ),
        ["device_id"],
        "lag_s",
        {"min_lag_s": 0, "median_lag_s": 50, "p99_lag_s": 99, "max_lag_s": 100},
        extra=[
            count_where(lag < 0).alias("early_rows"),
            count_where(lag > late_after_s).alias("late_rows"),
            F.sum(FREQUENCY).alias("passages"),
        ],
        band_width=HOUR_S,
    )
    return profile.select(
        "device_id", "passages", *profile.drop("device_id", "passages").columns
    )


def device_silences(passages: DataFrame, gap_threshold_s: int = 7200) -> DataFrame:
    """Find ingestion gaps per device, including gaps still ongoing at the end of the log.

    ``delivered_later`` counts reads captured during a gap but ingested after it. A high count
    means only the connection was down; zero means the reads were lost.
    """
    gaps = materialize(_find_activity_gaps(passages, gap_threshold_s), "silences")
    gap_keys = ["device_id", "silent_from"]
    # A device has few gaps per date, so adding date to the join key keeps the range check cheap.
    dates = F.sequence(F.to_date("silent_from"), F.to_date("silent_until"))
    in_gap = (F.col("pass_time") > F.col("silent_from")) & (
        F.col("pass_time") < F.col("silent_until")
    )
    late_counts = (
        filter_usable_passages(passages)
        .withColumn("date", F.to_date("pass_time"))
        .join(gaps.withColumn("date", F.explode(dates)), ["device_id", "date"])
        .filter(in_gap & (F.col("ingest_time") >= F.col("silent_until")))
        .groupBy(*gap_keys)
        .agg(F.count("*").alias("delivered_later"))
    )
    return gaps.join(late_counts, gap_keys, "left").fillna(0, ["delivered_later"])


def device_coverage_audit(
    passages: DataFrame, location_lines: DataFrame, name_lines: DataFrame
) -> DataFrame:
    """Reconcile devices across the log and device files, flagging missing data in ``status``."""
    location_counts, name_counts = (
        entries.groupBy("device_id").agg(F.count("*").alias(count_col))
        for entries, count_col in (
            (parse_location_lines(location_lines), "location_lines"),
            (parse_name_lines(name_lines), "name_lines"),
        )
    )
    activity = (
        passages.filter(F.isnotnull("device_id"))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("passages"),
            F.max("ingest_time").alias("last_ingest_time"),
        )
    )
    status = (
        F.when(F.col("passages") == 0, "idle")
        .when(F.col("location_lines") == 0, "no_location")
        .when(F.col("name_lines") == 0, "no_name")
        .otherwise("ok")
    )
    return (
        location_counts.join(name_counts, "device_id", "full")
        .join(activity, "device_id", "full")
        .fillna(0, ["location_lines", "name_lines", "passages"])
        .withColumn("status", status)
    )


def _find_activity_gaps(passages: DataFrame, gap_threshold_s: int) -> DataFrame:
    """Find ingestion gaps longer than ``gap_threshold_s`` for each device.

    Such a gap cannot fit within a slot of ``gap_threshold_s`` seconds, so only the first and last
    ingest times of each slot need comparing.
    """
    slots = passages.groupBy(
        "device_id", slot_number("ingest_time", gap_threshold_s)
    ).agg(
        F.min("ingest_time").alias("first"), F.max("ingest_time").alias("silent_from")
    )
    end_of_log = passages.agg(F.max("ingest_time")).scalar()
    resumed_at = F.lead("first").over(Window.partitionBy("device_id").orderBy("first"))
    return (
        slots.filter(F.isnotnull("device_id"))
        .select(
            "device_id",
            "silent_from",
            F.coalesce(resumed_at, end_of_log).alias("silent_until"),
            resumed_at.isNull().alias("ongoing"),
        )
        .withColumn("silent_s", seconds_between("silent_from", "silent_until"))
        .filter(F.col("silent_s") > gap_threshold_s)
        .select("device_id", "silent_from", "silent_until", "silent_s", "ongoing")
    )
