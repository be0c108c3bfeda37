"""Approximate aggregations using bounded-size sketches, built map-side and merged post-shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.functions.parsing import is_placeholder
from platetrace.operators.passages import filter_sightings, filter_speed_readings
from platetrace.scale.fanout import tiled_join
from platetrace.scale.scratch import materialize

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_LOG_SIZE = 14
# 2**13 hashes: about 64 KB per device, and exact up to that many plates.
_THETA_LOG_SIZE = 13
_SKETCHES_PER_TILE_SIDE = 64
# The percentile rank error is at most 1/1000 of the group size.
_PERCENTILE_ACCURACY = 1000
# A frequent-items sketch has a maximum count error of 3.5 * rows / counters.
_COUNTERS_PER_SHARE = 16
_MERGE_GROUPS = 256


def daily_plate_sketches(passages: DataFrame) -> DataFrame:
    """Compute exact ``sightings`` and a HyperLogLog ``sketch`` of plates per device and date."""
    return (
        filter_sightings(passages)
        .groupBy("device_id", F.to_date("pass_time").alias("pass_date"))
        .agg(
            F.count("*").alias("sightings"),
            F.hll_sketch_agg(_plate_hash(), _HLL_LOG_SIZE).alias("sketch"),
        )
    )


def distinct_plate_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct plates per device and date, per device, per date and overall.

    Filter the daily sketches first to get estimates for any other set of devices or dates.
    """
    by_device = F.isnotnull("device_id")
    by_day = F.isnotnull("pass_date")
    grain = (
        F.when(by_device & by_day, "device_day")
        .when(by_device, "device")
        .when(by_day, "day")
        .otherwise("all")
    )
    estimates = sketches.cube("device_id", "pass_date").agg(
        F.sum("sightings").alias("sightings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("plates_estimate"),
    )
    return estimates.select(grain.alias("grain"), "*")


def speed_percentiles(passages: DataFrame) -> DataFrame:
    """Estimate the median, 85th and 95th percentile speed per device and hour of day."""
    quantiles = {"p50_speed": 0.5, "p85_speed": 0.85, "p95_speed": 0.95}
    speeds = F.percentile_approx(
        "speed", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        filter_speed_readings(passages)
        .groupBy("device_id", F.hour("pass_time").alias("hour_of_day"))
        .agg(
            F.count("*").alias("readings"),
            *(speeds[i].alias(c) for i, c in enumerate(quantiles)),
        )
    )


def frequent_plates(passages: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters: plate values that occur in at least ``1 / one_in`` of the rows.

    Results are approximate, but never include values below half that frequency.
    """
    num_counters = _COUNTERS_PER_SHARE * one_in
    sketch_agg = F.expr(f"approx_top_k_accumulate(plate, {num_counters})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary), {2 * one_in})"
    )
    # Merge sketches in two stages so that no task receives one from every input split. The second
    # stage uses a constant key, because Spark cannot combine the sketches of an empty partition.
    overall = (
        passages.filter(F.isnotnull("plate"))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(F.count("*").alias("rows"), sketch_agg.alias("summary"))
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("rows"), top_k.alias("leaders"))
    )
    return (
        overall.select("rows", F.inline("leaders").alias("plate", "rows_estimate"))
        .filter(F.col("rows_estimate") * one_in >= F.col("rows") * 0.75)
        .select(
            "plate",
            "rows_estimate",
            is_placeholder(F.col("plate")).alias("is_placeholder"),
        )
    )


def device_overlap(passages: DataFrame) -> DataFrame:
    """Estimate the number of distinct plates shared by each pair of devices.

    Each device is aggregated to a Theta sketch, so the join cost is independent of the log size.
    """
    sketches = materialize(
        filter_sightings(passages)
        .groupBy("device_id")
        .agg(F.theta_sketch_agg(_plate_hash(), _THETA_LOG_SIZE).alias("sketch")),
        "device-sketches",
    )
    tiles_per_side = F.lit(sketches.count() // _SKETCHES_PER_TILE_SIDE + 1)
    pairs = tiled_join(
        sketches.toDF("device_a", "sketch_a"),
        sketches.toDF("device_b", "sketch_b"),
        ids=("device_a", "device_b"),
        shape=(tiles_per_side, tiles_per_side),
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return pairs.filter(F.col("device_a") < F.col("device_b")).select(
        "device_a", "device_b", overlap.alias("shared_estimate")
    )


def _plate_hash() -> Column:
    """Hash the plate, since sketches ignore empty strings but these count as valid plates."""
    return F.xxhash64("plate")
