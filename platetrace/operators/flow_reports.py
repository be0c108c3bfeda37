"""Traffic flow reports.

Each report first aggregates the log by device and period, using partial aggregation before the
shuffle. Subsequent window functions process one row per period, regardless of device volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platetrace.functions.clock import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    QUARTER_HOUR_S,
    is_weekend,
    slot_number,
    floor_to_slot,
    slot_starts,
)
from platetrace.intervals import Interval
from platetrace.operators.flow import (
    FLOW_KEY,
    avg_speed,
    aggregate_flow_totals,
    pass_minute,
    sum_totals_exprs,
)
from platetrace.operators.passages import filter_speed_readings
from platetrace.scale.parallelism import shuffle_partitions
from platetrace.scale.quantiles import FREQUENCY, percentiles, value_counts
from platetrace.scale.scratch import materialize


def flow_rollup(passages: DataFrame) -> DataFrame:
    """Roll up flow by hour and by day, per device and network-wide (null ``device_id``)."""
    hourly = aggregate_flow_totals(
        passages, floor_to_slot("pass_time", HOUR_S).alias("hour")
    )
    grains = [["device_id", "hour"], ["device_id", "day"], ["hour"], ["day"]]
    scope = F.when(F.isnull("device_id"), "network").otherwise("device")
    period = F.when(F.isnull("hour"), "day").otherwise("hour")
    return (
        hourly.withColumns(
            {"day": floor_to_slot("hour", DAY_S), "member": F.col("device_id")}
        )
        .groupingSets(grains, "device_id", "hour", "day")
        .agg(*sum_totals_exprs(), F.count_distinct("member").alias("devices"))
        .select(
            F.concat_ws("_", scope, period).alias("grain"),
            "device_id",
            F.coalesce("hour", "day").alias("period_start"),
            "vehicle_count",
            avg_speed(),
            "devices",
        )
    )


def flow_series(passages: DataFrame, period: Interval, slot_s: int) -> DataFrame:
    """Build a dense flow time series over ``period`` for every device that ever had traffic."""
    # Rows outside the period go into a null slot, used only to keep their device in the grid.
    slot = F.when(period.contains("pass_time"), floor_to_slot("pass_time", slot_s))
    observed = materialize(
        aggregate_flow_totals(passages, slot.alias("slot_start")), "slot-totals"
    )
    devices = observed.select("device_id").distinct()
    grid = devices.repartition(
        shuffle_partitions(passages.sparkSession), "device_id"
    ).withColumn("slot_start", F.explode(slot_starts(period, slot_s)))
    return grid.join(observed, ["device_id", "slot_start"], "left").select(
        "device_id",
        "slot_start",
        F.isnotnull("vehicle_count").alias("observed"),
        F.coalesce("vehicle_count", F.lit(0)).alias("vehicle_count"),
        avg_speed(),
    )


def flow_series_filled(
    passages: DataFrame, period: Interval, slot_s: int = QUARTER_HOUR_S
) -> DataFrame:
    """Return :func:`flow_series` with ``avg_speed`` forward-filled into ``filled_speed``."""
    running_window = Window.partitionBy("device_id").orderBy("slot_start")
    filled_speed = F.last("avg_speed", ignorenulls=True).over(running_window)
    return flow_series(passages, period, slot_s).withColumn(
        "filled_speed", filled_speed
    )


def lane_direction_flow(passages: DataFrame) -> DataFrame:
    """Compute daily flow per device, direction and lane, and each lane's share of its direction."""
    direction_keys = ["device_id", "pass_date", "direction"]
    direction_total = F.sum("vehicle_count").over(Window.partitionBy(*direction_keys))
    totals = aggregate_flow_totals(
        passages, F.to_date("pass_time").alias("pass_date"), "direction", "lane"
    )
    share = F.try_divide("vehicle_count", direction_total).alias("lane_share")
    return totals.select(*direction_keys, "lane", "vehicle_count", avg_speed(), share)


def peak_hour_per_device(minute_flow: DataFrame) -> DataFrame:
    """Find the busiest 60-minute window per device and date, truncating windows at midnight."""
    day_keys = ["device_id", "pass_date"]
    day_window = Window.partitionBy(*day_keys).orderBy(slot_number("minute", MINUTE_S))

    def cumulative_count(minutes_ahead: int) -> Column:
        frame = day_window.rangeBetween(Window.unboundedPreceding, minutes_ahead)
        return F.sum("vehicle_count").over(frame)

    volume = cumulative_count(59) - cumulative_count(0) + F.col("vehicle_count")
    return (
        minute_flow.withColumn("pass_date", F.to_date("minute"))
        .withColumn("volume", volume)
        .groupBy(*day_keys)
        .agg(
            F.min_by("minute", F.struct(-F.col("volume"), "minute")).alias(
                "peak_start"
            ),
            F.max("volume").alias("peak_count"),
            F.sum("vehicle_count").alias("day_count"),
        )
        .withColumn("peak_share", F.try_divide("peak_count", "day_count"))
    )


def congestion_episodes(
    passages: DataFrame,
    free_flow_pct: int = 85,
    speed_ratio: float = 0.5,
    min_readings: int = 3,
) -> DataFrame:
    """Find runs of consecutive congested 15-minute slots for each device.

    A slot is congested if its median speed is below ``speed_ratio`` times the device's free-flow
    speed, defined as the ``free_flow_pct``-th percentile of all its speeds.
    """
    slot = slot_number("pass_time", QUARTER_HOUR_S).alias("slot")
    readings = value_counts(filter_speed_readings(passages), "device_id", slot, "speed")
    readings = materialize(readings, "speed-counts")
    free_flow = percentiles(
        readings, ["device_id"], "speed", {"free_speed": free_flow_pct}, band_width=1
    )
    count = F.sum(FREQUENCY).alias("readings")
    slot_medians = percentiles(
        readings, ["device_id", "slot"], "speed", {"median": 50}, [count]
    )
    # Gaps and islands: slot minus row number is constant within a run of consecutive slots.
    run_id = F.col("slot") - F.row_number().over(
        Window.partitionBy("device_id").orderBy("slot")
    )
    return (
        slot_medians.filter(F.col("readings") >= min_readings)
        .join(free_flow, "device_id")
        .filter(F.col("median") < F.col("free_speed") * speed_ratio)
        .withColumn("run", run_id)
        .groupBy("device_id", "run")
        .agg(
            F.timestamp_seconds(F.min("slot") * QUARTER_HOUR_S).alias("start_time"),
            F.timestamp_seconds((F.max("slot") + 1) * QUARTER_HOUR_S).alias("end_time"),
            F.sum("readings").alias("readings"),
            F.min("median").alias("lowest_median"),
            F.max("free_speed").alias("free_speed"),
        )
        .drop("run")
    )


def flow_anomalies(
    passages: DataFrame, period: Interval, max_score: float = 3.0
) -> DataFrame:
    """Find hourly count outliers against the median per device, hour and weekday/weekend.

    The score is the deviation from the median, scaled by the expected Poisson noise.
    """
    hourly = flow_series(passages, period, HOUR_S).withColumnRenamed(
        "slot_start", "hour_start"
    )
    baseline_window = Window.partitionBy(
        "device_id", F.hour("hour_start"), is_weekend("hour_start")
    )
    expected = F.col("expected_count")
    return (
        hourly.select("device_id", "hour_start", "vehicle_count")
        .withColumn("expected_count", F.median("vehicle_count").over(baseline_window))
        .withColumn("score", (F.col("vehicle_count") - expected) / F.sqrt(expected + 1))
        .filter(F.abs("score") > max_score)
        .withColumn("kind", F.when(F.col("score") > 0, "surge").otherwise("drop"))
    )


def flow_overwrite_audit(passages: DataFrame) -> DataFrame:
    """Compare full and last-run metrics for minutes ingested across multiple one-minute runs.

    A sink that overwrites each minute instead of accumulating would show only the last run.
    """
    runs = aggregate_flow_totals(
        passages, pass_minute(), floor_to_slot("ingest_time", MINUTE_S).alias("run")
    )
    return (
        runs.groupBy(*FLOW_KEY)
        .agg(
            F.try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("avg_speed"),
            F.sum("vehicle_count").alias("vehicle_count"),
            F.count("*").alias("runs"),
            F.max("run").alias("last_run"),
            F.max_by(avg_speed(), "run").alias("last_avg_speed"),
            F.max_by("vehicle_count", "run").alias("last_vehicle_count"),
        )
        .filter(F.col("runs") > 1)
    )
