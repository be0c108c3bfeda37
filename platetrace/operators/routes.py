"""Route analytics derived from legs: travel times, frequent routes and device miss rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.operators.tracks import LINK_KEY, last_steps_are_legs, track_steps
from platetrace.scale.quantiles import FREQUENCY, percentiles
from platetrace.scale.ranking import top_per_group
from platetrace.scale.timeline import lag_column_name


def leg_statistics(legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``legs, plates, median_s, p95_s, avg_s`` for legs grouped by ``keys``."""
    count = F.sum(FREQUENCY)
    mean = F.sum(F.col("duration_s") * F.col(FREQUENCY)) / count
    durations = percentiles(
        legs,
        keys,
        "duration_s",
        {"median_s": 50, "p95_s": 95},
        extra=[count.alias("legs"), mean.alias("avg_s")],
    )
    plate_counts = legs.groupBy(*keys).agg(F.count_distinct("plate").alias("plates"))
    statistics = durations.join(plate_counts, list(keys))
    return statistics.select(*keys, "legs", "plates", "median_s", "p95_s", "avg_s")


def link_travel_times(legs: DataFrame) -> DataFrame:
    """Compute median, p95 and mean travel times per device-to-device link and departure hour."""
    legs_with_hour = legs.withColumn("hour_of_day", F.hour("from_time"))
    return leg_statistics(legs_with_hour, [*LINK_KEY, "hour_of_day"])


def frequent_routes(
    passages: DataFrame, lengths: Sequence[int] = (3, 4, 5), limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` non-stop device sequences of each length by distinct plate count."""
    routes = F.array(*map(_route_ending_here, lengths))
    counts = (
        track_steps(passages, depth=max(lengths) - 1)
        .select("plate", F.explode(routes).alias("route"))
        .filter(F.isnotnull("route"))
        .groupBy("route")
        .agg(
            F.count_distinct("plate").alias("plates"), F.count("*").alias("traversals")
        )
        .withColumn("route_length", F.size("route"))
    )
    order = [F.desc("plates"), F.desc("traversals"), "route"]
    ranked = top_per_group(counts, ["route_length"], order, limit, "route_rank")
    return ranked.select("route_length", "route_rank", "route", "plates", "traversals")


def device_miss_rates(passages: DataFrame) -> DataFrame:
    """Estimate the fraction of passing vehicles that each device fails to read.

    If most vehicles going from A to C are seen at B, those that appear to go directly from A to C
    were probably missed by B.
    """
    route_counts = (
        track_steps(passages, depth=2)
        .select(
            F.explode(F.array(_route_ending_here(2), _route_ending_here(3))).alias(
                "route"
            )
        )
        .filter(F.isnotnull("route"))
        .groupBy("route")
        .agg(F.count("*").alias("times"))
    )
    origin = F.element_at("route", 1)
    destination = F.element_at("route", -1)
    is_direct = F.size("route") == 2
    via_sort_key = F.struct(
        -F.col("times"), F.element_at("route", 2).alias("device_id"), "times"
    )
    return (
        route_counts.filter(origin != destination)
        .groupBy(origin, destination)
        .agg(
            F.min(F.when(~is_direct, via_sort_key)).alias("usual"),
            F.sum(F.when(is_direct, F.col("times")).otherwise(0)).alias("direct"),
        )
        .filter(F.col("usual.times") > F.col("direct"))
        .groupBy("usual.device_id")
        .agg(F.sum("usual.times").alias("seen"), F.sum("direct").alias("skipped"))
        .withColumn("miss_rate", F.col("skipped") / (F.col("seen") + F.col("skipped")))
    )


def _route_ending_here(length: int) -> Column:
    """Return the last ``length`` devices at a track step, or null if not connected by legs."""
    device_cols = (
        lag_column_name("device_id", offset) for offset in reversed(range(length))
    )
    return F.when(last_steps_are_legs(length - 1), F.array(*device_cols))
