"""Detect impossible travel between any two points of a track, not only consecutive ones.

Three optimizations avoid a full self-join of each plate's points:

* Running maxima show in one pass that most points are reachable from every earlier point.
* Most remaining points conflict with the previous point and need no further search.
* Only the latest of a plate's earlier points at each device matters. Tracks are therefore split
  into blocks, and an unresolved point is compared only with its own block and one forward-filled
  point per device.
"""

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platetrace.functions.clock import seconds_between
from platetrace.functions.travel import (
    degrees_to_km,
    grid_distance_km,
    implied_speed_mps,
    is_impossible_travel,
    padded_gap_seconds,
)
from platetrace.operators.detection import warning_condition
from platetrace.operators.hops import MEASURE_COLUMNS, PAIR_COLUMNS, measure_hops
from platetrace.operators.passages import filter_sightings
from platetrace.operators.tracks import TRACK_ORDER, track_timeline
from platetrace.scale.fanout import explode_range
from platetrace.scale.scratch import materialize
from platetrace.settings import DEFAULT_RULE, DetectionRule

# Absorbs rounding error in the running maxima: the prefilter must never give a false negative.
_TOLERANCE_S = 1.0


def conflicting_sightings(
    passages: DataFrame,
    locations: DataFrame,
    rule: DetectionRule = DEFAULT_RULE,
    block_points: int = 128,
) -> DataFrame:
    """Return each point that is unreachable from an earlier point, with the latest such point.

    Unlike in live detection, sightings in the same second can also conflict.
    """
    rule = replace(rule, zero_gap_s=max(rule.pad_s, 1))
    points = materialize(
        _prefilter_points(passages, locations, rule, block_points), "points"
    )
    adjacent_conflicts = points.filter("settled").select(*PAIR_COLUMNS)
    pairs = adjacent_conflicts.unionByName(_find_latest_conflicts(points, rule))
    return measure_hops(pairs, locations, rule).select(
        "plate",
        *TRACK_ORDER,
        F.col("prev_time").alias("other_time"),
        F.col("prev_device_id").alias("other_device_id"),
        *MEASURE_COLUMNS,
    )


def _prefilter_points(
    passages: DataFrame, locations: DataFrame, rule: DetectionRule, block_points: int
) -> DataFrame:
    """Return the points with known coordinates, adding ``block``, ``settled`` and ``open``.

    ``settled`` flags a conflict with the previous point. ``open`` flags an unresolved point that
    may still conflict with an earlier one.
    """
    timeline = track_timeline(passages)
    located = filter_sightings(passages).join(locations, "device_id", "left_semi")
    steps = timeline.with_running_total(
        timeline.distinct_with_previous(located), "no", F.lit(1)
    )
    steps = measure_hops(
        steps.withColumnRenamed("prev_pass_time", "prev_time"), locations, rule
    )
    terms = _prefilter_terms(rule)
    may_conflict = (
        F.col(name) >= term + rule.pad_s - _TOLERANCE_S for name, term in terms.items()
    )
    return timeline.with_earlier_maxima(
        steps.join(locations, "device_id"), terms
    ).select(
        *PAIR_COLUMNS,
        "x",
        "y",
        F.floor(F.col("no") / block_points).alias("block"),
        warning_condition(rule).alias("settled"),
        (~warning_condition(rule) & reduce(or_, may_conflict)).alias("open"),
    )


def _prefilter_terms(rule: DetectionRule) -> dict[str, Column]:
    """Build the four per-point terms whose running maxima the prefilter checks.

    A point is reachable from all earlier points if each term exceeds its maximum over them.
    Manhattan distance is the maximum of the four signed sums of the coordinate differences. For
    each sum, the speed constraint separates into one term per point: its timestamp plus the
    signed travel time from the origin.
    """
    x = F.col("x")
    y = F.col("y")
    epoch_s = F.unix_seconds("pass_time")
    return {
        f"_latest_{index}": epoch_s
        + degrees_to_km(projection) * 1000 / rule.max_speed_mps
        for index, projection in enumerate((x + y, x - y, y - x, -x - y))
    }


def _find_latest_conflicts(points: DataFrame, rule: DetectionRule) -> DataFrame:
    """Return the latest earlier point that conflicts with each unresolved (``open``) point."""
    columns = ["plate", "block", *TRACK_ORDER, "x", "y"]
    unresolved = points.filter("open").select(*columns)
    last_blocks = unresolved.groupBy("plate").agg(F.max("block").alias("last_block"))
    history = points.join(last_blocks, "plate").filter(
        F.col("block") <= F.col("last_block")
    )
    candidates = history.select(*columns).union(
        _forward_fill_block_points(history).select(*columns)
    )
    candidates = candidates.toDF(
        "plate", "block", "prev_time", "prev_device_id", "x0", "y0"
    )

    earlier_point = F.struct("prev_time", "prev_device_id")
    distance_km = grid_distance_km(F.col("x0"), F.col("y0"), F.col("x"), F.col("y"))
    gap_s = padded_gap_seconds(seconds_between("prev_time", "pass_time"), rule)
    return (
        unresolved.join(candidates, ["plate", "block"])
        .filter(earlier_point < F.struct(*TRACK_ORDER))
        .filter(
            is_impossible_travel(
                distance_km, implied_speed_mps(distance_km, gap_s), rule
            )
        )
        .groupBy("plate", *TRACK_ORDER)
        .agg(F.max(earlier_point).alias("other"))
        .select("plate", "other.*", *TRACK_ORDER)
    )


def _forward_fill_block_points(points: DataFrame) -> DataFrame:
    """Forward-fill each block's latest point per device through the next block with a newer one."""
    latest_points = points.groupBy(
        "plate", "device_id", "x", "y", "last_block", "block"
    ).agg(F.max("pass_time").alias("pass_time"))
    next_block = F.lead("block").over(
        Window.partitionBy("plate", "device_id").orderBy("block")
    )
    fill_ranges = latest_points.withColumns(
        {"first": F.col("block") + 1, "last": F.coalesce(next_block, "last_block")}
    )
    return explode_range(fill_ranges, F.col("first"), F.col("last"), "block")
