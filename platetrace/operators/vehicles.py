"""Split the track of a cloned plate into one track per vehicle."""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.functions.travel import (
    degrees_to_km,
    implied_speed_mps,
    is_impossible_travel,
)
from platetrace.operators.detection import find_impossible_steps
from platetrace.operators.suspects import filter_suspect_sightings
from platetrace.operators.tracks import TRACK_ORDER
from platetrace.scale.hot_keys import hot_key_predicate
from platetrace.scale.parallelism import register_modules_by_value, shuffle_partitions
from platetrace.scale.scratch import materialize
from platetrace.settings import DEFAULT_RULE, DetectionRule

register_modules_by_value(__name__, degrees_to_km.__module__, DetectionRule.__module__)

# About two metres: a vehicle that much farther away can no longer tie after rounding.
_TIE_TOLERANCE_DEGREES = 2e-5


def split_cloned_tracks(
    passages: DataFrame,
    locations: DataFrame,
    rule: DetectionRule = DEFAULT_RULE,
    by_day: bool = False,
) -> DataFrame:
    """Assign a vehicle number to each point with coordinates, for plates with impossible steps.

    Each point is greedily assigned to the nearest vehicle that could have reached it, or else to
    a new one. Each assignment depends on all earlier ones, so a track is streamed in order. The
    only state is each vehicle's latest point, at most one per device. Hot keys (the longest
    tracks) run in separate tasks, which are scheduled first.

    With ``by_day``, state resets for each ``pass_date``, so even a single plate's track can be
    processed in parallel.
    """
    track_key = ["plate", "pass_date"] if by_day else ["plate"]
    suspects = materialize(
        find_impossible_steps(passages, locations, rule).select("plate"), "suspects"
    )
    points = (
        filter_suspect_sightings(passages, suspects)
        .select("plate", *TRACK_ORDER)
        .distinct()
    )
    points = points.join(locations, "device_id").withColumn(
        "pass_date", F.to_date("pass_time")
    )
    epoch_s = F.unix_seconds("pass_time").alias("second")
    points = materialize(
        points.select(*track_key, epoch_s, "device_id", "x", "y"), "points"
    )

    def assign_vehicles(tracks: DataFrame) -> DataFrame:
        schema = tracks.withColumn("vehicle_no", F.lit(None).cast("int")).schema
        return (
            tracks.repartition(shuffle_partitions(passages.sparkSession), *track_key)
            .sortWithinPartitions(*track_key, "second", "device_id")
            .mapInArrow(partial(_assign_vehicles_in_batches, rule, track_key), schema)
        )

    is_hot = hot_key_predicate(points, track_key)
    assignments = (
        assign_vehicles(points)
        if is_hot is None
        else assign_vehicles(points[is_hot]).union(assign_vehicles(points[~is_hot]))
    )
    assigned_points = materialize(assignments, "vehicles")
    vehicle_counts = assigned_points.groupBy(track_key).agg(
        F.max("vehicle_no").alias("vehicles")
    )
    pass_time = F.timestamp_seconds("second").alias("pass_time")
    return assigned_points.join(vehicle_counts, track_key).select(
        *track_key, pass_time, "device_id", "vehicle_no", "vehicles"
    )


def _assign_vehicles_in_batches(
    rule: DetectionRule, track: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_key = vehicles = None
    for batch in batches:
        vehicle_numbers = []
        columns = (
            batch[c].to_numpy(zero_copy_only=False)
            for c in ("x", "y", "second", *track)
        )
        for x, y, epoch_s, *row_key in zip(*(column.tolist() for column in columns)):
            if row_key != current_key:
                current_key, vehicles = row_key, []
            vehicle_numbers.append(_assign_vehicle(vehicles, x, y, epoch_s, rule))
        yield batch.append_column("vehicle_no", pa.array(vehicle_numbers, pa.int32()))


def _assign_vehicle(
    vehicles: list[tuple], x: float, y: float, epoch_s: int, rule: DetectionRule
) -> int:
    """Assign a point to the nearest feasible vehicle, or a new one, and return the vehicle number.

    ``vehicles`` holds ``(x, y, epoch_s, vehicle_no)`` sorted by ``x`` and is updated in place.
    Once a feasible vehicle is found, farther ones are pruned with a cheap coordinate check, and
    the search stops in each direction when the east-west distance alone exceeds the search radius.
    """
    best_metres = math.inf
    vehicle_no = len(vehicles) + 1
    best_index = None
    search_radius = math.inf
    start_index = bisect_left(vehicles, (x, y))
    for indices in (range(start_index, len(vehicles)), reversed(range(start_index))):
        for index in indices:
            prev_x, prev_y, prev_epoch_s, candidate_no = vehicles[index]
            if (dx := abs(prev_x - x)) > search_radius:
                break
            if (degrees := dx + abs(prev_y - y)) > search_radius:
                continue
            km = degrees_to_km(degrees)
            gap_s = (
                epoch_s - prev_epoch_s + rule.pad_s
                if epoch_s != prev_epoch_s
                else rule.zero_gap_s
            )
            metres = (km * 1000 + 0.5) // 1
            is_better = (metres, candidate_no) < (best_metres, vehicle_no)
            if is_better and not is_impossible_travel(
                km, implied_speed_mps(km, gap_s), rule
            ):
                best_metres = metres
                vehicle_no = candidate_no
                best_index = index
                search_radius = degrees + _TIE_TOLERANCE_DEGREES
    if best_index is not None:
        del vehicles[best_index]
    insort(vehicles, (x, y, epoch_s, vehicle_no))
    return vehicle_no
