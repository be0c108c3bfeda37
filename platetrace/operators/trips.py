"""Sessionize tracks into trips, splitting on gaps of more than 30 minutes between sightings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platetrace.functions.clock import seconds_between, slot_number
from platetrace.operators.hops import hop_distance
from platetrace.operators.passages import filter_sightings
from platetrace.operators.tracks import TRACK_ORDER, track_timeline
from platetrace.settings import TRIP_GAP_S

TRIP_COLUMNS = (
    "start_time",
    "end_time",
    "origin_device_id",
    "destination_device_id",
    "points",
)


def plate_trips(passages: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """Return one row per trip, numbered per plate, with ``distance_km`` if given ``locations``."""
    timeline = track_timeline(passages)
    steps = timeline.distinct_with_previous(filter_sightings(passages))
    steps = timeline.with_run_number(steps, "trip_no", TRIP_GAP_S)
    agg_exprs = _trip_agg_exprs()
    if locations is not None:
        steps = hop_distance(steps, locations)
        within_trip = seconds_between("prev_pass_time", "pass_time") <= TRIP_GAP_S
        step_distance_km = F.when(within_trip, F.col("distance_km")).otherwise(0.0)
        agg_exprs.append(F.sum(step_distance_km).alias("distance_km"))
    return steps.groupBy("plate", "trip_no").agg(*agg_exprs)


def origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Aggregate trips of two or more points by origin, destination and departure hour."""
    hour_of_day = F.hour("start_time").alias("hour_of_day")
    return (
        trips.filter(F.col("points") > 1)
        .groupBy("origin_device_id", "destination_device_id", hour_of_day)
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("plate").alias("plates"),
            F.avg(seconds_between("start_time", "end_time")).alias("avg_duration_s"),
        )
    )


def extend_trips(trips: DataFrame, new_points: DataFrame) -> DataFrame:
    """Merge new points into trips; a point may start, extend, fall within or connect trips.

    ``new_points`` must be deduplicated and not yet part of any trip. ``changed`` flags the trips
    that gained a point. A plate's points in the same 30-minute slot always share a trip, so they
    are pre-aggregated before the sort, which limits each plate to two rows per slot in its task.
    """
    # Repartition first to avoid map-side aggregation: aggregated rows are much wider than raw
    # points, and each input task holds few points per group.
    segments = (
        new_points.withColumn("half_hour", slot_number("pass_time", TRIP_GAP_S))
        .repartition("plate", "half_hour")
        .groupBy("plate", "half_hour")
        .agg(*_trip_agg_exprs())
    )
    segments = segments.select(
        "plate", *TRIP_COLUMNS, F.lit(True).alias("changed")
    ).union(trips.select("plate", *TRIP_COLUMNS, F.lit(False)))
    plate_window = Window.partitionBy("plate").orderBy("start_time")
    max_prev_end = F.max("end_time").over(
        plate_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_trip = F.when(
        seconds_between(max_prev_end, "start_time") <= TRIP_GAP_S, 0
    ).otherwise(1)
    start_point = F.struct("start_time", "origin_device_id")
    end_point = F.struct("end_time", "destination_device_id")
    return (
        segments.withColumn("starts_trip", starts_trip)
        .withColumn("trip_no", F.sum("starts_trip").over(plate_window))
        .groupBy("plate", "trip_no")
        .agg(
            F.min(start_point).alias("first"),
            F.max(end_point).alias("last"),
            F.sum("points").alias("points"),
            F.bool_or("changed").alias("changed"),
        )
        .select("plate", "first.*", "last.*", "points", "changed")
    )


def _trip_agg_exprs() -> list[Column]:
    point = F.struct(*TRACK_ORDER)
    return [
        F.min("pass_time").alias("start_time"),
        F.max("pass_time").alias("end_time"),
        F.min(point).device_id.alias("origin_device_id"),
        F.max(point).device_id.alias("destination_device_id"),
        F.count("*").alias("points"),
    ]
