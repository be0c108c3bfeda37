"""Distance, time and speed between two sightings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from platetrace.settings import DEFAULT_RULE, DetectionRule

EARTH_RADIUS_KM = 6371


def degrees_to_km(degrees: Column) -> Column:
    """Convert a great-circle arc from degrees to kilometres."""
    return degrees * math.pi * EARTH_RADIUS_KM / 180


def grid_distance_km(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Approximate driving distance as Manhattan distance, without latitude correction."""
    return degrees_to_km(F.abs(x1 - x2) + F.abs(y1 - y2))


def padded_gap_seconds(seconds: Column, rule: DetectionRule = DEFAULT_RULE) -> Column:
    """Return a hop's allowed travel time: the padded absolute gap, or ``zero_gap_s`` if it is 0."""
    return F.when(seconds == 0, rule.zero_gap_s).otherwise(F.abs(seconds) + rule.pad_s)


def implied_speed_mps(distance_km: Column, gap_s: Column) -> Column:
    """Return the speed needed to cover the distance in ``gap_s``, in metres per second."""
    return distance_km * 1000 / gap_s


def is_impossible_travel(
    distance_km: Column, speed_mps: Column, rule: DetectionRule = DEFAULT_RULE
) -> Column:
    """Return whether a hop exceeds both the speed and distance thresholds for a single vehicle."""
    return (speed_mps > rule.max_speed_mps) & (distance_km > rule.min_distance_km)
