"""Measure how thresholds, faulty devices and coordinate corrections affect warnings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.operators.detection import filter_impossible_travel, warning_condition
from platetrace.operators.hops import measure_hops
from platetrace.settings import DEFAULT_RULE, DetectionRule

_THRESHOLD_COLUMNS = ["max_speed_mps", "min_distance_km"]


def warning_threshold_sweep(
    hops: DataFrame,
    speeds_mps: Sequence[float] = (20, 25, 30, 35, 40, 50),
    distances_km: Sequence[float] = (1, 2, 3, 5, 10),
) -> DataFrame:
    """Count warnings and flagged plates in measured hops for each combination of thresholds."""

    def with_thresholds(df: DataFrame) -> DataFrame:
        df = df.withColumn("max_speed_mps", F.explode(F.lit(list(speeds_mps))))
        return df.withColumn("min_distance_km", F.explode(F.lit(list(distances_km))))

    prefilter_rule = DetectionRule(
        max_speed_mps=min(speeds_mps), min_distance_km=min(distances_km)
    )
    counts = (
        with_thresholds(filter_impossible_travel(hops, prefilter_rule))
        .filter(F.col("speed_mps") > F.col("max_speed_mps"))
        .filter(F.col("distance_km") > F.col("min_distance_km"))
        .groupBy(*_THRESHOLD_COLUMNS)
        .agg(F.count("*").alias("warnings"), F.count_distinct("plate").alias("plates"))
    )
    grid = with_thresholds(hops.sparkSession.range(1)).select(*_THRESHOLD_COLUMNS)
    return grid.join(counts, _THRESHOLD_COLUMNS, "left").fillna(
        0, ["warnings", "plates"]
    )


def warning_rate_by_device_pair(
    hops: DataFrame, rule: DetectionRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the warning rate of measured hops for each ordered device pair with a warning.

    Warnings on most of a pair's traffic indicate wrong coordinates or clocks, not cloned plates.
    """
    pair_columns = ["prev_device_id", "device_id", "distance_km"]
    return (
        hops.groupBy(*pair_columns, "plate")
        .agg(
            F.count("*").alias("hops"),
            F.count_if(warning_condition(rule)).alias("warnings"),
        )
        .groupBy(*pair_columns)
        .agg(
            F.sum("hops").alias("hops"),
            F.count("*").alias("plates"),
            F.sum("warnings").alias("warnings"),
            F.count_if(F.col("warnings") > 0).alias("warned_plates"),
        )
        .filter(F.col("warnings") > 0)
        .withColumn("warning_rate", F.col("warnings") / F.col("hops"))
    )


def recheck_hops(
    hops: DataFrame,
    old_locations: DataFrame,
    new_locations: DataFrame,
    rule: DetectionRule = DEFAULT_RULE,
) -> DataFrame:
    """Remeasure hops with corrected coordinates and return those whose warning changes.

    ``outcome`` is ``withdrawn``, ``added``, or ``remeasured`` if the warning still applies at a
    different speed. ``old_speed_mps`` is the speed computed from the old coordinates.
    """
    old_hops = measure_hops(hops, old_locations, rule).select(
        *hops.columns,
        F.col("speed_mps").alias("old_speed_mps"),
        warning_condition(rule).alias("warned")
    )
    outcome = (
        F.when(F.col("warned") & ~warning_condition(rule), "withdrawn")
        .when(~F.col("warned") & warning_condition(rule), "added")
        .when(
            F.col("warned") & (F.col("speed_mps") != F.col("old_speed_mps")),
            "remeasured",
        )
    )
    rechecked = measure_hops(old_hops, new_locations, rule).withColumn(
        "outcome", outcome
    )
    return rechecked.filter(F.isnotnull("outcome")).drop("warned")
