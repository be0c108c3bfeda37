"""Rankings and full tracks of suspect plates, for review by officers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.operators.detection import warning_condition
from platetrace.operators.hops import arrival_timeline, measure_hops
from platetrace.operators.passages import filter_sightings
from platetrace.operators.state import ARRIVAL_ORDER, STATE_COLUMNS
from platetrace.operators.tracks import TRACK_ORDER, track_timeline
from platetrace.scale.joins import broadcast_if_small
from platetrace.scale.ranking import with_global_rank
from platetrace.scale.scratch import materialize
from platetrace.settings import DEFAULT_RULE, DetectionRule


def rank_suspect_plates(warnings: DataFrame) -> DataFrame:
    """Aggregate warnings per plate and rank by days with warnings, then by warning count.

    Days take precedence because a single faulty device can raise many warnings in one day.
    """
    device_columns = ("prev_device_id", "device_id")
    plate_stats = warnings.groupBy("plate").agg(
        F.count("*").alias("warnings"),
        F.count_distinct(F.to_date("pass_time")).alias("warning_days"),
        F.count_distinct(F.least(*device_columns), F.greatest(*device_columns)).alias(
            "device_pairs"
        ),
        F.min("pass_time").alias("first_warning"),
        F.max("pass_time").alias("last_warning"),
        F.max("speed_mps").alias("max_speed_mps"),
    )
    order = [F.desc("warning_days"), F.desc("warnings"), "plate"]
    ranked = with_global_rank(plate_stats, order, "suspect_rank")
    return ranked.select("plate", "suspect_rank", *plate_stats.drop("plate").columns)


def suspect_tracks(
    passages: DataFrame,
    warnings: DataFrame,
    locations: DataFrame,
    device_names: DataFrame,
) -> DataFrame:
    """Return the numbered track points of plates with warnings, with device names and coordinates.

    ``in_warning`` flags the points at either end of a hop that raised a warning.
    """
    warnings = materialize(warnings, "warnings")
    point_key = ["plate", *TRACK_ORDER]
    warning_points = (
        warnings.select(*point_key)
        .union(warnings.select("plate", "prev_time", "prev_device_id"))
        .distinct()
        .withColumn("in_warning", F.lit(True))
    )
    timeline = track_timeline(passages)
    points = timeline.distinct_with_previous(
        filter_suspect_sightings(passages, warnings)
    )
    return (
        timeline.with_running_total(points, "point_no", F.lit(1))
        .join(warning_points, point_key, "left")
        .join(device_names, "device_id", "left")
        .join(locations, "device_id", "left")
        .select(
            "plate", "point_no", *TRACK_ORDER, "device_name", "x", "y", "in_warning"
        )
        .fillna(False, ["in_warning"])
    )


def add_running_warning_count(
    passages: DataFrame,
    prior_state: DataFrame,
    locations: DataFrame,
    rule: DetectionRule = DEFAULT_RULE,
) -> DataFrame:
    """Deduplicate sightings and add ``warnings_so_far``, an inclusive running count per plate.

    ``prior_state`` holds each plate's previous sighting and its ``warnings_so_far`` at that point.
    ``may_be_last`` is true for each plate's last sighting, with a few false positives on hot keys.
    """
    columns = ["plate", *ARRIVAL_ORDER]
    sightings = filter_sightings(passages).select(*columns)
    sightings = sightings.unionByName(
        prior_state.select(*STATE_COLUMNS), allowMissingColumns=True
    )
    timeline = arrival_timeline(passages)
    hops = timeline.distinct_with_previous(sightings).withColumnRenamed(
        "prev_pass_time", "prev_time"
    )
    hops = measure_hops(hops, locations, rule)
    prior_count = F.col("warnings_so_far")
    suspects = prior_state.filter(prior_count > 0).select(
        "plate", prior_count.alias("earlier")
    )
    suspects = broadcast_if_small(suspects, "suspects")
    total_count = F.col("raised") + F.coalesce("earlier", F.lit(0))
    return (
        timeline.with_running_total(hops, "raised", warning_condition(rule).cast("int"))
        .withColumn("may_be_last", F.isnull(F.lead("pass_time").over(timeline.window)))
        .filter(F.isnotnull("ingest_time"))
        .join(suspects, "plate", "left")
        .select(*columns, total_count.alias("warnings_so_far"), "may_be_last")
    )


def filter_suspect_sightings(passages: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return the sightings of the plates in ``suspects``."""
    return filter_sightings(
        passages.join(suspects.select("plate").distinct(), "plate", "left_semi")
    )
