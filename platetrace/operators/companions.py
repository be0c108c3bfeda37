"""Build the companion index and find vehicles that travel together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.graphs.components import connected_components
from platetrace.operators.flow import pass_minute
from platetrace.operators.meetings import (
    CROWD,
    PAIR,
    distinct_devices,
    frequent_pairs,
    heading,
    meetings_of_frequent_pairs,
    top_partners,
)
from platetrace.operators.passages import filter_sightings
from platetrace.scale.fanout import explode_symmetric_pair
from platetrace.scale.scratch import materialize

BUCKET_KEYS = ("device_id", "direction", "minute")


def build_bucket_entries(passages: DataFrame) -> DataFrame:
    """Return the bucket keys and plate of every sighting, without deduplicating."""
    return filter_sightings(passages).select(
        "device_id", "direction", pass_minute(), "plate"
    )


def build_companion_index(entries: DataFrame) -> DataFrame:
    """Return one row per bucket with its sorted, distinct ``plates`` and their ``plate_count``."""
    return (
        entries.groupBy(*BUCKET_KEYS)
        .agg(F.sort_array(F.collect_set("plate")).alias("plates"))
        .withColumn("plate_count", F.size("plates").cast("bigint"))
    )


def find_companion_pairs(
    entries: DataFrame, min_devices: int = 3, crowd: int = CROWD
) -> DataFrame:
    """Return the plate pairs that share buckets at ``min_devices`` or more devices.

    ``crowd`` only affects the execution strategy (see :mod:`platetrace.operators.meetings`).
    """
    return frequent_pairs(
        _select_bucket_visits(entries), min_devices, crowd
    ).withColumnsRenamed(
        {"cells": "buckets", "first_slot": "first_minute", "last_slot": "last_minute"}
    )


def find_companion_groups(pairs: DataFrame, min_days: int = 3) -> DataFrame:
    """Find the connected components of the companion pairs seen on ``min_days`` or more dates.

    Returns ``plate, group_id, group_size, links``. ``group_id`` is the group's minimum plate.
    """
    edges = materialize(pairs.filter(F.col("days") >= min_days).select(*PAIR), "links")
    members = connected_components(edges.toDF("a", "b")).toDF("plate", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    degrees = (
        edges.select(explode_symmetric_pair(*PAIR, ("plate", "partner")))
        .groupBy("plate")
        .agg(F.count("*").alias("links"))
    )
    groups = members.join(group_sizes, "group_id").join(degrees, "plate")
    return groups.select("plate", "group_id", "group_size", "links")


def suspect_companions(
    entries: DataFrame, suspects: DataFrame, limit: int = 5, crowd: int = CROWD
) -> DataFrame:
    """Return each suspect's top companions, ranked by the number of devices with shared buckets."""
    suspects = materialize(suspects.select("plate").distinct(), "suspects")
    return top_partners(_select_bucket_visits(entries), suspects, limit, crowd).select(
        "plate",
        F.col("place").alias("companion_rank"),
        F.col("partner").alias("companion_plate"),
        "devices",
        F.col("cells").alias("buckets"),
    )


def follower_pairs(
    passages: DataFrame, max_gap_s: int = 30, min_devices: int = 5, crowd: int = CROWD
) -> DataFrame:
    """Return the leader-follower pairs that pass close together at ``min_devices`` or more devices.

    Time is binned into slots that each overlap the next by ``max_gap_s``, so a follower always
    appears in its leader's slot. An encounter is counted only in that slot.
    """
    slot_s = 2 * max_gap_s
    epoch_s = F.unix_seconds("pass_time")
    slots = F.sequence(
        F.floor((epoch_s - max_gap_s) / slot_s), F.floor(epoch_s / slot_s)
    )
    visits = filter_sightings(passages).select(
        "plate",
        F.explode(slots).alias("slot"),
        "device_id",
        heading(),
        epoch_s.alias("second"),
    )
    visits = visits.withColumn("second", F.col("second") - F.col("slot") * slot_s)
    a_leads = F.col("second_a") < F.col("second_b")
    return (
        meetings_of_frequent_pairs(visits, min_devices, crowd)
        .withColumn("gap_s", F.abs(F.col("second_a") - F.col("second_b")))
        .filter(F.col("gap_s").between(1, max_gap_s))
        .filter(F.least("second_a", "second_b") < slot_s)
        .groupBy(
            F.when(a_leads, F.col("plate_a"))
            .otherwise(F.col("plate_b"))
            .alias("leader_plate"),
            F.when(a_leads, F.col("plate_b"))
            .otherwise(F.col("plate_a"))
            .alias("follower_plate"),
        )
        .agg(
            F.count("*").alias("encounters"),
            distinct_devices(),
            F.avg("gap_s").alias("avg_gap_s"),
        )
        .filter(F.col("devices") >= min_devices)
    )


def _select_bucket_visits(entries: DataFrame) -> DataFrame:
    return entries.select(
        F.col("minute").alias("slot"), "device_id", heading(), "plate"
    )
