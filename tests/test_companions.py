"""Tests for exact pair mining in large buckets without pair explosion, and for convoy tracking."""

import pytest
from pyspark.sql import functions as F

from platetrace import Dataset
from platetrace.operators import companions, convoys, tracks
from platetrace.operators.detection import find_impossible_hops
from platetrace.plans import sql
from tests import town
from tests.comparison import assert_matches_sql, collect_sorted
from tests.town import read

CROWD_SIZE = 60_000


@pytest.fixture(scope="module")
def stadium(spark):
    """Return two buckets of the same 60,000 plates, or 3.6 billion pairs if fully enumerated.

    Only plates 7 and 8 also co-occur at a third device.
    """
    all_plates_df = spark.range(CROWD_SIZE).withColumn(
        "device_id", F.explode(F.lit(["IN", "OUT"]))
    )
    companion_pair_df = spark.range(7, 9).withColumn("device_id", F.lit("HOME"))
    return all_plates_df.union(companion_pair_df).select(
        "device_id",
        F.lit(None).cast("string").alias("direction"),
        F.timestamp_seconds(F.lit(0)).alias("minute"),
        F.format_string("%05d", "id").alias("plate"),
    )


def test_suspect_companions_are_independent_of_bucket_size_threshold(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    suspects_df = find_impossible_hops(dataset.passages, dataset.locations)

    companions_df = companions.suspect_companions(
        companions.build_bucket_entries(dataset.passages), suspects_df, crowd=2
    )

    assert_matches_sql(companions_df, sql.load_statement("suspect_companions"), odd_dir)


def test_finds_companion_pair_in_large_buckets(stadium):
    pairs_df = companions.find_companion_pairs(stadium)

    assert collect_sorted(pairs_df.select("plate_a", "plate_b", "buckets")) == [
        ("00007", "00008", 3)
    ]


def test_finds_companions_for_every_suspect_in_large_buckets(stadium):
    companions_df = companions.suspect_companions(stadium, stadium, limit=2)

    assert companions_df.count() == 2 * CROWD_SIZE
    assert collect_sorted(companions_df.filter("plate IN ('00000', '00008')")) == [
        ("00000", 1, "00001", 2, 2),
        ("00000", 2, "00002", 2, 2),
        ("00008", 1, "00007", 3, 3),
        ("00008", 2, "00000", 2, 2),
    ]


def make_convoy_passages(routes):
    """Build passages with plates five seconds apart. A space in a route skips that stop."""
    return [
        read(plate, device, 200 * stop_index + 5 * position)
        for position, (plate, route) in enumerate(routes.items())
        for stop_index, device in enumerate(route)
        if device != " "
    ]


def test_convoy_forms_gains_member_splits_and_ends(spark):
    routes = (
        dict.fromkeys("abc", "ABCD")
        | dict.fromkeys("de", "ABCE")
        | {"f": " BCE", "g": "AB"}
    )
    overtaken_reads = [read("slow", "A", 7), read("slow", "B", 900)]
    single_link_reads = [
        read(plate, device, 5000 + 200 * i)
        for plate in "xyz"
        for i, device in enumerate("AB")
    ]
    passages_df = town.make_passages_df(
        spark, make_convoy_passages(routes) * 2 + overtaken_reads + single_link_reads
    )

    convoys_df = convoys.detect_convoys(tracks.legs(passages_df))

    stages_df = convoys_df.select(
        "from_device", "to_device", "vehicles", "begins", "ends"
    ).distinct()
    assert collect_sorted(stages_df) == [
        ("A", "B", 6, "formed", "continues"),
        ("B", "C", 6, "continued", "splits"),
        ("C", "D", 3, "continued", "ended"),
        ("C", "E", 3, "continued", "ended"),
    ]
    assert convoys_df.select("convoy_id").distinct().count() == 1
    assert collect_sorted(
        convoys_df.filter("joins AND begins != 'formed'").select("plate")
    ) == [("f",)]
    assert collect_sorted(
        convoys_df.filter("leaves AND ends != 'ended'").select("plate")
    ) == [("g",)]


def test_convoy_detection_tolerates_missed_read(spark):
    passages = [
        read(plate, device, 200 * stop_index + 10 * position)
        for position, plate in enumerate("abc")
        for stop_index, device in enumerate("ABCDE")
        if (plate, device) != ("b", "C")
    ]

    convoys_df = convoys.detect_convoys(
        tracks.legs(town.make_passages_df(spark, passages))
    )

    assert collect_sorted(
        convoys_df.select("from_device", "begins", "ends").distinct()
    ) == [
        ("A", "formed", "continues"),
        ("D", "continued", "ended"),
    ]


def test_pair_with_different_third_vehicle_per_link_is_not_a_convoy(spark):
    routes = {"a": "ABC", "b": "ABC", "first stranger": "AB", "second stranger": " BC"}

    convoys_df = convoys.detect_convoys(
        tracks.legs(town.make_passages_df(spark, make_convoy_passages(routes)))
    )

    assert convoys_df.isEmpty()
