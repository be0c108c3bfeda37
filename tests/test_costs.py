"""Tests that jobs avoid needless shuffles, sorts and materialization. All data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from platetrace.intervals import DAY
from platetrace.jobs import updates
from platetrace.operators import companions, convoys, health, suspects, tracks, trips
from platetrace.operators.passages import split_by_interval
from platetrace.plans import loading
from platetrace.scale import joins
from platetrace.sinks import cells
from platetrace.sinks.keyed import KeyedTable
from platetrace.sinks.stores import Stores
from tests import town
from tests.comparison import physical_plan, collect_sorted
from tests.town import read


@pytest.fixture
def writes(written_plans):
    """Return a function that lists the query plans of the test's Parquet writes so far."""
    written_plans.clear()
    return lambda: [plan for _, plan in written_plans]


def count_plan_operators(plan, *names):
    """Count the operators with the given names in a formatted query plan."""
    operators = (line.split()[1] for line in plan.splitlines() if line.startswith("("))
    return sum(operator in names for operator in operators)


@pytest.fixture(scope="module")
def rush_hour(spark):
    """Return passages for five devices: 40 unrelated plates each, plus a pair seen at all five."""
    background_reads = [
        read(f"{device}{i}", device, i) for device in "ABCDE" for i in range(40)
    ]
    pair_reads = [
        read(plate, device, 25 + 9 * i)
        for device in "ABCDE"
        for i, plate in enumerate("yx")
    ]
    return town.make_passages_df(spark, background_reads + pair_reads * 2)


def test_companion_groups_avoid_joining_buckets(rush_hour, writes):
    pairs_df = companions.find_companion_pairs(
        companions.build_bucket_entries(rush_hour)
    )

    groups_df = companions.find_companion_groups(pairs_df, min_days=1)

    assert collect_sorted(groups_df) == [("x", "x", 2, 1), ("y", "x", 2, 1)]
    assert not any("Join" in plan for plan in writes() if "heading" in plan)


def test_follower_pairs_avoid_collect_set_and_joins(rush_hour, writes):
    pairs_df = companions.follower_pairs(rush_hour)

    assert collect_sorted(pairs_df) == [("y", "x", 5, 5, 9.0)]
    assert not any("collect_set" in plan or "Join" in plan for plan in writes())


@pytest.mark.parametrize("hot_device", [None, "B"])
def test_non_skewed_links_are_chained_in_one_shuffle(
    spark, writes, monkeypatch, hot_device
):
    is_hot_key = F.col("from_device") == hot_device if hot_device else None
    monkeypatch.setattr(convoys, "hot_key_predicate", lambda *_: is_hot_key)
    passages = [
        read(plate, device, 200 * i)
        for plate in "abc"
        for i, device in enumerate("ABC")
    ]

    convoys_df = convoys.detect_convoys(
        tracks.legs(town.make_passages_df(spark, passages))
    )

    first_stage = "20240302T080000/A/B/1"
    second_stage = "20240302T080320/B/C/1"
    expected = [(first_stage, first_stage, 3, True, False)] * 3 + [
        (first_stage, second_stage, 3, False, True)
    ] * 3
    assert (
        collect_sorted(
            convoys_df.select("convoy_id", "stage_id", "vehicles", "joins", "leaves")
        )
        == expected
    )
    if is_hot_key is None:
        assert [
            count_plan_operators(plan, "Exchange")
            for plan in writes()
            if "departure_no" in plan
        ] == [1]


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", 0)


def make_minute_rows(spark, start, end):
    """Build one row per minute in [start, end). Every third key is null."""
    range_df = spark.range(start, end, numPartitions=1)
    return range_df.selectExpr(
        "string(nullif(id % 3, 0)) key", "timestamp_seconds(60 * id) time"
    )


@pytest.fixture
def dated(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, time timestamp", ["key", "time"], "time"
    )
    table.upsert(make_minute_rows(spark, 0, 10), "001")
    return table


def test_large_lookup_prunes_keys_to_stored_minutes(spark, dated, nothing_is_small):
    matched_df = dated.lookup(make_minute_rows(spark, 6, 500))

    pruned_key_files = [path for path in matched_df.inputFiles() if "/wanted-" in path]
    assert (
        collect_sorted(matched_df)
        == collect_sorted(spark.read.parquet(*pruned_key_files))
        == collect_sorted(make_minute_rows(spark, 6, 10))
    )


def test_distinct_buckets_with_colliding_keys_share_one_cell(spark):
    buckets = [("A-1", "2"), ("A", "1-2"), ("A", None), ("A", "null"), ("A", "1")]
    entries_df = spark.createDataFrame(
        buckets, "device_id string, direction string"
    ).selectExpr("*", "timestamp_seconds(0) AS minute", "'P' AS plate")

    cells_df = cells.to_companion_cells(entries_df, are_distinct=True)

    assert collect_sorted(cells_df) == [
        (f"A-{key}-1970-01-01 00:00", "P") for key in ("1", "1-2", "null")
    ]


def test_deleting_from_single_batch_avoids_shuffle(spark, dated, writes):
    dated.retain(lambda df: df.filter(F.unix_seconds("time") >= 240))

    assert not any("Exchange" in plan for plan in writes())
    assert collect_sorted(dated.read()) == collect_sorted(
        make_minute_rows(spark, 4, 10)
    )
    assert collect_sorted(dated.inserted_per_batch()) == [("001", 6)]


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = make_minute_rows(spark, 0, 300)

    filtered_rows = collect_sorted(
        joins.apply_bloom_filter(make_minute_rows(spark, 0, 30_000), keys_df)
    )

    assert (
        set(collect_sorted(keys_df)) <= set(filtered_rows) and len(filtered_rows) < 310
    )


def test_track_points_are_shuffled_before_aggregation(spark):
    passages_df = town.make_passages_df(
        spark, [read("P", "A", 0), read("P", "B", 9), read("P", "C", 1809)]
    )

    trips_df = trips.extend_trips(
        trips.plate_trips(passages_df).limit(0), tracks.track_points(passages_df)
    )

    shuffles = [
        operator
        for operator in physical_plan(trips_df).split("\n\n")
        if ") Exchange" in operator
    ]
    assert shuffles and not any("min#" in operator for operator in shuffles)
    endpoints_df = trips_df.select(
        "origin_device_id", "destination_device_id", "points"
    )
    assert collect_sorted(endpoints_df) == [("A", "C", 3)]


def test_backlog_is_split_by_day_without_shuffle(spark, writes):
    passages_df = town.make_passages_df(
        spark, [read("P", "A", second) for second in (0, 1, 86_400)]
    )

    assert [day_df.count() for _, day_df in split_by_interval(passages_df, DAY)] == [
        2,
        1,
    ]
    assert not any("Exchange" in plan for plan in writes())


def test_partition_count_scales_with_read_count(rush_hour, monkeypatch):
    monkeypatch.setattr(health, "_READS_PER_TASK", 20)

    report_df = health.device_quality_report(rush_hour)

    assert ", 12), REPARTITION_BY_NUM" in physical_plan(report_df)
    assert collect_sorted(report_df.select("passages", "repeats")) == [(44, 2)] * 5


def test_running_warning_count_also_flags_last_sighting(spark):
    passages_df = town.make_passages_df(
        spark, [read("P", "A", 0), read("P", "C", 5), read("Q", "B", 0)] * 2
    )
    empty_state_df = (
        tracks.track_points(passages_df)
        .withColumn("warnings_so_far", F.lit(0))
        .limit(0)
    )

    counts_df = suspects.add_running_warning_count(
        passages_df, empty_state_df, town.detector(spark).locations
    )

    assert collect_sorted(
        counts_df.select("plate", "device_id", "warnings_so_far", "may_be_last")
    ) == [
        ("P", "A", 0, False),
        ("P", "C", 1, True),
        ("Q", "B", 0, True),
    ]


def test_table_and_quarantine_use_concurrent_writers(spark, tmp_path):
    dataset_dir = town.write_dataset(tmp_path, [read("P", "A", 0), read("P", None, 0)])
    session = spark.newSession()

    normalized_df = loading.normalize_passages(session, dataset_dir)

    assert collect_sorted(normalized_df.select("reject_reason")) == [
        (None,),
        ("no_device",),
    ]
    assert int(session.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 2


def test_large_lookup_matches_keys_and_resolves_versions_in_one_shuffle(
    spark, tmp_path, nothing_is_small
):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "key string, value bigint").coalesce(1)

    table = KeyedTable(spark, str(tmp_path), "key string, value bigint", ["key"])
    table.upsert(make_df(("a", 1), ("b", 1), ("c", 1), (None, 1)), "001")
    table.upsert(make_df(("a", 2), ("c", 2)), "002", remove=make_df(("b", 0)))

    matched_df = table.lookup(
        make_df(*((key, 0) for key in ("a", "a", "b", "d", None))).select("key")
    )

    plan = physical_plan(matched_df)
    assert count_plan_operators(plan, "Exchange") == 1 and "Join" not in plan
    assert collect_sorted(matched_df) == [(None, 1), ("a", 2)]


def test_distinct_plates_are_computed_once_per_batch(spark, tmp_path, writes):
    stores = Stores(spark, str(tmp_path))
    detector = town.detector(spark).loaded()
    updates.seed_last_seen(
        stores, tracks.track_points(town.make_passages_df(spark, [read("P", "A", 0)]))
    )

    updates.write_warnings(
        stores, town.make_passages_df(spark, [read("P", "C", 5)]), "001", detector
    )

    assert count_plan_operators(writes()[-1], "HashAggregate") == 0
    assert collect_sorted(
        stores.warnings.read().select("prev_device_id", "device_id")
    ) == [("A", "C")]


def test_flow_is_aggregated_before_collecting_dates(spark, tmp_path, writes):
    speeds = {0: "40", 1: "N/A", 86_400: "60"}
    passages_df = town.make_passages_df(
        spark,
        [read("P", "A", 0, inserted, speed) for inserted, speed in speeds.items()],
    )

    merged_df = updates.merge_flow(Stores(spark, str(tmp_path)), passages_df)

    assert count_plan_operators(writes()[0], "HashAggregate") == 2
    totals_df = merged_df.select("speed_sum", "speed_count", "vehicle_count", "loads")
    assert collect_sorted(totals_df) == [(100.0, 2, 3, 2)]
