"""Hand-computed test cases for the detection rule and the analyses built on it."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from platetrace import Dataset, DetectionRule
from platetrace.operators import conflicts, detection, hops
from platetrace.plans import catalog, sql
from platetrace.plans import detection as detection_plans
from platetrace.plans.suspects import split_cloned_days, split_cloned_tracks
from platetrace.sinks.stores import Stores
from tests import town
from tests.comparison import (
    fetch_rows,
    assert_matches_sql,
    physical_plan,
    collect_sorted,
)

# (device, time offset in seconds) sightings for each plate, in ingestion order.
CASES = {
    "CLONE": [("A", 0), ("C", 60)],
    "EDGE_IN": [("A", 0), ("C", 350)],
    "EDGE_OUT": [("A", 0), ("C", 351)],
    "NEAR": [("A", 0), ("B", 5)],
    "SAME_SEC": [("A", 0), ("C", 0)],
    "MASKED": [("A", 0), ("Z", 30), ("C", 60)],
    "NO_NAME": [("A", 0), ("N", 60)],
    "BOUNCE": [("A", 0), ("C", 60), ("A", 120)],
    "LATE": [("A", 0), ("A", 3600), ("C", 60)],
    "SINGLE": [("A", 0)],
    "00000000": [("A", 0), ("C", 60)],
    "null": [("A", 0), ("C", 60)],
}
EXPECTED_WARNING_COUNTS = {"CLONE": 1, "EDGE_IN": 1, "NO_NAME": 1, "BOUNCE": 2}


@pytest.fixture(scope="module")
def cases(spark, tmp_path_factory):
    passages = [
        town.read(plate, device, offset_s, inserted=5000 + position)
        for plate, sightings in CASES.items()
        for position, (device, offset_s) in enumerate(sightings)
    ]
    return Dataset(
        spark, town.write_dataset(tmp_path_factory.mktemp("cases"), passages)
    )


def count_by_plate(df):
    return Counter(plate for (plate,) in collect_sorted(df.select("plate")))


def test_warns_only_above_speed_and_distance_thresholds(cases):
    warnings = detection.detect_cloned_plates(
        cases.passages, cases.locations, cases.names
    )

    assert count_by_plate(warnings) == EXPECTED_WARNING_COUNTS
    unnamed = warnings.filter("plate = 'NO_NAME'")
    assert collect_sorted(unnamed.select("prev_device_name", "device_name")) == [
        ("West Gate", None)
    ]


def test_hops_use_manhattan_distance_and_padded_time_gap(cases):
    hops_df = hops.measure_hops(hops.previous_sighting(cases.passages), cases.locations)
    metrics = {
        row[0]: row[5:]
        for row in collect_sorted(hops_df.filter("device_id IN ('B', 'C')"))
    }

    assert metrics["CLONE"] == pytest.approx((11.119493, 80, 138.993658))
    assert metrics["EDGE_OUT"] == pytest.approx((11.119493, 371, 29.971678))
    assert metrics["NEAR"] == pytest.approx((2.223899, 25, 88.955941))
    assert metrics["SAME_SEC"] == pytest.approx((11.119493, 10_000_000, 0.0011119493))
    assert metrics["MASKED"] == (0.0, 50, 0.0)
    assert metrics["LATE"] == pytest.approx((11.119493, 3560, 3.123453))


def test_speed_and_distance_thresholds_are_exclusive(spark):
    rows = [(3.0, 31.0), (3.1, 30.0), (3.1, 30.1)]
    hops_df = spark.createDataFrame(rows, "distance_km double, speed_mps double")

    assert collect_sorted(detection.filter_impossible_travel(hops_df)) == [(3.1, 30.1)]


def test_zero_gap_override_flags_simultaneous_sightings(cases):
    rule = DetectionRule(zero_gap_s=20)

    warnings = detection.find_impossible_hops(
        cases.passages, cases.locations, rule=rule
    )

    assert count_by_plate(warnings) == EXPECTED_WARNING_COUNTS | {"SAME_SEC": 1}


def test_event_time_ordering_flags_late_arriving_sighting(cases):
    warnings = detection.detect_in_event_order(
        cases.passages, cases.locations, cases.names
    )

    assert count_by_plate(warnings) == EXPECTED_WARNING_COUNTS | {"LATE": 1}


def test_finds_conflicts_despite_unlocated_devices_and_equal_timestamps(cases):
    result = conflicts.conflicting_sightings(cases.passages, cases.locations)

    assert count_by_plate(result) == EXPECTED_WARNING_COUNTS | {
        "LATE": 1,
        "MASKED": 1,
        "SAME_SEC": 1,
    }


def test_stored_sighting_is_ordered_first_even_if_newer(spark, cases):
    last_seen = town.make_passages_df(spark, [town.read("SINGLE", "C", 30)]).withColumn(
        "pass_time", F.col("ingest_time")
    )

    warnings = detection.find_impossible_hops(
        cases.passages, cases.locations, last_seen
    )

    assert ("SINGLE", "C", 50) in collect_sorted(
        warnings.select("plate", "prev_device_id", "gap_s")
    )


def test_conflicts_do_not_depend_on_block_size(spark, data_dir):
    data = Dataset(spark, data_dir)

    result = conflicts.conflicting_sightings(
        data.passages, data.locations, block_points=3
    )

    assert_matches_sql(result, sql.load_statement("conflicting_sightings"), data_dir)


def test_repaired_warnings_match_full_recompute(spark, odd_dir, tmp_path):
    changes = detection_plans.recheck_after_location_fix(spark, odd_dir, str(tmp_path))

    repaired = (
        Stores(spark, str(tmp_path)).warnings.read().select(*detection.WARNING_COLUMNS)
    )
    assert {row.outcome for row in changes.select("outcome").collect()} == {
        "added",
        "withdrawn",
    }
    assert_matches_sql(repaired, sql.load_statement("detect_cloned_plates"), odd_dir)


def test_location_fix_withdraws_warning_based_on_seeded_state(spark, tmp_path):
    passages = [town.read("P1", "B", 10)]
    state = [("P1", f"P1|{town.at(0)}|A")]
    bad_locations = ["A\t120.00\t30.00", "B\t121.02\t30.00"]
    stores_dir = str(tmp_path / "stores")
    before_dir = town.write_dataset(
        tmp_path / "before", passages, bad_locations, state=state
    )
    after_dir = town.write_dataset(
        tmp_path / "after", passages, [*bad_locations, *town.LOCATIONS], state=state
    )
    warnings = detection_plans.detect_cloned_plates_incremental(
        spark, before_dir, out_dir=stores_dir
    )

    changes = detection_plans.recheck_after_location_fix(spark, after_dir, stores_dir)

    assert warnings.count() == 1 and collect_sorted(changes.select("outcome")) == [
        ("withdrawn",)
    ]
    assert Stores(spark, stores_dir).warnings.read().isEmpty()


@pytest.mark.parametrize("query", [split_cloned_tracks, split_cloned_days])
def test_split_tracks_match_reference_implementation(spark, data_dir, query):
    suspects_sql = sql.load_statement("detect_cloned_plates_event_order")
    points = fetch_rows(
        "SELECT plate, pass_time, device_id, x, y FROM points JOIN locations USING (device_id) "
        f"WHERE plate IN (SELECT plate FROM ({suspects_sql}))",
        data_dir,
    )
    vehicles_by_key = defaultdict(dict)
    assignments = []
    for plate, time, device, x, y in points:
        key = (plate, time.date()) if query is split_cloned_days else (plate,)
        candidates = []
        for vehicle_no, (prev_time, prev_x, prev_y) in vehicles_by_key[key].items():
            distance_m = (
                (abs(x - prev_x) + abs(y - prev_y)) * math.pi * 6371 / 180 * 1000
            )
            gap_s = (time - prev_time).total_seconds()
            if distance_m <= 3000 or gap_s == 0 or distance_m / (gap_s + 20) <= 30:
                candidates.append((int(distance_m + 0.5), vehicle_no))
        _, vehicle_no = min(candidates, default=(0, len(vehicles_by_key[key]) + 1))
        vehicles_by_key[key][vehicle_no] = (time, x, y)
        assignments.append((*key, time, device, vehicle_no))

    result = collect_sorted(query(spark, data_dir))

    assert result == [(*row, len(vehicles_by_key[row[:-3]])) for row in assignments]
    assert min(map(len, vehicles_by_key.values())) >= (
        2 if query is split_cloned_tracks else 1
    )


def test_detection_prunes_scan_and_shuffles_passages_once(spark, medium_dir):
    data = Dataset(spark, medium_dir)

    plan = physical_plan(
        detection.detect_cloned_plates(data.passages, data.locations, data.names)
    )

    assert "Not(In(plate, [00000000,null]))" in plan
    assert (
        "<plate:string,pass_time_raw:string,device_id:string,ingest_time:timestamp>"
        in plan
    )
    assert plan.count("hashpartitioning(plate") == 1
    assert plan.count("RLIKE(pass_time_raw") == 1


@pytest.mark.parametrize("name", ["detect_cloned_plates", "plate_hops"])
def test_passages_are_scanned_once_with_skewed_plate(
    spark, tmp_path, written_plans, name
):
    passages = [
        town.read(f"P{n % 3 and n}", "ABC"[n % 7 % 3], 40 * n) for n in range(9000)
    ]
    input_dir = town.write_dataset(tmp_path, passages)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    written_plans.clear()

    result = catalog.queries()[name](session, input_dir)

    plans = "".join([*(plan for _, plan in written_plans), physical_plan(result)])
    assert "_slice" in plans and plans.count("/passages.parquet") == 1
    assert_matches_sql(result, sql.load_statement(name), input_dir)
