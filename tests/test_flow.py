"""Hand-computed test cases for traffic flow, the companion index and their key/value exports."""

import pytest

from platetrace import Dataset
from platetrace.operators import companions, flow, flow_reports
from platetrace.plans import exports, sql
from tests import town
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    collect_sorted,
)
from tests.town import at, read

ONE_MINUTE_PASSAGES = [
    read("P1", "B", 0, speed="40"),
    read("00000000", "B", 10, speed="60"),
    read("P2", "B", 20, speed="0"),
    read("P3", "B", 30, speed=None),
    read("P4", "B", 40, speed="0.0", inserted=90_000),
    read(None, "B", 59, speed="20"),
    read("P1", "B", 60, speed="-5"),
    read("P1", "B", 120, speed="N/A"),
]


@pytest.fixture(scope="module")
def minute_dir(tmp_path_factory):
    return town.write_dataset(tmp_path_factory.mktemp("minute"), ONE_MINUTE_PASSAGES)


def test_flow_counts_plates_and_averages_speeds_separately(spark, minute_dir):
    flow_df = flow.traffic_flow_per_minute(Dataset(spark, minute_dir).passages)

    assert collect_sorted(flow_df) == [
        ("B", at(0), 30.0, 4),
        ("B", at(60), -5.0, 1),
        ("B", at(120), None, 1),
    ]


def test_companion_index_includes_valid_plates_regardless_of_speed(spark, minute_dir):
    index = companions.build_companion_index(
        companions.build_bucket_entries(Dataset(spark, minute_dir).passages)
    )

    assert collect_sorted(index)[0] == ("B", "1", at(0), ["P1", "P2", "P3", "P4"], 4)


def test_congestion_spans_midnight_and_ends_at_slot_with_too_few_readings(spark):
    midnight = 16 * 3600
    free_flow = [read("P", "A", offset_s, speed="80") for offset_s in range(100)]
    congested = [
        read("P", "A", midnight + 900 * slot + n, speed=str(20 + slot))
        for slot, num_readings in ((-1, 3), (0, 4), (1, 2), (2, 3))
        for n in range(num_readings)
    ]

    episodes = flow_reports.congestion_episodes(
        town.make_passages_df(spark, free_flow + congested)
    )

    assert collect_sorted(episodes) == [
        ("A", at(midnight - 900), at(midnight + 900), 7, 19.0, 80.0),
        ("A", at(midnight + 1800), at(midnight + 2700), 3, 22.0, 80.0),
    ]


def test_repeated_flow_export_upserts_cells(spark, minute_dir, tmp_path):
    later_dir = town.write_dataset(
        tmp_path / "later", [read("P9", "B", 125, speed="7.5")]
    )

    first = collect_sorted(exports.export_flow_cells(spark, minute_dir, str(tmp_path)))
    second = collect_sorted(exports.export_flow_cells(spark, later_dir, str(tmp_path)))

    assert first == [
        ("B-2024-03-02-08-00", "30.0-4", 30.0, 4),
        ("B-2024-03-02-08-01", "-5.0-1", -5.0, 1),
        ("B-2024-03-02-08-02", "-1", None, 1),
    ]
    assert second == [*first[:2], ("B-2024-03-02-08-02", "7.5-1", 7.5, 1)]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "flow_cells"))) == [
        row[:2] for row in second
    ]


def test_flow_cells_round_trip(spark, data_dir):
    expected_sql = sql.with_shared_ctes(
        "SELECT device_id || '-' || translate(left(minute::VARCHAR, 16), ' :', '--') AS row_key, "
        "avg_speed, vehicle_count FROM flow"
    )

    cells = exports.export_flow_cells(spark, data_dir)

    assert_matches_sql(cells.drop("cell_value"), expected_sql, data_dir)
    assert cells.filter(~cells.cell_value.rlike(r"^(-?\d+\.\d+)?-\d+$")).isEmpty()


def test_warning_cells_round_trip(spark, data_dir):
    expected_sql = sql.with_shared_ctes(
        "SELECT '2024-01-01 12:00:00-' || plate AS row_key, "
        "concat(prev_time, '|', prev_device_id, '|', prev_device_name, '|', "
        "pass_time, '|', device_id, '|', device_name) AS sightings_text, speed_mps FROM warnings"
    )

    cells = exports.export_warning_cells(
        spark, data_dir, detected_at="2024-01-01 12:00:00"
    )

    assert_same_rows(cells.drop("cell_value"), run_sql(expected_sql, data_dir))
    for _, value, text, speed in collect_sorted(cells):
        assert (
            value.startswith(f"{text}|")
            and float(value.removeprefix(f"{text}|")) == speed
        )
