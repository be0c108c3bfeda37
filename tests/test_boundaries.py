"""Hand-computed report tests on small synthetic logs: thresholds, ties and day boundaries."""

from datetime import date
from functools import partial
from itertools import count

import pytest

from platetrace.plans import catalog
from tests import town
from tests.comparison import collect_sorted
from tests.town import at, read

MIDNIGHT = 16 * 3600
DAY = 86_400
SATURDAY = date(2024, 3, 2)
SUNDAY = date(2024, 3, 3)
approx = partial(pytest.approx, abs=0.01)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that queries a log for sorted rows, with optional filter and projection."""
    run_ids = count()

    def run_query(query_name, log, columns="*", where="true", **tables):
        dataset_dir = town.write_dataset(tmp_path / str(next(run_ids)), log, **tables)
        return collect_sorted(
            catalog.queries()[query_name](spark, dataset_dir)
            .filter(where)
            .select(columns.split())
        )

    return run_query


def make_route_passages(plate, devices, *seconds):
    return [
        read(plate, device, second)
        for device, second in zip(devices, seconds, strict=True)
    ]


def test_repeated_reads_collapse_only_within_five_second_gap(run):
    assert run(
        "collapse_repeated_reads", make_route_passages("P1", "AAAAA", 0, 0, 5, 10, 16)
    ) == [
        ("P1", "A", at(0), at(10), 4, at(0)),
        ("P1", "A", at(16), at(16), 1, at(16)),
    ]


def test_device_silence_requires_gap_over_7200_seconds(run):
    log = [
        *make_route_passages("P1", "AAB", 0, 7200, 7200),
        read("P2", "A", 7201, inserted=14_401),
    ]

    assert run("device_silences", log) == [
        ("A", at(7200), at(14_401), 7201, False, 1),
        ("B", at(7200), at(14_401), 7201, True, 0),
    ]


def test_ingest_lag_is_late_above_600_seconds_and_early_below_zero(run):
    log = [read("P1", "A", 0, inserted=lag) for lag in (-1, 0, 600, 601)]

    assert run("ingest_lag_profile", log) == [("A", 4, -1, 0, 601, 601, 1, 1)]


def test_device_faults_are_counted_by_insert_date(run):
    log = [
        read("null", "A", 0, inserted, speed="0")
        for inserted in (0, MIDNIGHT - 1, MIDNIGHT)
    ]
    log += [
        read("NULL", "A", 0, speed="0.0"),
        ("P1", "never", "1", "A", "1", "N/A", at(0)),
    ]

    assert run("device_quality_report", log) == [
        ("A", SATURDAY, 4, 2, 1, 2, 1, 1, 0.5),
        ("A", SUNDAY, 1, 1, 0, 1, 0, 0, 1.0),
    ]


def test_coverage_audit_assigns_first_matching_status(run):
    statuses = dict(
        run(
            "device_coverage_audit",
            make_route_passages("P1", "ANZ", 0, 1, 2),
            "device_id status",
        )
    )

    assert statuses == {
        "A": "ok",
        "B": "idle",
        "C": "idle",
        "N": "no_name",
        "Z": "no_location",
    }


def test_misread_has_at_most_two_points_and_matched_plate_at_least_ten(run):
    point_counts = {"AB1": 10, "AB2": 10, "AB3": 9, "AB4": 3, "AB5": 2}
    log = [
        read(plate, "A", second)
        for plate in point_counts
        for second in range(point_counts[plate])
    ]

    assert run("plate_misread_candidates", log) == [("AB5", 2, 2, "AB1", 10, 3)]


def test_miss_is_counted_only_when_most_tracks_include_device(run):
    log = make_route_passages("P1", "ABC", 0, 100, 200) + make_route_passages(
        "P2", "AC", 0, 200
    )

    assert run("device_miss_rates", log) == []
    assert run(
        "device_miss_rates", log + make_route_passages("P3", "ABC", 0, 1, 2)
    ) == [("B", 2, 1, 1 / 3)]


def test_location_estimate_uses_lower_median_on_tie(run):
    assert run(
        "estimate_device_locations", make_route_passages("P1", "CZB", 0, 100, 200)
    ) == [("Z", 2, 120.02, 30.0, None)]


def test_flow_rollup_averages_over_passages_and_splits_at_midnight(run):
    log = [read("P1", "A", MIDNIGHT - 1, speed="30")] * 3
    log += [
        read(None, "B", MIDNIGHT - 1, speed="70"),
        read("P1", "A", MIDNIGHT, speed="10"),
    ]

    assert run("flow_rollup", log, where="grain = 'network_day'") == [
        ("network_day", None, at(MIDNIGHT - DAY), 3, 40.0, 2),
        ("network_day", None, at(MIDNIGHT), 1, 10.0, 1),
    ]


def test_peak_hour_is_earliest_busiest_60_minute_window_within_day(run):
    log = make_route_passages(
        "P1", "AAAAAA", 0, 3599, 3600, MIDNIGHT - 1, MIDNIGHT, MIDNIGHT + 1
    )

    assert run("peak_hour_per_device", log) == [
        ("A", SATURDAY, at(0), 2, 4, 0.5),
        ("A", SUNDAY, at(MIDNIGHT), 2, 2, 1.0),
    ]


def test_lane_values_are_not_normalized(run):
    log = [
        ("P1", str(at(0)), "1", "A", lane, "50", at(0))
        for lane in ("2", "2", "02", None)
    ]

    shares = dict(run("lane_direction_flow", log, "lane lane_share"))

    assert shares == {"2": 0.5, "02": 0.25, None: 0.25}


def test_cell_overwrite_requires_different_insert_minute(run):
    log = [
        read("P1", "A", 0, 59, "40"),
        read("P2", "A", 0, 60, "60"),
        *make_route_passages("P3", "BB", 0, 59),
    ]

    assert run("flow_overwrite_audit", log) == [
        ("A", at(0), 50.0, 2, 2, at(60), 60.0, 1)
    ]


def test_speed_is_forward_filled_but_not_backfilled(run):
    slot_filter = f"slot_start BETWEEN '{at(-900)}' AND '{at(900)}'"

    assert run("flow_series_filled", [read("P1", "A", 899)], where=slot_filter) == [
        ("A", at(-900), False, 0, None, None),
        ("A", at(0), True, 1, 50.0, 50.0),
        ("A", at(900), False, 0, None, 50.0),
    ]


def test_surge_requires_anomaly_score_above_three(run):
    log = [read("P1", "A", 2 * DAY)] * 3 + [read("P1", "B", 2 * DAY)] * 4

    assert run("flow_anomalies", log) == [("B", at(2 * DAY), 4, 0.0, 4.0, "surge")]


def test_suspects_rank_by_warning_days_before_warning_count(run):
    log = make_route_passages("OFTEN", "ACAC", 0, 60, 120, 180) + make_route_passages(
        "SLOW", "AC", 0, 351
    )
    log += make_route_passages("TWICE", "ACZAC", 0, 60, 9000, DAY, DAY + 60)

    ranks = run(
        "rank_suspect_plates",
        log,
        "suspect_rank plate warnings warning_days device_pairs",
    )
    track = run("suspect_tracks", log, "point_no in_warning", "plate = 'TWICE'")
    rates = run(
        "warning_rate_by_device_pair", log, "prev_device_id hops warnings warned_plates"
    )
    sweep = run(
        "warning_threshold_sweep",
        log,
        where="min_distance_km = 10 AND max_speed_mps < 35",
    )

    assert ranks == [(1, "TWICE", 2, 2, 1), (2, "OFTEN", 3, 1, 1)]
    assert track == [(1, True), (2, True), (3, False), (4, True), (5, True)]
    assert rates == [("A", 5, 4, 2), ("C", 1, 1, 1)]
    assert sweep == [(20, 10, 6, 3), (25, 10, 6, 3), (30, 10, 5, 2)]


def test_row_at_midnight_belongs_to_new_day(run):
    log = [
        *make_route_passages("P1", "AB", MIDNIGHT - 1, MIDNIGHT),
        read("P2", "C", MIDNIGHT),
    ]
    state = [("P2", f"P2|{at(-DAY)}|N")]

    assert run("last_seen_snapshots", log, "as_of plate device_id", state=state) == [
        (at(MIDNIGHT), "P1", "A"),
        (at(MIDNIGHT), "P2", "N"),
        (at(MIDNIGHT + DAY), "P1", "B"),
        (at(MIDNIGHT + DAY), "P2", "C"),
    ]
    assert run("daily_plate_turnover", log, state=state) == [
        (SATURDAY, 1, 1, 0),
        (SUNDAY, 2, 0, 1),
    ]


def test_triple_ending_at_cutoff_is_held_out_and_ties_break_by_device_id(run):
    cutoff = MIDNIGHT + DAY
    log = make_route_passages("P1", "ABN", 0, 1, 2) + make_route_passages(
        "P2", "ABC", cutoff - 3, cutoff - 2, cutoff - 1
    )
    log += make_route_passages("P3", "ABN", cutoff - 2, cutoff - 1, cutoff)

    assert run("predict_next_device", log) == [("A", "B", "C", 0.5, 2, 1, 0)]


def test_clone_warning_requires_under_one_third_of_typical_time_and_five_plates_per_link(
    run,
):
    baseline_log = [
        row
        for i in range(5)
        for row in make_route_passages(f"P{i}", "ABC", 0, 150, 300)
    ]
    fast_log = make_route_passages("EDGE", "AC", 0, 80) + make_route_passages(
        "CLONE", "AC", 0, 79
    )

    warnings = run(
        "detect_cloned_plates_by_travel_time",
        baseline_log + fast_log,
        "plate gap_s fastest_s",
    )

    assert warnings == [("CLONE", 99, 300)]
    assert run("detect_cloned_plates_by_travel_time", baseline_log[3:] + fast_log) == []
