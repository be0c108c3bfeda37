"""Tests that the interval job's stores are unaffected by batch boundaries, reruns or failures."""

import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from platetrace import Dataset, Interval
from platetrace.jobs import updates
from platetrace.jobs.backfill import backfill
from platetrace.jobs.exports import CellStores
from platetrace.jobs.interval import (
    IntervalReport,
    catch_up,
    ledger_with_store_sizes,
    process_interval,
)
from platetrace.jobs.retention import purge
from platetrace.operators.flow import compute_flow_metrics
from platetrace.plans import catalog, sql
from platetrace.sinks.stores import Stores
from tests import town
from tests.comparison import fetch_rows, assert_same_rows, collect_sorted
from tests.town import at, read

MIDNIGHT = 16 * 3600
FULL_INTERVAL = Interval.of(at(MIDNIGHT - 60), at(MIDNIGHT + 120))

# Three minutes around midnight: a hop from the stored state, a hop across the interval boundary,
# a late-arriving row for a minute that is already written, and an invalid row.
PASSAGES = [
    read("P1", "A", MIDNIGHT - 1, speed="40"),
    read("P1", "C", MIDNIGHT),
    read("P2", "A", MIDNIGHT - 2, inserted=MIDNIGHT + 60, speed="60"),
    read("P2", None, MIDNIGHT + 61),
]
STATE = [("P1", f"P1|{at(MIDNIGHT - 100)}|N"), ("P3", f"P3|{at(0)}|B")]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return Dataset(
        spark, town.write_dataset(tmp_path_factory.mktemp("log"), PASSAGES, state=STATE)
    )


@pytest.fixture(scope="module")
def detector(data):
    return updates.Detector(data.locations, data.names, detected_at=at(0)).loaded()


@pytest.fixture
def stores(spark, data, tmp_path):
    stores = Stores(spark, str(tmp_path))
    updates.seed_last_seen(stores, data.last_seen)
    return stores


def assert_complete(stores):
    assert collect_sorted(compute_flow_metrics(stores.flow.read())) == [
        ("A", at(MIDNIGHT - 60), 50.0, 2),
        ("C", at(MIDNIGHT), 50.0, 1),
    ]
    assert collect_sorted(
        stores.warnings.read().select("prev_device_id", "device_id", "detected_at")
    ) == [
        ("A", "C", at(0)),
        ("N", "A", at(0)),
    ]
    assert collect_sorted(stores.companions.read().select("device_id", "plate")) == [
        ("A", "P1"),
        ("A", "P2"),
        ("C", "P1"),
    ]
    assert collect_sorted(stores.last_seen.read()) == [
        ("P1", at(MIDNIGHT), "C"),
        ("P2", at(MIDNIGHT - 2), "A"),
        ("P3", at(0), "B"),
    ]


def test_process_interval_is_idempotent(stores, data, detector):
    reports = [
        process_interval(stores, data.passages, FULL_INTERVAL, detector)
        for _ in range(2)
    ]

    assert (
        reports
        == [IntervalReport(passages=4, sightings=3, device_pairs=16, warnings=2)] * 2
    )
    assert_complete(stores)
    with pytest.raises(ValueError, match="begins before"):
        process_interval(stores, data.passages, FULL_INTERVAL.split(2)[1], detector)


def test_empty_interval_leaves_only_seeded_state(stores, data, detector):
    report = process_interval(
        stores, data.passages, Interval.of(at(0), at(60)), detector
    )

    assert report == IntervalReport(device_pairs=16)
    assert collect_sorted(stores.last_seen.read()) == collect_sorted(data.last_seen)
    assert all(
        table.read().isEmpty()
        for table in (stores.flow, stores.warnings, stores.companions)
    )


@pytest.mark.parametrize("step", ["write_warnings", "write_last_seen"])
def test_catch_up_completes_partially_written_interval(
    stores, data, detector, monkeypatch, step
):
    def fail(*_):
        raise OSError("disk full")

    catch_up(stores, data.passages, detector, until=at(MIDNIGHT))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(updates, step, fail)
        catch_up(stores, data.passages, detector)
    assert len(stores.ledger.batches()) == 1
    with pytest.raises(ValueError, match="finish the interval"):
        process_interval(stores, data.passages, FULL_INTERVAL.split(3)[2], detector)

    resumed = catch_up(stores, data.passages, detector, until=FULL_INTERVAL.end)

    assert list(resumed) == FULL_INTERVAL.split(3)[1:]
    assert_complete(stores)
    assert [row[2:] for row in collect_sorted(ledger_with_store_sizes(stores))] == [
        (1, 1, 16, 1, 1, 1, 2),
        (1, 1, 16, 1, 2, 2, 2),
        (2, 1, 16, 0, 2, 2, 3),
    ]


def test_interval_length_can_change_between_runs(stores, data, detector):
    catch_up(stores, data.passages, detector, until=at(MIDNIGHT + 90))

    resumed = catch_up(
        stores, data.passages, detector, timedelta(hours=1), at(MIDNIGHT + 3600)
    )

    assert list(resumed) == [Interval.of(at(MIDNIGHT + 60), at(MIDNIGHT + 3600))]
    assert catch_up(stores, data.passages, detector) == {}
    assert_complete(stores)


def test_rejects_interval_that_skips_passages(stores, data, detector):
    first, _, third = FULL_INTERVAL.split(3)
    process_interval(stores, data.passages, first, detector)

    with pytest.raises(ValueError, match="would skip"):
        process_interval(stores, data.passages, third, detector)


def test_hourly_then_daily_intervals_match_single_run_warnings(spark, tmp_path):
    passages = [
        read("P1", "A", 0),
        read("P1", "C", 60),
        read("P1", "C", 5000),
        read("P2", "A", 90_000),
    ]
    input_dir = town.write_dataset(tmp_path / "data", passages)
    stores_dir = str(tmp_path / "stores")
    query = catalog.queries()["detect_cloned_plates_incremental"]

    query(spark, input_dir, interval_s=3600, until=at(3600), out_dir=stores_dir)
    warnings = query(spark, input_dir, out_dir=stores_dir)

    assert collect_sorted(warnings.select("prev_device_id", "device_id")) == [
        ("A", "C")
    ]


@pytest.mark.parametrize("minute", range(3))
def test_interrupted_backfill_resumes_without_double_counting(
    stores, data, detector, monkeypatch, minute
):
    def fail(*_, **__):
        raise OSError("disk full")

    missed_interval = FULL_INTERVAL.split(3)[minute]
    process_interval(
        stores,
        data.passages.filter(~missed_interval.contains("ingest_time")),
        FULL_INTERVAL,
        detector,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stores.companions, "amend", fail)
        backfill(stores, data.passages, [missed_interval], detector)
    next_interval = Interval.of(FULL_INTERVAL.end, at(MIDNIGHT + 180))
    with pytest.raises(ValueError, match="interrupted backfill"):
        process_interval(stores, data.passages, next_interval, detector)

    changes, rerun_changes = (
        backfill(stores, data.passages, [missed_interval], detector) for _ in range(2)
    )

    assert_complete(stores)
    assert changes["flow"].count() == 1 and all(
        df.isEmpty() for df in rerun_changes.values()
    )
    for interval, expected_error in (
        (FULL_INTERVAL, "overlaps"),
        (next_interval, "only intervals before"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            backfill(stores, data.passages, [interval], detector)


def test_purged_records_remain_only_in_returned_directories(
    spark, stores, data, detector, tmp_path, monkeypatch
):
    catch_up(stores, data.passages, detector, until=FULL_INTERVAL.end)
    exempt_plates = spark.sql("SELECT 'P1' AS plate")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(stores.companions, "compact", lambda: 1 / 0)
        purge(stores, at(MIDNIGHT), exempt_plates)

    for stale_dir in purge(stores, at(MIDNIGHT), exempt_plates):
        shutil.rmtree(stale_dir)

    files = (
        pq.ParquetFile(path).read().to_pydict() for path in tmp_path.rglob("*.parquet")
    )
    assert {plate for columns in files for plate in columns.get("plate", [])} == {"P1"}
    new_passages = [read("P1", "A", MIDNIGHT + 130), read("P2", "C", MIDNIGHT + 130)]
    catch_up(stores, town.make_passages_df(spark, new_passages), detector)
    assert collect_sorted(stores.warnings.read().select("plate")) == [("P1",)] * 3
    assert collect_sorted(stores.whereabouts("P2")) == [
        ("P2", True, at(MIDNIGHT + 130), "C")
    ]
    assert collect_sorted(stores.whereabouts("P3")) == [("P3", False, None, None)]


def test_retry_does_not_drop_or_duplicate_cells(spark, data, tmp_path, monkeypatch):
    query = catalog.queries()["update_cell_stores"]
    query(spark, data.folder, until=at(MIDNIGHT), out_dir=str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CellStores, "_state", lambda *_: 1 / 0)
        query(spark, data.folder, out_dir=str(tmp_path))

    cells = query(spark, data.folder, out_dir=str(tmp_path))

    hops = (
        f"{at(MIDNIGHT - 100)}|N||{at(MIDNIGHT - 1)}|A|West Gate|",
        f"{at(MIDNIGHT - 1)}|A|West Gate|{at(MIDNIGHT)}|C|东门|",
    )
    assert collect_sorted(cells.select("store", "row_key", "cell_text")) == [
        ("companion", "A-1-2024-03-02 23:59", "P1"),
        ("companion", "A-1-2024-03-02 23:59", "P2"),
        ("companion", "C-1-2024-03-03 00:00", "P1"),
        ("flow", "A-2024-03-02-23-59", "-2"),
        ("flow", "C-2024-03-03-00-00", "-1"),
        ("state", "P1", f"P1|{at(MIDNIGHT)}|C"),
        ("state", "P2", f"P2|{at(MIDNIGHT - 2)}|A"),
        ("state", "P3", f"P3|{at(0)}|B"),
        ("warning", "2024-03-03 00:00:00-P1", hops[0]),
        ("warning", "2024-03-04 00:00:00-P1", hops[1]),
    ]
    row_counts = {"flow": 2, "warnings": 2, "companions": 3, "state": 3}
    assert {
        n: spark.read.parquet(f"{tmp_path}/cells/{n}").count() for n in row_counts
    } == row_counts


def test_incremental_cell_updates_match_full_export(spark, odd_dir):
    queries = catalog.queries()

    cells = queries["update_cell_stores"](spark, odd_dir, interval_s=3 * 86_400)

    def select_store(name, *columns):
        return cells.filter(cells.store == name).select(*columns)

    expected_flow = queries["export_flow_cells"](spark, odd_dir).selectExpr(
        "row_key", "'-' || vehicle_count AS cell_text", "avg_speed AS speed"
    )
    assert_same_rows(select_store("flow", *expected_flow.columns), expected_flow)
    for name, query in (
        ("companion", "export_companion_cells"),
        ("state", "upsert_state_cells"),
    ):
        expected = queries[query](spark, odd_dir).select("row_key", "cell_value")
        assert_same_rows(select_store(name, *expected.columns), expected)
    expected_speeds = fetch_rows(
        "SELECT speed_mps FROM hops_with_state WHERE warns", odd_dir
    )
    assert collect_sorted(select_store("warning", "speed")) == expected_speeds


@pytest.mark.parametrize("name", ["update_last_seen", "upsert_state_cells"])
def test_state_upsert_is_idempotent(spark, data, tmp_path, name):
    query = catalog.queries()[name]

    first_run, second_run = (
        query(spark, data.folder, out_dir=str(tmp_path)) for _ in range(2)
    )

    assert assert_same_rows(first_run.drop("outcome"), second_run.drop("outcome")) == 3
