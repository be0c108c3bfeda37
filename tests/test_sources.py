"""Tests for the device file, database and landing folder sources and their CLI commands."""

import uuid

import pytest

from platetrace import cli
from platetrace.sources.device_files import (
    read_device_locations,
    read_device_names,
    read_lines,
)
from tests import town
from tests.comparison import collect_sorted
from tests.town import at, read

COLUMNS = ["plate_no", "passed", "heading", "camera", "lane_no", "measured", "inserted"]
# Synthetic edge cases: special characters in a plate, a duplicate row, nulls and a very long value.
PASSAGES = [
    read("岚 A'1 ", "A", 0, speed=""),
    read("岚 A'1 ", "A", 0, speed=""),
    read(None, None, 59, speed=None),
    read("岚 A'1 ", "C", 60),
    read("Q" * 1500, "A", 120),
]


def write_lines(path, lines, newline="\n"):
    path.write_bytes(newline.join(lines).encode())
    return str(path)


def device_options(folder):
    locations_path = write_lines(folder / "xy", town.LOCATIONS)
    return [
        "--locations",
        locations_path,
        "--names",
        write_lines(folder / "names", town.NAMES),
    ]


def test_device_files_are_parsed_without_header_or_quoting(spark, tmp_path):
    # The malformed lines are synthetic.
    locations = [
        "id\tlon\tlat",
        "007\t1\t2\textra",
        "B\t1\t2",
        "",
        "B\t3\t4",
        "B\t5",
        "C 1 2",
    ]
    names = ['007\t"Post 1', "B\t 东门|辅路 ", "B\t", "\tnobody"]

    locations_df = read_device_locations(
        spark, write_lines(tmp_path / "xy", locations, "\r\n")
    )
    names_df = read_device_names(spark, write_lines(tmp_path / "names", names))

    assert collect_sorted(locations_df) == [("007", 1.0, 2.0), ("B", 3.0, 4.0)]
    assert collect_sorted(names_df) == [("007", '"Post 1'), ("B", " 东门|辅路 ")]


def test_keeps_last_line_per_device_across_file_splits(spark, tmp_path):
    path = write_lines(tmp_path / "names", [f"D{n % 3}\t{n}" for n in range(3000)])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")

    assert (
        read_lines(session, path).select("line_no.file_block_start").distinct().count()
        > 10
    )
    assert collect_sorted(read_device_names(session, path)) == [
        ("D0", "2997"),
        ("D1", "2998"),
        ("D2", "2999"),
    ]


def test_cli_loads_both_device_files_into_one_table(spark, tmp_path):
    cli.main(
        ["devices", *device_options(tmp_path), "--save", str(tmp_path / "devices")]
    )

    assert collect_sorted(spark.read.parquet(str(tmp_path / "devices")))[2:] == [
        ("C", 120.05, 30.05, "东门"),
        ("N", 120.1, 30.1, None),
    ]


def test_cli_passes_parameters_to_query(spark, tmp_path):
    data_dir = town.write_dataset(tmp_path / "data", PASSAGES)
    output_dir = str(tmp_path / "result")
    bounds = ["--begin", str(at(59)), "--end", str(at(61))]

    cli.main(
        [
            "query",
            "filter_ingest_interval",
            "--data",
            data_dir,
            "--save",
            output_dir,
            *bounds,
        ]
    )

    assert spark.read.parquet(output_dir).count() == 2


@pytest.mark.parametrize("bounds", [[], ["2024-01-01"], ["2024-01-01", "tomorrow"]])
def test_cli_rejects_invalid_interval_bounds(bounds):
    with pytest.raises(SystemExit):
        cli.main(["interval", *bounds, "--landing", "unused", "--stores", "unused"])
