"""Test data builders. All plates, devices, names and corrupted values are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from platetrace import schemas
from platetrace.jobs.updates import Detector
from platetrace.operators.devices import device_locations, device_names

START = datetime(2024, 3, 2, 8, 0, 0)

# A to B is 2.2 km, A to C 11.1 km and A to N 22.2 km. N has no name, and Z is in neither file.
LOCATIONS = [
    "A\t120.00\t30.00",
    "B\t120.02\t30.00",
    "C\t120.05\t30.05",
    "N\t120.10\t30.10",
]
NAMES = ["A\tWest Gate", "B\tMarket", "C\t东门"]

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_PASSAGES_SCHEMA = pa.schema(
    [*((name, _TEXT) for name in schemas.READ_COLUMNS), ("ingest_time", _TIME)]
)
_LINES_SCHEMA = pa.schema([("line_no", pa.int64()), ("line_text", _TEXT)])
_CELLS_SCHEMA = pa.schema([("row_key", _TEXT), ("cell_value", _TEXT)])
_REVIEWS_SCHEMA = pa.schema(
    [
        ("review_id", pa.int64()),
        ("plate", _TEXT),
        ("reviewed_at", _TIME),
        ("is_cloned", pa.bool_()),
    ]
)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after :data:`START`."""
    return START + timedelta(seconds=seconds)


def read(
    plate: str | None,
    device: str | None,
    offset_s: int,
    inserted: float | None = None,
    speed: str | None = "50",
    direction: str | None = "1",
) -> tuple:
    """Build a raw passage row. Ingest time equals event time unless ``inserted`` is given."""
    ingest_time = at(offset_s if inserted is None else inserted)
    return plate, str(at(offset_s)), direction, device, "1", speed, ingest_time


def make_passages_df(spark: SparkSession, passages: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from raw passage rows."""
    return spark.createDataFrame(
        _build_arrow_table(passages, _PASSAGES_SCHEMA), schemas.PASSAGES
    )


def make_lines_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Create a DataFrame from the lines of a device file."""
    return spark.createDataFrame(
        _build_arrow_table(list(enumerate(lines)), _LINES_SCHEMA)
    )


def detector(spark: SparkSession, **settings) -> Detector:
    """Create a detector for the devices in :data:`LOCATIONS` and :data:`NAMES`."""
    locations_df = device_locations(make_lines_df(spark, LOCATIONS))
    names_df = device_names(make_lines_df(spark, NAMES))
    return Detector(locations_df, names_df, **settings)


def write_dataset(
    folder: Path,
    passages: Sequence[tuple],
    locations: Sequence[str] = LOCATIONS,
    names: Sequence[str] = NAMES,
    state: Sequence[tuple] = (),
    reviews: Sequence[tuple] = (),
) -> str:
    """Write the five input tables as Parquet files and return the folder path."""
    tables = {
        "passages": _build_arrow_table(passages, _PASSAGES_SCHEMA),
        "device_location_lines": _build_arrow_table(
            list(enumerate(locations))[::-1], _LINES_SCHEMA
        ),
        "device_name_lines": _build_arrow_table(
            list(enumerate(names))[::-1], _LINES_SCHEMA
        ),
        "plate_state": _build_arrow_table(state, _CELLS_SCHEMA),
        "plate_reviews": _build_arrow_table(reviews, _REVIEWS_SCHEMA),
    }
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def build_edge_case_tables() -> dict[str, list]:
    """Return :func:`write_dataset` keyword arguments for three days of edge-case traffic."""
    rng = random.Random(7)
    devices = [f"D{n}" for n in range(10)] + ["D-1", "D", "D0 ", "", "far", "null"]
    plates = [f"P{n:02d}" for n in range(45)] + [
        "",
        "NULL",
        "p01",
        "P01 ",
        "Ｐ01",
        "P|2",
        "😀01",
    ]
    passages = [
        *_generate_trip_passages(rng, plates, devices),
        *_generate_congestion_passages(rng, plates),
        *_generate_hot_plate_passages(rng, devices),
        *_build_edge_case_passages(),
    ]
    passages += _generate_corrupted_passages(rng, rng.sample(passages, 400))
    rng.shuffle(passages)
    return {
        "passages": passages,
        "locations": [
            "id\tlon\tlat",
            "D3\t121.5\t30.0",
            "D4\t120.045\t30.0",
            *(
                f"D{n}\t{120 + 0.013 * n:.3f}\t{30 + 0.011 * (n % 3):.3f}"
                for n in range(9)
            ),
            "D-1\t 120.01 \t+3.001e1\tpole 2",
            "far\t30.0\t120.0",
            "idle\t120.\t.5",
            *(
                "D2\tNaN\tNaN",
                "D9 120.1 30.0",
                "D5\t120,1\t30",
                "\t120\t30",
                "D6\t1e999\t30",
                "",
            ),
        ],
        "names": [
            "D0\told",
            "D0\t new ",
            'D1\t"Post 1',
            "D2\ta|b\textra",
            "D2\t",
            "D3",
            "gone\t桥",
        ],
        "state": [
            ("P01", "P01|2024-03-02 08:00:00.0|far"),
            ("HOT", "HOT|2024-03-02 08:00:00|far|extra"),
            ("P02", "P02|2034-01-01 00:00:00|null"),
            ("absent", "absent|0001-01-01 00:00:00|D1"),
            ("P03", "P03|2023-02-29 10:00:00|D1"),
            ("P04", "P04|2024-03-01 10:00:00|"),
            ("P|2", "P|2|2024-03-01 10:00:00|D1"),
            ("null", "null|2024-03-01 10:00:00|D1"),
            ("broken", ""),
        ],
        "reviews": [
            (
                n,
                rng.choice([*plates, "absent"]),
                datetime(2024, 3, 5 + n % 10),
                is_cloned,
            )
            for n, is_cloned in enumerate([True, False, False, None] * 20)
        ],
    }


_TIME_SPAN_SECONDS = 63 * 3600


def _generate_trip_passages(
    rng: random.Random, plates: list[str], devices: list[str]
) -> list[tuple]:
    passages = []
    for plate in plates * 4:
        offset_s = rng.randrange(_TIME_SPAN_SECONDS - 20_000)
        device_idx = rng.randrange(len(devices))
        for _ in range(rng.randrange(1, 10)):
            offset_s += rng.choice([0, 1, 5, 6, 40, 60, 90, 120, 200, 300, 1800, 1801])
            device_idx = (device_idx + rng.choice([0, 1, 1, 1, 1, 1, 2, 5])) % len(
                devices
            )
            ingest_lag_s = rng.choice(
                [1, 2, 2.5, 3, 30, 600, 601, -600, -601, 9000, 40_000]
            )
            speed = rng.choice(["0", "7", "45", "53.6", "60", "80"])
            direction = rng.choice(["1", "1", "2", None])
            passages.append(
                read(
                    plate,
                    devices[device_idx],
                    offset_s,
                    offset_s + ingest_lag_s,
                    speed,
                    direction,
                )
            )
    return passages


def _generate_congestion_passages(rng: random.Random, plates: list[str]) -> list[tuple]:
    """Simulate daily congestion in which most plates pass six devices together at low speed."""
    return [
        read(
            plate,
            f"D{device_idx}",
            day * 86_400 + device_idx * 180 + rng.randrange(70),
            None,
            "5",
            None,
        )
        for day in range(3)
        for device_idx in range(6)
        for plate in rng.sample(plates, 44 if device_idx < 3 else 25)
    ]


def _generate_hot_plate_passages(rng: random.Random, devices: list[str]) -> list[tuple]:
    offsets_s = [rng.randrange(_TIME_SPAN_SECONDS) for _ in range(1200)]
    random_passages = [
        read("HOT", rng.choice(devices), s, s + rng.randrange(400)) for s in offsets_s
    ]
    duplicate_passages = [
        read("HOT", "D1", 5000, 5000 + rng.choice([0, 0, 3600, 7201]))
        for _ in range(2500)
    ]
    return random_passages + duplicate_passages


def _build_edge_case_passages() -> list[tuple]:
    row_key_collisions = [
        read("P05", "D-1", 900, direction="2"),
        read("P05", "D", 900, direction="1-2"),
    ]
    misreads = [read(plate, "D1", 50) for plate in ("P0X", "X01", "😁01", "Q" * 1500)]
    return [*row_key_collisions, *misreads, read(None, "lonely", 10, speed="-0.00001")]


def _generate_corrupted_passages(
    rng: random.Random, passages: list[tuple]
) -> list[tuple]:
    """Copy each passage, replacing one random column with a malformed or edge-case value."""
    replacements_by_column = [
        [None, "00000000", "null"],
        [
            *(
                None,
                "",
                "2024-03-02 08:00",
                "2024-03-02T08:00:00",
                " 2024-03-02 08:00:00",
            ),
            *("2024-02-30 08:00:00", "2024-03-02 24:00:00", "0000-01-01 00:00:00"),
            *("0001-01-01 00:00:07", "1582-10-10 12:00:00", "1969-12-31 23:59:59"),
            *(
                "1970-01-01 00:00:01",
                "9999-12-31 23:59:59",
                "2024-03-02 08:00:00.123 UTC",
            ),
        ],
        [None, "01", "", "null"],
        [None, "unlisted"],
        [None, "02"],
        [
            None,
            "",
            "0.0",
            "00",
            " 48",
            "-1",
            "999",
            "NaN",
            "47,5",
            "1e2",
            "1e999",
            "５０",
            "5d",
        ],
    ]
    column_indices = [rng.randrange(len(replacements_by_column)) for _ in passages]
    return [
        (*passage[:idx], rng.choice(replacements_by_column[idx]), *passage[idx + 1 :])
        for passage, idx in zip(passages, column_indices)
    ]


def _build_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
