"""Tests for raw text parsing, cell formatting and intervals. The invalid values are synthetic."""

from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platetrace import DetectionRule, Interval
from platetrace.functions.clock import HOUR_S, floor_to_slot, slot_starts
from platetrace.functions.parsing import has_plate, parse_number, parse_time
from platetrace.functions.text import decimal_text
from tests.comparison import collect_sorted


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(
        collect_sorted(df.select("value", column_fn(F.col("value")).alias("result")))
    )


def test_parse_time_is_strict(spark):
    valid = {
        "2016-05-09 08:00:00": datetime(2016, 5, 9, 8),
        "2016-05-09 08:00:00.9": datetime(2016, 5, 9, 8),
        "2016-05-09 08:00:00+08:00": datetime(2016, 5, 9, 8),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
    }
    invalid = [
        *(
            None,
            "",
            "2016-05-09",
            "2016-05-09 08:00",
            "2016-5-9 8:00:00",
            "2016-05-09T08:00:00",
        ),
        *(" 2016-05-09 08:00:00", "2016-02-30 08:00:00", "2016-05-09 24:00:00"),
        *("2016-05-09 23:59:60", "0000-01-01 00:00:00", "２０１６-05-09 08:00:00"),
    ]

    assert evaluate(spark, parse_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "54": 54.0,
        " 48 ": 48.0,
        "-1": -1.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-2": 0.01,
        "00": 0.0,
    }
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "47,5",
        "52km/h",
        "5d",
        "0x1p3",
        "5\n",
        "５",
    ]

    assert evaluate(spark, parse_number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_has_plate_rejects_only_nulls_and_exact_placeholders(spark):
    expected = {
        None: False,
        "00000000": False,
        "null": False,
        "NULL": True,
        "": True,
        "null ": True,
    }

    assert evaluate(spark, has_plate, expected) == expected


def test_decimal_text_has_decimal_point_and_no_exponent(spark):
    expected = {
        30.0: "30.0",
        -1.5: "-1.5",
        5e-4: "0.0005",
        1e7: "10000000.0",
        None: None,
    }
    extremes = [1.2345678901234567e-200, 1.7976931348623157e308]

    result = evaluate(spark, decimal_text, [*expected, *extremes], "double")

    assert {number: result[number] for number in expected} == expected
    assert all(
        "E" not in result[number] and float(result[number]) == number
        for number in extremes
    )


def test_floor_to_slot_rounds_down_before_epoch(spark):
    slots = evaluate(
        spark, lambda t: floor_to_slot(parse_time(t), HOUR_S), ["1969-12-31 23:59:59"]
    )

    assert list(slots.values()) == [datetime(1969, 12, 31, 23)]


def test_slot_starts_rejects_unaligned_interval():
    with pytest.raises(ValueError, match="whole slots"):
        slot_starts(Interval.of("2024-01-01 00:10:00", "2024-01-02"), HOUR_S)


@pytest.mark.parametrize(
    "bound", [None, "", "soon", "2024-02-30", "2024-01-01 00:00:00.5", 5]
)
def test_interval_rejects_invalid_bounds(bound):
    with pytest.raises(ValueError):
        Interval.of(bound, "2025-01-01")


def test_interval_bounds_are_utc():
    interval = Interval.of("2024-01-01 08:00:00+08:00", datetime(2024, 1, 2))

    assert interval == Interval(
        datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 1, 2, tzinfo=UTC)
    )


@given(
    begin=st.integers(0, 4_000_000_000),
    length=st.integers(1, 10**6),
    parts=st.integers(1, 50),
)
def test_splits_cover_interval_contiguously_and_sort_by_label(begin, length, parts):
    interval = Interval.from_seconds(begin, begin + length)

    splits = interval.split(parts)

    assert [s.begin for s in splits] + [interval.end] == [interval.begin] + [
        s.end for s in splits
    ]
    assert len(splits) == min(parts, length)
    assert [
        Interval.from_label(label) for label in sorted(s.label for s in splits)
    ] == splits


@pytest.mark.parametrize(
    "setting", ["max_speed_mps", "min_distance_km", "pad_s", "zero_gap_s"]
)
def test_detection_rule_rejects_negative_thresholds(setting):
    with pytest.raises(ValueError):
        DetectionRule(**{setting: -1})
