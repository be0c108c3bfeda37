"""Serialize results as ``row_key, cell_value`` text for consumers that expect a key/value store.

Fields are not trimmed or escaped, since those consumers would not reverse it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.functions.text import (
    COMPANION_MINUTE_FORMAT,
    SECOND_FORMAT,
    decimal_text,
    device_minute_key,
    concat_fields,
)
from platetrace.intervals import TimestampLike, to_utc

# Match the speed in a cell value: before the last hyphen (flow) or after the last pipe (warning).
FLOW_SPEED_PATTERN = r"^.*(?=-[^-]*\z)"
WARNING_SPEED_PATTERN = r"(?<=\|)[^|]*\z"


def flow_cells(flow_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Map ``<device>-<minute>`` to ``<average speed>-<vehicle count>``, such as ``30.0-4``."""
    value = concat_fields(
        "-", decimal_text(F.col("avg_speed")), F.col("vehicle_count").cast("string")
    )
    return _to_cells(
        flow_df,
        device_minute_key(F.col("device_id"), F.col("minute")),
        value,
        *extra_cols
    )


def parse_flow_cells(cells_df: DataFrame) -> DataFrame:
    """Add ``avg_speed`` and ``vehicle_count`` to flow cells. The average may be negative."""
    avg_speed, vehicle_count = _split_at_last("-")
    return cells_df.withColumns(
        {
            "avg_speed": avg_speed.try_cast("double"),
            "vehicle_count": vehicle_count.try_cast("bigint"),
        }
    )


def to_warning_cells(warnings_df: DataFrame, detected_at: TimestampLike) -> DataFrame:
    """Map ``<detection time>-<plate>`` to both sightings and the speed, pipe-delimited.

    Each warning gets its own cell, so a plate with several warnings has duplicate row keys.
    """
    key = concat_fields("-", _format_time(F.lit(to_utc(detected_at))), F.col("plate"))
    value = concat_fields(
        "|",
        _format_time(F.col("prev_time")),
        F.col("prev_device_id"),
        F.col("prev_device_name"),
        _format_time(F.col("pass_time")),
        F.col("device_id"),
        F.col("device_name"),
        decimal_text(F.col("speed_mps")),
    )
    return _to_cells(warnings_df, key, value)


def parse_warning_cells(cells_df: DataFrame) -> DataFrame:
    """Add ``sightings_text`` and ``speed_mps`` to warning cells. Device names may contain pipes."""
    sightings, speed = _split_at_last("|")
    return cells_df.withColumns(
        {"sightings_text": sightings, "speed_mps": speed.try_cast("double")}
    )


def to_companion_cells(entries_df: DataFrame, are_distinct: bool = False) -> DataFrame:
    """Map ``<device>-<direction>-<minute>`` to a plate, with one cell per row key and plate.

    If ``are_distinct`` is true, only entries whose row key could collide with another bucket's
    are shuffled for deduplication.
    """
    key = concat_fields(
        "-",
        F.col("device_id"),
        F.coalesce("direction", F.lit("null")),
        F.date_format("minute", COMPANION_MINUTE_FORMAT),
    )
    if not are_distinct:
        return _to_cells(entries_df, key, F.col("plate")).distinct()
    device = F.col("device_id")
    direction = F.col("direction")
    is_unambiguous = (
        (device != "")
        & (direction != "null")
        & ~F.concat(device, direction).contains("-")
    )
    ambiguous_df = to_companion_cells(
        entries_df.filter(~is_unambiguous.eqNullSafe(True))
    )
    return _to_cells(entries_df.filter(is_unambiguous), key, F.col("plate")).union(
        ambiguous_df
    )


def state_cells(last_seen_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Map each plate to its stored sighting, formatted as ``<plate>|<time>|<device>``."""
    value = concat_fields(
        "|", F.col("plate"), _format_time(F.col("pass_time")), F.col("device_id")
    )
    return _to_cells(last_seen_df, F.col("plate"), value, *extra_cols)


def extract_cell_speed(cells_df: DataFrame, pattern: str | None = None) -> DataFrame:
    """Split each value into the ``speed`` matching ``pattern``, if any, and the remaining ``cell_text``."""
    if pattern is None:
        return cells_df.withColumns(
            {"cell_text": cells_df.cell_value, "speed": F.expr("double(NULL)")}
        )
    speed = F.regexp_extract("cell_value", pattern, 0).try_cast("double")
    remaining_text = F.regexp_replace("cell_value", pattern, "")
    return cells_df.withColumns({"cell_text": remaining_text, "speed": speed})


def _to_cells(
    df: DataFrame, key: Column, value: Column, *extra_cols: Column
) -> DataFrame:
    return df.select(key.alias("row_key"), value.alias("cell_value"), *extra_cols)


def _format_time(timestamp: Column) -> Column:
    return F.date_format(timestamp, SECOND_FORMAT)


def _split_at_last(separator: str) -> tuple[Column, Column]:
    suffix = F.substring_index("cell_value", separator, -1)
    return F.left("cell_value", F.length("cell_value") - F.length(suffix) - 1), suffix
