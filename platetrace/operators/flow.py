"""Traffic flow metrics: vehicle count and average speed per device.

Flow is stored as totals that are additive across batches and periods; averages are computed last.
Speeds and vehicles are counted separately, since a passage may have one without the other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.functions.clock import MINUTE_S, floor_to_slot
from platetrace.operators.passages import filter_flow_passages

TOTAL_COLUMNS = ("speed_sum", "speed_count", "vehicle_count")
FLOW_KEY = ("device_id", "minute")


def totals() -> list[Column]:
    """Return the aggregate expressions for flow totals. Placeholder plates count as vehicles."""
    return [
        F.sum("speed").alias("speed_sum"),
        F.count("speed").alias("speed_count"),
        F.count("plate").alias("vehicle_count"),
    ]


def sum_totals_exprs() -> list[Column]:
    """Return the aggregate expressions that sum pre-aggregated totals."""
    return [F.sum(column).alias(column) for column in TOTAL_COLUMNS]


def avg_speed() -> Column:
    """Compute the average speed from flow totals, or null if there are no valid speeds."""
    return F.try_divide("speed_sum", "speed_count").alias("avg_speed")


def pass_minute() -> Column:
    """Truncate ``pass_time`` to the minute."""
    return floor_to_slot("pass_time", MINUTE_S).alias("minute")


def aggregate_flow_totals(passages: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate flow passages into totals by device and ``group_cols``."""
    return (
        filter_flow_passages(passages).groupBy("device_id", *group_cols).agg(*totals())
    )


def compute_flow_metrics(minute_totals: DataFrame) -> DataFrame:
    """Derive ``device_id, minute, avg_speed, vehicle_count`` from totals per device and minute."""
    return minute_totals.select(*FLOW_KEY, avg_speed(), "vehicle_count")


def traffic_flow_per_minute(passages: DataFrame) -> DataFrame:
    """Compute flow metrics per device and event-time minute, including late-arriving rows."""
    return compute_flow_metrics(aggregate_flow_totals(passages, pass_minute()))
