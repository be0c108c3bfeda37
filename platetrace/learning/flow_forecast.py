"""Forecast each device's hourly vehicle count for one day."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platetrace.functions.clock import HOUR_S, is_weekend, floor_to_slot
from platetrace.intervals import DAY, Interval, TimestampLike, to_utc
from platetrace.operators.flow import aggregate_flow_totals
from platetrace.operators.flow_reports import flow_series
from platetrace.operators.passages import cast_passages


def forecast_hourly_flow(passages: DataFrame, day: TimestampLike) -> DataFrame:
    """Return ``device_id, hour_start, predicted_count`` using all rows ingested before ``day``.

    The forecast is the device's median count for that hour over all days of the same type (weekday
    or weekend) since the log began, falling back to all days if there are none. The median
    minimises absolute error and is robust to outages and one-off spikes.
    """
    day = to_utc(day)
    train_df = passages.filter(F.col("ingest_time") < F.lit(day))
    (history_days,) = train_df.agg(
        F.date_diff(F.lit(day), F.min("ingest_time"))
    ).first()
    history = flow_series(
        train_df, Interval(day - (history_days or 1) * DAY, day), HOUR_S
    )
    is_same_day_type = is_weekend("slot_start") == is_weekend(F.lit(day))
    median_count = F.coalesce(
        F.median(F.when(is_same_day_type, F.col("vehicle_count"))),
        F.median("vehicle_count"),
    )
    hour_start = F.timestamp_add("hour", F.hour("slot_start"), F.lit(day))
    by_device_hour = history.groupBy("device_id", hour_start.alias("hour_start"))
    return by_device_hour.agg(median_count.alias("predicted_count"))


def with_actual_counts(
    forecast: DataFrame, passages: DataFrame, day: datetime
) -> DataFrame:
    """Join the day's actual counts to the forecast, filling missing counts with zero."""
    day_passages = cast_passages(passages).filter(
        Interval(day, day + DAY).contains("pass_time")
    )
    actuals = aggregate_flow_totals(
        day_passages, floor_to_slot("pass_time", HOUR_S).alias("hour_start")
    )
    return forecast.join(actuals, ["device_id", "hour_start"], "left").select(
        "device_id",
        "hour_start",
        F.coalesce("vehicle_count", F.lit(0)).alias("actual_count"),
        "predicted_count",
    )
