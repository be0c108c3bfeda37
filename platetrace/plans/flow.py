"""Traffic flow queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platetrace.intervals import DAY, Interval, TimestampLike
from platetrace.jobs.progress import Progress, resume
from platetrace.jobs.updates import write_flow
from platetrace.operators import flow, flow_reports, turnover
from platetrace.operators.passages import filter_flow_passages
from platetrace.plans.defaults import PERIOD_BEGIN, PERIOD_END, output_folder
from platetrace.sinks.stores import Stores
from platetrace.sinks.tables import write_table
from platetrace.sources.dataset import Dataset


def traffic_flow_per_minute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and write the average speed and vehicle count per device and minute."""
    minute_flow = flow.traffic_flow_per_minute(Dataset(spark, data_dir).passages)
    return write_table(
        minute_flow, f"{output_folder(spark, out_dir)}/flow", dated_by="minute"
    )


def merge_late_flow(
    spark: SparkSession,
    data_dir: str,
    until: TimestampLike | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge daily loads into the flow table, adding late-arriving rows to existing aggregates."""
    stores = Stores(spark, output_folder(spark, out_dir))
    resume(
        Progress(stores),
        Dataset(spark, data_dir).passages,
        prepare=lambda df: filter_flow_passages(df).drop(
            "pass_time_raw", "direction", "lane"
        ),
        apply=lambda df, interval: write_flow(stores, df, interval.label),
        length=DAY,
        until=until,
    )
    last_load = F.to_date("last_ingest_time").alias("last_load")
    return stores.flow.read().select(
        *flow.FLOW_KEY, flow.avg_speed(), "vehicle_count", "loads", last_load
    )


def flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up flow by hour and day, per device and for the whole network."""
    return flow_reports.flow_rollup(Dataset(spark, data_dir).passages)


def flow_series_filled(
    spark: SparkSession,
    data_dir: str,
    begin: TimestampLike = PERIOD_BEGIN,
    end: TimestampLike = PERIOD_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a gap-filled 15-minute time series per device for downstream forecasting."""
    passages = Dataset(spark, data_dir).passages
    series = flow_reports.flow_series_filled(passages, Interval.of(begin, end))
    return write_table(series, f"{output_folder(spark, out_dir)}/flow_series")


def lane_direction_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily flow by device, direction and lane to show lane usage and failed sensors."""
    return flow_reports.lane_direction_flow(Dataset(spark, data_dir).passages)


def peak_hour_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per device and day."""
    minute_flow = flow.traffic_flow_per_minute(Dataset(spark, data_dir).passages)
    return flow_reports.peak_hour_per_device(minute_flow)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which traffic at a device is below half its free-flow speed."""
    return flow_reports.congestion_episodes(Dataset(spark, data_dir).passages)


def flow_anomalies(
    spark: SparkSession,
    data_dir: str,
    begin: TimestampLike = PERIOD_BEGIN,
    end: TimestampLike = PERIOD_END,
) -> DataFrame:
    """Find the hours in which a device's traffic is far above or below its baseline."""
    return flow_reports.flow_anomalies(
        Dataset(spark, data_dir).passages, Interval.of(begin, end)
    )


def flow_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flow cells that a late one-minute run would corrupt by overwriting instead of adding."""
    return flow_reports.flow_overwrite_audit(Dataset(spark, data_dir).passages)


def daily_plate_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's plates: total, new, and returning from the previous day."""
    data = Dataset(spark, data_dir)
    return turnover.daily_plate_turnover(data.passages, data.last_seen)
