"""Streaming jobs that maintain traffic flow metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from platetrace.intervals import SECOND
from platetrace.jobs.updates import write_flow
from platetrace.operators.flow import avg_speed, compute_flow_metrics, totals
from platetrace.operators.passages import filter_flow_passages
from platetrace.sinks.keyed import KeyedTable
from platetrace.streaming.base import StreamJob, foreach_batch, upsert_changes
from platetrace.streaming.intake import append_typed, read_typed

_PERIODS_SCHEMA = (
    "device_id string, period_start timestamp, period_end timestamp, avg_speed double, "
    "vehicle_count bigint"
)


class FlowStream(StreamJob):
    """Aggregates flow per device and minute. Late rows are always added to their minute's totals."""

    def writers(self, passages: DataFrame) -> dict[str, DataStreamWriter]:
        return {"flow": foreach_batch(passages, partial(write_flow, self.stores))}

    def read(self) -> DataFrame:
        return compute_flow_metrics(self.stores.flow.read())


class SlidingFlowStream(StreamJob):
    """Aggregates live flow over sliding windows, keeping state only for open windows.

    A passage is included if its event and ingest times differ by at most ``tolerance_s``. The rest
    are quarantined in a side table, so a camera set to the wrong year cannot advance the watermark
    past valid data. Batches must arrive in ingest time order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: str = "15 minutes",
        slide: str = "5 minutes",
        tolerance_s: int = 600,
    ) -> None:
        super().__init__(spark, folder)
        self.period = period
        self.slide = slide
        self.tolerance_s = tolerance_s
        keys = ["device_id", "period_start"]
        path = f"{self.folder}/sliding_flow"
        self._periods = KeyedTable(
            spark, path, _PERIODS_SCHEMA, keys, dated_by="period_start"
        )

    def writers(self, passages: DataFrame) -> dict[str, DataStreamWriter]:
        flow_passages = filter_flow_passages(passages)
        lag = F.col("ingest_time") - F.col("pass_time")
        within_tolerance = F.abs(lag) <= F.lit(self.tolerance_s * SECOND)
        # The max event time can lead ingest time by the tolerance and a later row can lag by as
        # much, so a watermark delay of twice the tolerance never drops an accepted row.
        aggregated = (
            flow_passages.filter(within_tolerance)
            .withWatermark("pass_time", f"{2 * self.tolerance_s} seconds")
            .groupBy("device_id", F.window("pass_time", self.period, self.slide))
            .agg(*totals())
            .select(
                "device_id",
                F.col("window.start").alias("period_start"),
                F.col("window.end").alias("period_end"),
                avg_speed(),
                "vehicle_count",
            )
        )
        return {
            "sliding_flow": upsert_changes(aggregated, self._periods),
            "untimely": append_typed(
                flow_passages.filter(~within_tolerance), f"{self.folder}/untimely"
            ),
        }

    def read(self) -> DataFrame:
        return self._periods.read()

    def read_untimely(self) -> DataFrame:
        """Read the passages quarantined for exceeding ``tolerance_s``."""
        return read_typed(self.spark, f"{self.folder}/untimely")
