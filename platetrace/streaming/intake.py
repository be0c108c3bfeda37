"""Streaming jobs that clean and deduplicate the raw feed."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from platetrace import schemas
from platetrace.intervals import SECOND, Interval, format_time_label
from platetrace.operators.passages import filter_usable_passages
from platetrace.operators.reads import drop_resends
from platetrace.sinks.tables import BatchTable
from platetrace.streaming.base import StreamJob, foreach_batch

_TYPED_PASSAGES_SCHEMA = (
    "plate string, pass_time timestamp, direction string, device_id string, lane string, "
    "speed_raw string, speed double, ingest_time timestamp"
)


class PassageStream(StreamJob):
    """Parses usable passages into typed columns and appends each exactly once."""

    def writers(self, passages: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "passages": append_typed(
                filter_usable_passages(passages), f"{self.folder}/passages"
            )
        }

    def read(self) -> DataFrame:
        return read_typed(self.spark, f"{self.folder}/passages")


class ResendFilterStream(StreamJob):
    """Drops duplicate raw rows that arrive within ``within_s`` seconds of the previous occurrence.

    Each duplicate resets the timeout, which Spark's built-in deduplication cannot express. Instead,
    each batch saves its latest reads as state, and later batches load only the unexpired state.
    Batches must arrive in ingest time order, with equal timestamps in the same batch.
    """

    def __init__(self, spark: SparkSession, folder: str, within_s: int = 3600) -> None:
        super().__init__(spark, folder)
        self.within_s = within_s
        self._kept = BatchTable(spark, f"{self.folder}/first_reads", schemas.PASSAGES)
        self._recent = BatchTable(
            spark, f"{self.folder}/recent_reads", schemas.PASSAGES
        )

    def writers(self, passages: DataFrame) -> dict[str, DataStreamWriter]:
        return {"resends": foreach_batch(passages, self._apply)}

    def read(self) -> DataFrame:
        return self._kept.read()

    def _apply(self, df: DataFrame, batch: str) -> None:
        ingest_micros = F.unix_micros("ingest_time")
        min_micros, max_micros = df.agg(
            F.min(ingest_micros), F.max(ingest_micros)
        ).first()
        if min_micros is None:
            return
        interval = Interval.from_seconds(
            min_micros // 1_000_000, max_micros // 1_000_000
        )
        lookback = self.within_s * SECOND
        # State batches are named by their max ingest time, so expired ones are never read.
        state_batch = f"{format_time_label(interval.end)}-{batch}"
        prior_batches = (
            name for name, _ in self._recent.newest_first() if name < state_batch
        )
        unexpired = takewhile(
            lambda name: name >= format_time_label(interval.begin - lookback),
            prior_batches,
        )
        prior_reads = self._recent.read_batches(list(unexpired)).select(*df.columns)

        deduplicated = drop_resends(df.union(prior_reads), self.within_s).filter(
            ingest_micros >= min_micros
        )
        self._kept.append(deduplicated, batch)
        self._recent.append(
            df.filter(F.col("ingest_time") >= F.lit(interval.end - lookback)),
            state_batch,
        )


def append_typed(passages: DataFrame, path: str) -> DataStreamWriter:
    """Append typed passages to Parquet, partitioned by ingest date, using Spark's file sink."""
    df = passages.drop("pass_time_raw").withColumn("day", F.to_date("ingest_time"))
    return df.writeStream.format("parquet").partitionBy("day").option("path", path)


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    """Read the passages committed by :func:`append_typed`."""
    return (
        spark.read.schema(f"{_TYPED_PASSAGES_SCHEMA}, day date")
        .parquet(path)
        .drop("day")
    )
