"""Streaming jobs with per-plate state: warnings, last sightings and suspect alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from platetrace.jobs.updates import Detector, detect_batch
from platetrace.operators.detection import WARNING_COLUMNS
from platetrace.operators.passages import filter_sightings
from platetrace.operators.state import ARRIVAL_ORDER, last_seen_per_plate
from platetrace.operators.suspects import add_running_warning_count
from platetrace.scale.scratch import cached, materialize
from platetrace.sinks.keyed import KeyedTable
from platetrace.sinks.tables import BatchTable
from platetrace.streaming.base import StreamJob, foreach_batch, upsert_changes

_ALERTS_SCHEMA = (
    "plate string, ingest_time timestamp, pass_time timestamp, device_id string, "
    "device_name string, warnings_so_far bigint"
)
_ALERT_STATE_SCHEMA = (
    "plate string, pass_time timestamp, device_id string, warnings_so_far bigint"
)
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A static detector, or a function that reloads it at the start of every batch.
DetectorSource = Detector | Callable[[], Detector]


class ClonedPlateStream(StreamJob):
    """Emits the same warnings as the interval job as passages arrive.

    Per-plate state is stored in ``stores.last_seen``; it can be seeded and never expires.
    Batches must arrive in ingest time order, with equal timestamps in the same batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, detector: DetectorSource
    ) -> None:
        super().__init__(spark, folder)
        self.detector = detector

    def writers(self, passages: DataFrame) -> dict[str, DataStreamWriter]:
        return {"warnings": foreach_batch(_select_arrivals(passages), self._apply)}

    def read(self) -> DataFrame:
        return self.stores.warnings.read().select(*WARNING_COLUMNS)

    def _apply(self, df: DataFrame, batch: str) -> None:
        detector = _resolve_detector(self.detector)
        detect_batch(self.stores, materialize(df, "arrivals"), batch, detector)


class LastSeenStream(StreamJob):
    """Maintains a table of each plate's last sighting, regardless of batch arrival order.

    State has one entry per plate, so it uses RocksDB unless the session configures a provider.
    Use a dedicated folder: :class:`ClonedPlateStream` writes a table with the same name.
    """

    def writers(self, passages: DataFrame) -> dict[str, DataStreamWriter]:
        conf = passages.sparkSession.conf
        conf.set(
            _STATE_STORE_PROVIDER_KEY,
            conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
        )
        return {
            "last_seen": upsert_changes(
                last_seen_per_plate(passages), self.stores.last_seen
            )
        }

    def read(self) -> DataFrame:
        return self.stores.last_seen.read()


class SuspectAlertStream(StreamJob):
    """Alerts on every sighting of a plate from its first warning on, so the vehicle can be stopped.

    Batches must arrive in ingest time order, with equal timestamps in the same batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, detector: DetectorSource
    ) -> None:
        super().__init__(spark, folder)
        self.detector = detector
        self._alerts = BatchTable(spark, f"{self.folder}/alerts", _ALERTS_SCHEMA)
        self._plates = KeyedTable(
            spark, f"{self.folder}/watch_state", _ALERT_STATE_SCHEMA, ["plate"]
        )

    def writers(self, passages: DataFrame) -> dict[str, DataStreamWriter]:
        return {"alerts": foreach_batch(_select_arrivals(passages), self._apply)}

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _apply(self, df: DataFrame, batch: str) -> None:
        detector = _resolve_detector(self.detector)
        with cached(df):
            prior_state = self._plates.lookup(
                df.select("plate").distinct(), before=batch
            )
            prior_state = materialize(prior_state, "watched-plates")
            with_counts = add_running_warning_count(
                df, prior_state, detector.locations, detector.rule
            )
            affects_output = (F.col("warnings_so_far") > 0) | F.col("may_be_last")
            self._write(
                materialize(with_counts.filter(affects_output), "counted"),
                detector.names,
                batch,
            )

    def _write(
        self, with_counts: DataFrame, device_names: DataFrame, batch: str
    ) -> None:
        alerts = with_counts.filter(F.col("warnings_so_far") > 0)
        self._alerts.append(alerts.join(device_names, "device_id", "left"), batch)
        latest = F.max(F.struct(*ARRIVAL_ORDER, "warnings_so_far")).alias("last")
        self._plates.upsert(
            with_counts.groupBy("plate").agg(latest).select("plate", "last.*"), batch
        )


def _resolve_detector(source: DetectorSource) -> Detector:
    return source if isinstance(source, Detector) else source()


def _select_arrivals(passages: DataFrame) -> DataFrame:
    return filter_sightings(passages).select("plate", *ARRIVAL_ORDER)
