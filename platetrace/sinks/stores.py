"""Output tables maintained by the interval and streaming jobs, under one root folder."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platetrace.folders import Folder
from platetrace.operators.companions import BUCKET_KEYS
from platetrace.operators.flow import FLOW_KEY, avg_speed
from platetrace.operators.state import ARRIVAL_ORDER
from platetrace.session import configure
from platetrace.sinks.journal import Journal
from platetrace.sinks.keyed import KeyedTable
from platetrace.sinks.tables import BatchTable

_FLOW_SCHEMA = (
    "device_id string, minute timestamp, speed_sum double, speed_count bigint, "
    "vehicle_count bigint, loads bigint, last_ingest_time timestamp"
)
_WARNINGS_SCHEMA = (
    "plate string, prev_time timestamp, prev_device_id string, prev_device_name string, "
    "pass_time timestamp, device_id string, device_name string, distance_km double, "
    "gap_s bigint, speed_mps double, ingest_time timestamp, detected_at timestamp"
)
_COMPANIONS_SCHEMA = (
    "device_id string, direction string, minute timestamp, plate string"
)
_LAST_SEEN_SCHEMA = "plate string, pass_time timestamp, device_id string"
_LEDGER_SCHEMA = (
    "interval_begin timestamp, interval_end timestamp, passages bigint, sightings bigint, "
    "device_pairs bigint, warnings bigint"
)
_OVERVIEW_COLUMNS = (
    "store",
    "plate",
    "device_id",
    "direction",
    "event_time",
    "speed",
    "vehicle_count",
)


class Stores:
    """The output tables of one deployment. Each must have a single interval or streaming writer."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")

    @cached_property
    def flow(self) -> KeyedTable:
        """Flow totals per device and minute, with the number of contributing ingest dates."""
        return KeyedTable(
            self.spark, f"{self.folder}/flow", _FLOW_SCHEMA, FLOW_KEY, dated_by="minute"
        )

    @cached_property
    def warnings(self) -> KeyedTable:
        """Every warning with its detection time, keyed by the sighting that raised it."""
        path = f"{self.folder}/warnings"
        keys = ["plate", *ARRIVAL_ORDER]
        return KeyedTable(
            self.spark, path, _WARNINGS_SCHEMA, keys, dated_by="ingest_time"
        )

    @cached_property
    def companions(self) -> KeyedTable:
        """The companion index, stored as one row per bucket and plate to keep row size bounded."""
        path = f"{self.folder}/companions"
        return KeyedTable(
            self.spark,
            path,
            _COMPANIONS_SCHEMA,
            [*BUCKET_KEYS, "plate"],
            dated_by="minute",
        )

    @cached_property
    def last_seen(self) -> KeyedTable:
        """Each plate's last processed sighting."""
        return KeyedTable(
            self.spark, f"{self.folder}/last_seen", _LAST_SEEN_SCHEMA, ["plate"]
        )

    @cached_property
    def ledger(self) -> BatchTable:
        """One row per completed interval, with its control totals."""
        return BatchTable(self.spark, f"{self.folder}/ledger", _LEDGER_SCHEMA)

    @cached_property
    def backfills(self) -> Journal:
        """The journal tracking backfilled intervals and any partially applied backfill."""
        return Journal(self.spark, f"{self.folder}/_backfills")

    @property
    def named(self) -> dict[str, KeyedTable]:
        """The four stores, keyed by record type."""
        return {
            "flow": self.flow,
            "warning": self.warnings,
            "companion": self.companions,
            "state": self.last_seen,
        }

    def superseded(self) -> list[str]:
        """List the folders that are safe to delete while no job is using the stores."""
        folders = [
            folder for table in self.named.values() for folder in table.superseded()
        ]
        backfill_root = Folder(self.spark, f"{self.folder}/_backfilled")
        backfill_paths = {
            backfill_root / f"id={name}"
            for name in backfill_root.partition_values("id")
        }
        return folders + sorted(backfill_paths - {self.backfills.newest().get("begun")})

    def whereabouts(self, plates: DataFrame | str) -> DataFrame:
        """Look up ``plate, found, pass_time, device_id`` for one plate or a DataFrame of plates."""
        if isinstance(plates, str):
            plates = self.spark.range(1).select(F.lit(plates).alias("plate"))
        keys_df = plates.select("plate").distinct()
        return keys_df.join(self.last_seen.lookup(keys_df), "plate", "left").select(
            "plate", F.isnotnull("pass_time").alias("found"), "pass_time", "device_id"
        )


def build_overview(tables: dict[str, DataFrame], *extra_cols: str) -> DataFrame:
    """Union the four stores, keyed as in :attr:`Stores.named`, into a common schema."""
    column_mapping = {
        "minute": "event_time",
        "pass_time": "event_time",
        "avg_speed": "speed",
        "speed_mps": "speed",
    }
    dfs = (
        df.withColumnsRenamed(column_mapping).withColumn("store", F.lit(name))
        for name, df in (
            tables | {"flow": tables["flow"].select("*", avg_speed())}
        ).items()
    )
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return combined.select(*_OVERVIEW_COLUMNS, *extra_cols)
