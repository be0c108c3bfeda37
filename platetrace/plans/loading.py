"""Queries that parse raw inputs into typed tables and maintain the plate state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platetrace.jobs.updates import seed_last_seen
from platetrace.operators import devices, passages, state
from platetrace.plans.defaults import output_folder
from platetrace.sinks.keyed import FIRST_BATCH
from platetrace.sinks.stores import Stores
from platetrace.sinks.tables import write_table, write_tables
from platetrace.sources.dataset import Dataset


def normalize_passages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw log, writing valid rows to ``passages`` and the rest to ``quarantine``."""
    folder = output_folder(spark, out_dir)
    normalized = passages.normalize_passages(Dataset(spark, data_dir).passages)
    is_valid = F.isnull("reject_reason")
    return write_tables(
        normalized, folder, {"passages": is_valid, "quarantine": ~is_valid}
    )


def load_plate_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the state cells, writing valid ones to ``last_seen`` and the rest to ``quarantine``."""
    folder = output_folder(spark, out_dir)
    cells = state.parse_state_cells(Dataset(spark, data_dir).state_cells)
    is_valid = F.isnull("reject_reason")
    accepted = cells.filter(is_valid).select(*state.STATE_COLUMNS)
    rejected = cells.filter(~is_valid).select("plate", "cell_value", "reject_reason")
    last_seen = write_table(accepted, f"{folder}/last_seen")
    quarantine = write_table(rejected, f"{folder}/quarantine")
    return last_seen.unionByName(
        quarantine.drop("cell_value"), allowMissingColumns=True
    )


def update_last_seen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the log into the plate state and report each plate as inserted, replaced or kept."""
    data = Dataset(spark, data_dir)
    stores = Stores(spark, output_folder(spark, out_dir))
    seed_last_seen(stores, data.last_seen)
    table = stores.last_seen
    sighting = F.struct("pass_time", "device_id")
    prior_state = table.read().select("plate", sighting.alias("old"))
    batch = table.amend(state.last_seen_per_plate(data.passages))
    upserted = table.written(batch).select("plate", sighting.alias("new"))
    outcome = F.when(F.isnull("new"), "kept").when(F.isnull("old"), "inserted")
    return (
        prior_state.join(upserted, "plate", "full")
        .withColumn("now", F.coalesce("new", "old"))
        .select("plate", "now.*", outcome.otherwise("replaced").alias("outcome"))
    )


def lookup_plate_state(
    spark: SparkSession,
    data_dir: str,
    plate: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Look up the latest sighting of ``plate``, or of every reviewed plate by default.

    The lookup reads only the stored plate state, which is built first if it has no log data yet.
    """
    data = Dataset(spark, data_dir)
    stores = Stores(spark, output_folder(spark, out_dir))
    if stores.last_seen.last_batch() in (None, FIRST_BATCH):
        seed_last_seen(stores, data.last_seen)
        stores.last_seen.amend(state.last_seen_per_plate(data.passages))
        stores.last_seen.compact()
    return stores.whereabouts(data.reviews if plate is None else plate)


def last_seen_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the plate state as of each midnight and write the snapshots partitioned by date."""
    data = Dataset(spark, data_dir)
    snapshots = state.last_seen_snapshots(data.passages, data.last_seen)
    return write_table(
        snapshots, f"{output_folder(spark, out_dir)}/snapshots", dated_by="as_of"
    )


def device_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Manhattan distance between each pair of devices with known coordinates."""
    return devices.device_distance_matrix(Dataset(spark, data_dir).locations)
