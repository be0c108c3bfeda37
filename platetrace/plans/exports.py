"""Queries that export results as key/value cells, then read them back and return them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platetrace import schemas
from platetrace.functions.clock import DAY_S
from platetrace.intervals import SECOND, TimestampLike
from platetrace.jobs import exports
from platetrace.jobs.interval import catch_up
from platetrace.jobs.updates import Detector, seed_last_seen
from platetrace.operators import companions, detection, flow
from platetrace.plans.defaults import PERIOD_END, output_folder
from platetrace.sinks import cells
from platetrace.sinks.stores import Stores
from platetrace.sinks.tables import PublishedTable
from platetrace.sources.dataset import Dataset


def export_flow_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export flow as one cell per device and minute; rerunning an export overwrites its cells."""
    minute_flow = flow.traffic_flow_per_minute(Dataset(spark, data_dir).passages)
    table = exports.export_flow(minute_flow, output_folder(spark, out_dir))
    return cells.parse_flow_cells(table.read())


def export_warning_cells(
    spark: SparkSession,
    data_dir: str,
    detected_at: TimestampLike = PERIOD_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Export each cloned-plate warning as a cell for the suspect display."""
    data = Dataset(spark, data_dir)
    warnings = detection.detect_cloned_plates(data.passages, data.locations, data.names)
    exported = _published(
        cells.to_warning_cells(warnings, detected_at), out_dir, "warning_cells"
    )
    return cells.parse_warning_cells(exported)


def export_companion_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the companion index as one cell per bucket and plate."""
    entries = companions.build_bucket_entries(Dataset(spark, data_dir).passages)
    return _published(cells.to_companion_cells(entries), out_dir, "companion_cells")


def upsert_state_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the log's sightings into the key/value plate state (last write wins)."""
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, out_dir)
    return exports.upsert_state_cells(
        data.state_cells, data.passages, folder
    ).snapshot()


def update_cell_stores(
    spark: SparkSession,
    data_dir: str,
    interval_s: int = DAY_S,
    until: TimestampLike | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the flow, warning, companion and state cells and return their union."""
    data = Dataset(spark, data_dir)
    interval_length = interval_s * SECOND
    stores = Stores(spark, output_folder(spark, out_dir))
    cell_stores = exports.CellStores(stores, interval_length)
    seed_last_seen(stores, data.last_seen)
    cell_stores.state.seed(data.state_cells)
    detector = Detector(data.locations, data.names).loaded()
    if not catch_up(
        stores, data.passages, detector, interval_length, until, cell_stores.export
    ):
        cell_stores.state.publish()
    tables = {
        "flow": cells.extract_cell_speed(
            cell_stores.flow.read(), cells.FLOW_SPEED_PATTERN
        ),
        "warning": cells.extract_cell_speed(
            cell_stores.warnings.read(), cells.WARNING_SPEED_PATTERN
        ),
        "companion": cells.extract_cell_speed(cell_stores.companions.read()),
        "state": cells.extract_cell_speed(cell_stores.state.read()),
    }
    labelled_dfs = (
        df.select(F.lit(name).alias("store"), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def _published(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    spark = df.sparkSession
    table = PublishedTable(spark, output_folder(spark, out_dir), name, schemas.CELLS)
    table.replace(df)
    return table.read()
