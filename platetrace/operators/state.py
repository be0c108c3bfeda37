"""Plate state: the most recently processed sighting of each plate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platetrace.functions.clock import DAY_S, floor_to_slot
from platetrace.functions.parsing import is_placeholder, parse_time
from platetrace.intervals import DAY
from platetrace.operators.passages import filter_sightings

# Processing order for sightings, independent of how the log is split into runs.
ARRIVAL_ORDER = ("ingest_time", "pass_time", "device_id")
STATE_COLUMNS = ("plate", "pass_time", "device_id")


def parse_state_cells(cells: DataFrame) -> DataFrame:
    """Parse ``plate|time|device`` cells, setting a ``reject_reason`` on invalid ones."""
    fields = F.split("cell_value", r"\|")
    pass_time = parse_time(F.get(fields, 1))
    device_id = F.get(fields, 2)
    reason = (
        F.when(is_placeholder(F.col("row_key")), "placeholder")
        .when(device_id.isNull() | (device_id == ""), "missing_field")
        .when(pass_time.isNull(), "bad_time")
    )
    return cells.select(
        F.col("row_key").alias("plate"),
        "cell_value",
        F.when(reason.isNull(), pass_time).alias("pass_time"),
        F.when(reason.isNull(), device_id).alias("device_id"),
        reason.alias("reject_reason"),
    )


def read_last_seen(cells: DataFrame) -> DataFrame:
    """Return the sightings stored in valid state cells."""
    return (
        parse_state_cells(cells)
        .filter(F.isnull("reject_reason"))
        .select(*STATE_COLUMNS)
    )


def last_seen_per_plate(passages: DataFrame) -> DataFrame:
    """Return each plate's sighting count and latest sighting by ingestion order, not event time."""
    return (
        filter_sightings(passages)
        .groupBy("plate")
        .agg(_last_arrival(), F.count("*").alias("sightings"))
        .select("plate", "last.pass_time", "last.device_id", "sightings")
    )


def last_seen_snapshots(passages: DataFrame, state: DataFrame) -> DataFrame:
    """Build a state snapshot at the midnight (``as_of``) after each day with ingested rows.

    The log is read once and aggregated to one sighting per plate and day, which is then carried
    forward to each snapshot until the plate's next sighting.
    """
    next_midnight = floor_to_slot("ingest_time", DAY_S) + F.lit(DAY)
    snapshot_times = passages.agg(F.collect_set(next_midnight)).scalar()
    daily_latest = (
        filter_sightings(passages)
        .groupBy("plate", next_midnight.alias("valid_from"))
        .agg(_last_arrival())
        .select("plate", "valid_from", "last.pass_time", "last.device_id")
    )
    valid_until = F.lead("valid_from").over(
        Window.partitionBy("plate").orderBy("valid_from")
    )

    def is_valid_at(snapshot_time: Column) -> Column:
        has_started = F.isnull("valid_from") | (snapshot_time >= F.col("valid_from"))
        return has_started & (
            F.isnull("valid_until") | (snapshot_time < F.col("valid_until"))
        )

    as_of = F.explode(F.filter("midnights", is_valid_at))
    return (
        daily_latest.unionByName(state.select(*STATE_COLUMNS), allowMissingColumns=True)
        .withColumn("valid_until", valid_until)
        .withColumn("midnights", snapshot_times)
        .select(as_of.alias("as_of"), *STATE_COLUMNS)
    )


def _last_arrival() -> Column:
    return F.max(F.struct(*ARRIVAL_ORDER)).alias("last")
