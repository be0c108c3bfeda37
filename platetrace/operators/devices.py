"""Parse device locations and names from the two device reference files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platetrace.functions.parsing import parse_number
from platetrace.functions.travel import grid_distance_km
from platetrace.scale.fanout import tiled_join


def parse_location_lines(lines: DataFrame) -> DataFrame:
    """Parse location lines into ``line_no, device_id, x, y``, dropping malformed lines."""
    return lines.select(
        "line_no",
        _tsv_field(0).alias("device_id"),
        parse_number(_tsv_field(1)).alias("x"),
        parse_number(_tsv_field(2)).alias("y"),
    ).filter((F.col("device_id") != "") & F.isnotnull("x") & F.isnotnull("y"))


def parse_name_lines(lines: DataFrame) -> DataFrame:
    """Parse name lines into ``line_no, device_id, device_name``, dropping malformed lines."""
    return lines.select(
        "line_no", _tsv_field(0).alias("device_id"), _tsv_field(1).alias("device_name")
    ).filter((F.col("device_id") != "") & (F.col("device_name") != ""))


def dedupe_devices(entries: DataFrame, keep_first: bool = False) -> DataFrame:
    """Deduplicate by device, keeping the last line by default since corrections are appended."""
    agg_func = F.min_by if keep_first else F.max_by
    values = F.struct(*entries.drop("line_no", "device_id").columns)
    deduped = entries.groupBy("device_id").agg(
        agg_func(values, "line_no").alias("line")
    )
    return deduped.select("device_id", "line.*")


def device_locations(lines: DataFrame) -> DataFrame:
    """Return each device's longitude and latitude in degrees as ``device_id, x, y``."""
    return dedupe_devices(parse_location_lines(lines))


def device_names(lines: DataFrame) -> DataFrame:
    """Return each device's display name as ``device_id, device_name``."""
    return dedupe_devices(parse_name_lines(lines))


def device_distance_matrix(locations: DataFrame) -> DataFrame:
    """Compute the street-grid distance for every ordered device pair, including self-pairs.

    Intended for export. Detection computes each hop's distance directly from the two locations.
    """
    points = locations.select("device_id", "x", "y")
    pairs = tiled_join(
        points.toDF("from_device", "from_x", "from_y"),
        points.toDF("to_device", "to_x", "to_y"),
        ids=("from_device", "to_device"),
    )
    distance = grid_distance_km(
        F.col("from_x"), F.col("from_y"), F.col("to_x"), F.col("to_y")
    )
    return pairs.select("from_device", "to_device", distance.alias("distance_km"))


def _tsv_field(index: int) -> Column:
    return F.get(F.split("line_text", "\t"), index)
