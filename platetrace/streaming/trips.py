"""Streaming job that incrementally updates the trips table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from platetrace.functions.clock import HOUR_S, floor_to_slot
from platetrace.intervals import SECOND
from platetrace.operators.tracks import TRACK_ORDER, track_points
from platetrace.operators.trips import TRIP_COLUMNS, extend_trips
from platetrace.scale.joins import broadcast_if_small
from platetrace.scale.scratch import cached, materialize
from platetrace.settings import TRIP_GAP_S
from platetrace.sinks.keyed import KeyedTable
from platetrace.streaming.base import StreamJob, foreach_batch

_POINTS_SCHEMA = "plate string, pass_time timestamp, device_id string"
_TRIPS_SCHEMA = (
    "plate string, filed_under timestamp, start_time timestamp, end_time timestamp, "
    "origin_device_id string, destination_device_id string, points bigint"
)


class TripStream(StreamJob):
    """Extends, updates and merges trips from sightings, including late and out-of-order ones.

    Processed points are stored so that replaying a sighting is idempotent. A trip is stored in
    every hour bucket it overlaps, so a micro-batch reads only the buckets near its own points.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        point_keys = ["plate", *TRACK_ORDER]
        trip_keys = ["plate", "filed_under", "start_time"]
        self._points = KeyedTable(
            spark, f"{self.folder}/points", _POINTS_SCHEMA, point_keys, "pass_time"
        )
        self._trips = KeyedTable(
            spark, f"{self.folder}/trips", _TRIPS_SCHEMA, trip_keys, "filed_under"
        )

    def writers(self, passages: DataFrame) -> dict[str, DataStreamWriter]:
        return {"trips": foreach_batch(passages, self._apply)}

    def read(self) -> DataFrame:
        is_first_bucket = F.col("filed_under") == floor_to_slot("start_time", HOUR_S)
        return self._trips.read().filter(is_first_bucket).select("plate", *TRIP_COLUMNS)

    def _apply(self, batch_df: DataFrame, batch_id: str) -> None:
        with cached(track_points(batch_df)) as points:
            existing_points = broadcast_if_small(
                self._points.lookup(points, before=batch_id), "known-points"
            )
            self._points.upsert(
                points.join(existing_points, self._points.keys, "left_anti"), batch_id
            )
        new_points = self._points.written(batch_id)

        pass_time = F.col("pass_time")
        max_gap = F.lit(TRIP_GAP_S * SECOND)
        lookup_keys = _explode_hour_buckets(
            new_points, pass_time - max_gap, pass_time + max_gap
        ).select("plate", "filed_under")
        bucketed_trips = self._trips.lookup(lookup_keys, before=batch_id)
        nearby_trips = materialize(
            bucketed_trips.drop("filed_under").distinct(), "nearby-trips"
        )
        with cached(extend_trips(nearby_trips, new_points)) as trips:
            superseded_trips = nearby_trips.join(
                trips, ["plate", "start_time"], "left_anti"
            )
            upserts, deletes = (
                _explode_hour_buckets(df, F.col("start_time"), F.col("end_time"))
                for df in (trips.filter("changed"), superseded_trips)
            )
            self._trips.upsert(upserts, batch_id, remove=deletes)


def _explode_hour_buckets(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one row per hour bucket (``filed_under``) its time range overlaps."""
    hours = F.sequence(floor_to_slot(start, HOUR_S), end, F.lit(HOUR_S * SECOND))
    return df.withColumn("filed_under", F.explode(hours))
