"""Streaming job that maintains the companion index."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from platetrace.jobs.updates import write_companion_index
from platetrace.operators.companions import build_companion_index
from platetrace.streaming.base import StreamJob, foreach_batch


class CompanionStream(StreamJob):
    """Indexes each batch's plates by bucket. Late plates are added without replacing existing ones."""

    def writers(self, passages: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "companions": foreach_batch(
                passages, partial(write_companion_index, self.stores)
            )
        }

    def read(self) -> DataFrame:
        return build_companion_index(self.stores.companions.read())
