"""An append-only log of small JSON entries that finds the latest without a directory listing."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from platetrace.folders import Folder


class Journal(Sequence):
    """Immutable entries stored in files numbered from 0, each committed by an atomic rename."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._known_length = 0

    def __len__(self) -> int:
        """Count entries by exponential search: about 40 probes for a million, one once cached."""
        length = self._known_length
        step = 1
        is_doubling = True
        while step:
            exists = self._folder.has(_name(length + step - 1))
            length += step * exists
            is_doubling &= exists
            step = step * 2 if is_doubling else step // 2
        self._known_length = length
        return length

    def __getitem__(self, index: int) -> dict:
        return json.loads(self._folder.read_text(_name(range(len(self))[index])))

    def newest(self) -> dict:
        """Return the latest entry, or an empty dict if the journal is empty."""
        return self[-1] if self else {}

    def append(self, entry: dict) -> None:
        staging_path = f"_drafts/{uuid.uuid4().hex}"
        self._folder.write_text(staging_path, json.dumps(entry))
        self._folder.rename(staging_path, _name(len(self)))


def _name(index: int) -> str:
    return f"{index:012d}.json"
