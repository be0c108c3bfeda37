"""Streaming tests for late data, duplicates and batch retries. Each batch runs after a restart."""

from pathlib import Path

import pytest
from platetrace.jobs.updates import Detector
from platetrace.streaming.flow import FlowStream
from platetrace.streaming.replay import replay
from tests import town
from tests.comparison import collect_sorted
from tests.town import at, read


def test_repeated_backfill_adds_only_new_rows(spark, tmp_path):
    passages = [
        read("P1", "A", 0),
        read("P2", "A", 1, inserted=100),
        read("P3", "A", 2, 200),
    ]
    job = FlowStream(spark, str(tmp_path))

    results = [
        collect_sorted(replay(job, town.make_passages_df(spark, passages[:size]), 2))
        for size in (2, 2, 3)
    ]

    assert results == [
        [("A", at(0), 50.0, vehicle_count)] for vehicle_count in (2, 2, 3)
    ]
