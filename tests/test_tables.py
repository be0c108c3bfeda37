"""Table tests for idempotent batch writes, recovery from failed writes and compaction."""

import random
import shutil
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from platetrace.folders import Folder
from platetrace.sinks.keyed import KeyedTable
from platetrace.sinks.tables import BatchTable, PublishedTable, write_table
from tests.comparison import physical_plan, collect_sorted

SCHEMA = "key string, value bigint"


def make_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


def test_append_skips_duplicate_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)

    for batch_id, value in (("001", 1), ("001", 2), ("002", 3)):
        table.append(make_df(spark, ("a", value)), batch_id)

    assert table.batches() == ["001", "002"]
    assert collect_sorted(table.read()) == [("a", 1), ("a", 3)]


def test_upsert_keeps_latest_write_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])

    table.upsert(make_df(spark, ("a", 1), ("b", 1), (None, 1)), "001")
    table.upsert(
        make_df(spark, ("a", None), (None, 2)), "002", remove=make_df(spark, ("b", 0))
    )

    assert collect_sorted(table.read()) == [(None, 2), ("a", None)]
    assert collect_sorted(table.read(before="002")) == [(None, 1), ("a", 1), ("b", 1)]
    assert collect_sorted(
        table.lookup(make_df(spark, (None, 0), ("b", 0)).select("key"))
    ) == [(None, 2)]


def test_amendments_are_ordered_between_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])

    table.upsert(make_df(spark, ("a", 1), ("b", 1)), "001")
    table.amend(make_df(spark, ("a", 2), ("b", 2)))
    table.amend(make_df(spark, ("a", 3)))
    table.upsert(make_df(spark, ("b", 4)), "002")

    assert collect_sorted(table.read()) == [("a", 3), ("b", 4)]
    with pytest.raises(ValueError, match="comes before"):
        table.upsert(make_df(spark, ("a", 5)), "000")


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(make_df(spark, ("a", 1)), "001")
    failing_df = make_df(spark, ("b", 0)).withColumn("value", F.expr("1 div value"))

    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.upsert(make_df(spark, ("a", 2)).union(failing_df), "002")

    assert collect_sorted(table.read()) == [("a", 1)]
    table.upsert(make_df(spark, ("a", 3)), "002")
    assert collect_sorted(table.read()) == [("a", 3)]


@pytest.mark.parametrize("dated_by", [None, "time"])
def test_compaction_preserves_query_results(spark, tmp_path, dated_by):
    schema = "key string, time timestamp, value bigint"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key", "time"], dated_by, compact_every=2
    )

    def to_df(entries):
        rows = [(key, str(time), value) for (key, time), value in entries.items()]
        raw_df = spark.createDataFrame(rows, "key string, time string, value bigint")
        return raw_df.withColumn("time", F.to_timestamp("time")).coalesce(1)

    rng = random.Random(2)
    keys = [(key, datetime(2024, 1, day)) for key in "ab" for day in (1, 2, 3)]
    states = [{}]
    for batch_id in range(5):
        deleted_key, *upserted_keys = rng.sample(keys, 6 if batch_id == 0 else 2)
        upserts = dict.fromkeys(upserted_keys, batch_id)
        table.upsert(to_df(upserts), f"{batch_id:03d}", remove=to_df({deleted_key: 0}))
        states.append(
            {
                key: value
                for key, value in (states[-1] | upserts).items()
                if key != deleted_key
            }
        )

    expected = [
        sorted((*key, value) for key, value in state.items()) for state in states
    ]
    assert [
        collect_sorted(table.read(before=f"{batch_id:03d}")) for batch_id in range(6)
    ] == expected
    keys_df = to_df({key: 0 for key in keys[:2]}).drop("value")
    assert collect_sorted(table.lookup(keys_df)) == [
        row for row in expected[-1] if row[:2] in keys[:2]
    ]
    assert all(
        "/snapshots/" in path or "id=004" in path for path in table.read().inputFiles()
    )


@pytest.fixture(scope="module")
def aged_dir(spark, tmp_path_factory):
    """Path to a table with 1,000 keys after 100 single-key upsert batches."""
    folder = str(tmp_path_factory.mktemp("aged"))
    table = KeyedTable(spark, folder, SCHEMA, ["key"])
    table.upsert(spark.range(1000).selectExpr("string(id) AS key", "-1 AS value"), "0")
    for batch_id in range(100):
        table.upsert(
            spark.sql(f"SELECT '{batch_id}' AS key, {batch_id} AS value"),
            f"{batch_id:03d}",
        )
    return folder


def test_lookup_after_many_batches_reads_one_bucket_without_listing(
    spark, aged_dir, monkeypatch
):
    has_calls, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder, "has", lambda *args: has_calls.append(args) or original_has(*args)
    )
    monkeypatch.delattr(Folder, "partition_values")

    result_df = KeyedTable(spark, aged_dir, SCHEMA, ["key"]).lookup(
        spark.sql("SELECT '7' AS key")
    )

    assert collect_sorted(result_df) == [("7", 7)]
    assert len(has_calls) < 20
    assert len(result_df.inputFiles()) == 12
    assert sum("/snapshots/" in path for path in result_df.inputFiles()) == 1
    assert "PushedFilters: [EqualNullSafe(key,7)]" in physical_plan(result_df)


def test_lookup_shuffles_only_matching_rows(spark, aged_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys_df = session.range(0, 2000, 10).selectExpr("string(id) AS key")

    result_df = KeyedTable(session, aged_dir, SCHEMA, ["key"]).lookup(keys_df)

    plan_tree = physical_plan(result_df).partition("\n\n")[0]
    assert " Exchange" not in plan_tree[plan_tree.index("BroadcastHashJoin LeftSemi") :]
    assert (
        "GreaterThanOrEqual(key," in physical_plan(result_df)
        and result_df.count() == 100
    )


def test_deleting_superseded_folders_preserves_query_results(spark, aged_dir, tmp_path):
    table = KeyedTable(
        spark, str(shutil.copytree(aged_dir, tmp_path / "t")), SCHEMA, ["key"]
    )

    def collect_results():
        return [
            collect_sorted(df)
            for df in (table.read(), table.read("099"), table.inserted_per_batch())
        ]

    before = collect_results()
    superseded = table.superseded()
    for folder in superseded:
        shutil.rmtree(folder)

    assert len(superseded) > 100 and table.superseded() == []
    assert collect_results() == before and before[2] == [("0", 1000)]


def test_failed_replace_leaves_published_table_unchanged(spark, tmp_path, monkeypatch):
    table = PublishedTable(spark, str(tmp_path), "cells", SCHEMA)
    original_rename = Folder.rename
    table.replace(make_df(spark, ("a", 1)))

    def fail_on_draft_rename(folder, src, dst):
        if src.startswith("_drafts"):
            raise OSError("connection lost")
        original_rename(folder, src, dst)

    monkeypatch.setattr(Folder, "rename", fail_on_draft_rename)
    with pytest.raises(OSError):
        table.replace(make_df(spark, ("a", 2)))

    assert collect_sorted(spark.read.parquet(str(tmp_path / "cells"))) == [("a", 1)]


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    written_df = write_table(make_df(spark, ("a", 1)), str(tmp_path / "table"))

    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_table(make_df(spark, ("a", 2)), str(tmp_path / "table"))

    assert collect_sorted(written_df) == [("a", 1)]
