"""Scaling utilities match their naive equivalents and distribute hot keys across partitions."""

import math
import random
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from platetrace.folders import Folder
from platetrace.scale.fanout import explode_range, pairs_with_equal_signature
from platetrace.scale.hot_keys import hot_key_predicate
from platetrace.scale.parallelism import run_concurrently
from platetrace.scale.quantiles import percentiles
from platetrace.scale.ranking import with_global_rank
from platetrace.scale.scratch import materialize, new_scratch_path, scratch_scope
from platetrace.scale.timeline import Timeline, lag_column_name
from tests.comparison import assert_same_rows, physical_plan, collect_sorted

ORDER = ["time", "place"]


def unsliced_window():
    return Window.partitionBy("key").orderBy(*ORDER)


def max_window_partition_size(df, timeline):
    row_numbers_df = df.select(F.row_number().over(timeline.window).alias("position"))
    return row_numbers_df.agg(F.max("position")).first()[0]


@pytest.fixture(scope="module")
def events(spark):
    """Events with duplicates, ties, null timestamps and slices smaller than the lag depth."""
    rng = random.Random(3)
    seconds = [
        *(rng.randrange(-50, 150) for _ in range(500)),
        *range(200, 900, 17),
        None,
        None,
    ]
    rows = [(rng.choice("aabc"), second, rng.choice("xy")) for second in seconds]
    df = spark.createDataFrame(rows, "key string, second bigint, place string")
    return materialize(
        df.select("key", F.timestamp_seconds("second").alias("time"), "place"), "t"
    )


@pytest.fixture(
    params=["", "a", "abc"], ids=["no hot key", "one hot key", "all keys hot"]
)
def timeline(request, spark):
    is_hot_key = F.col("key").isin(list(request.param)) if request.param else None
    return Timeline(["key"], ORDER, is_hot_key, slice_s=10)


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: one key has a third of the rows, half of which are duplicates of one row."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").otherwise((row_id % 5000).cast("string"))
    second = F.when(row_id % 6 == 0, 0).otherwise(row_id)
    return spark.range(60_000).select(
        key.alias("key"),
        F.timestamp_seconds(second).alias("time"),
        F.lit("x").alias("place"),
    )


@pytest.mark.parametrize("depth", [1, 3])
def test_lag_columns_match_unsliced_window(events, timeline, depth):
    lag_columns = {
        lag_column_name(column, offset): F.lag(column, offset).over(unsliced_window())
        for offset in range(1, depth + 1)
        for column in ORDER
    }
    expected_df = events.distinct().withColumns(lag_columns)

    assert_same_rows(
        timeline.distinct_with_previous(events, depth)[expected_df.columns], expected_df
    )


def test_running_totals_match_unsliced_window(events, timeline):
    amount = F.ascii("place")
    expected_df = events.withColumn("total", F.sum(amount).over(unsliced_window()))

    assert_same_rows(
        timeline.with_running_total(events, "total", amount)[expected_df.columns],
        expected_df,
    )


def test_max_over_preceding_rows_matches_unsliced_window(events, timeline):
    distinct_df = events.distinct()
    value = F.hash(*ORDER)
    preceding_window = unsliced_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = distinct_df.withColumn("most", F.max(value).over(preceding_window))

    actual_df = timeline.with_earlier_maxima(distinct_df, {"most": value})

    assert_same_rows(actual_df[expected_df.columns], expected_df)


def test_hot_key_predicate_matches_only_hot_key(skewed):
    is_hot_key = hot_key_predicate(skewed, ["key"])

    assert collect_sorted(skewed.filter(is_hot_key).select("key").distinct()) == [
        ("hot",)
    ]
    assert hot_key_predicate(skewed.filter(~is_hot_key), ["key"]) is None


def test_window_partition_size_is_bounded_for_hot_key(skewed):
    timeline = Timeline.of(skewed, ["key"], ORDER)

    lagged_df = timeline.distinct_with_previous(skewed)

    assert max_window_partition_size(lagged_df, timeline) <= timeline.slice_s


def test_bulk_loaded_hot_key_is_sliced_by_secondary_timestamp(skewed):
    load_time = F.timestamp_seconds(
        F.when(F.unix_seconds("time") % 100 == 3, 400).otherwise(7)
    )
    df = skewed.select("key", load_time.alias("loaded"), "time")
    order_by = ["loaded", "time"]
    timeline = Timeline.cutting_bursts(df, ["key"], order_by)

    lagged_df = timeline.distinct_with_previous(df)

    reference_window = Window.partitionBy("key").orderBy(*order_by)
    expected_df = df.distinct().withColumn(
        "prev_time", F.lag("time").over(reference_window)
    )
    assert_same_rows(lagged_df[expected_df.columns], expected_df)
    assert max_window_partition_size(lagged_df, timeline) <= timeline.slice_s


@pytest.mark.parametrize("band_width", [None, 7])
def test_percentiles_are_exact(spark, band_width):
    rng = random.Random(5)
    groups = {
        size: sorted(rng.randrange(-40, 40) for _ in range(size))
        for size in (1, 2, 20, 301)
    }
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "key int, value int"
    )
    percents = {"low": 1, "median": 50, "high": 85, "top": 100}

    actual_df = percentiles(df, ["key"], "value", percents, band_width=band_width)

    assert collect_sorted(actual_df) == [
        (
            size,
            *(
                values[math.ceil(percent * size / 100) - 1]
                for percent in percents.values()
            ),
        )
        for size, values in groups.items()
    ]


def test_global_ranks_are_contiguous_across_range_partitions(spark):
    ranked_df = with_global_rank(spark.range(1000), [F.desc("id")], "place")

    assert collect_sorted(ranked_df) == [(n, 1000 - n) for n in range(1000)]


def test_explode_range_emits_all_values_across_multiple_partitions(spark):
    ranges_df = spark.createDataFrame(
        [(1, 25_000), (5, 5), (9, 8)], "first bigint, last bigint"
    )

    exploded_df = explode_range(ranges_df, F.col("first"), F.col("last"), "n")

    assert collect_sorted(exploded_df) == [
        *((1, 25_000, n) for n in range(1, 25_001)),
        (5, 5, 5),
    ]
    assert (
        exploded_df.filter("first = 1")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_signature_spanning_multiple_tiles_yields_each_pair_once(spark):
    members_df = spark.range(1104).select(
        "id", F.floor(F.col("id") / 1100).alias("signature")
    )

    pairs_df = pairs_with_equal_signature(members_df, "id")

    assert pairs_df.count() == math.comb(1100, 2) + math.comb(4, 2)
    assert collect_sorted(pairs_df.filter("id_b >= 1100")) == list(
        combinations(range(1100, 1104), 2)
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    path = new_scratch_path(spark, "example")

    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(root) and path != new_scratch_path(spark, "example")


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    unscoped_df = materialize(spark.range(3), "outside")

    with scratch_scope():
        [scoped_df] = run_concurrently(
            spark, lambda: materialize(unscoped_df, "inside")
        )
        folder, _, filename = scoped_df.inputFiles()[0].rpartition("/")
        assert Folder(spark, folder).has(filename)

    assert not Folder(spark, folder).has(filename) and unscoped_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "example")


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []

    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )

    assert results == [3]


def test_pair_predicate_is_applied_in_self_join_condition(spark):
    members_df = spark.range(200).select("id", F.lit(0).alias("signature"))
    attributes_df = spark.range(200).select("id", (F.col("id") % 198).alias("kind"))

    pairs_df = pairs_with_equal_signature(
        members_df, "id", attributes_df, F.expr("abs(kind_a - kind_b) < 1")
    )

    conditions = [
        line
        for line in physical_plan(pairs_df).splitlines()
        if "Join condition" in line
    ]
    assert any("kind_a" in line and "id_a" in line for line in conditions)
    assert collect_sorted(pairs_df) == [(0, 198), (1, 199)]
