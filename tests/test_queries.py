"""Tests for catalog queries against their reference SQL on realistic, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from platetrace.plans import catalog, sql
from tests.comparison import assert_matches_sql, physical_plan

QUERIES = catalog.queries()


@pytest.fixture(scope="module")
def runs(spark, request, written_plans):
    """Yield futures with each selected case's rows and the physical plans of its writes and result.

    On tables this small, stage scheduling overhead dominates, so batch queries run concurrently.
    Streaming queries run serially because Spark sets up their callbacks without a lock.
    """

    def run_query(name, input_dir):
        spark.sparkContext.setLocalProperty("test.case", name + input_dir)
        result = QUERIES[name](spark, input_dir)
        plans = [plan for case, plan in written_plans if case == name + input_dir]
        return result.toArrow(), "".join([*plans, physical_plan(result)])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)
    futures = {}
    for name, dataset in ((case["name"], case["dataset"]) for case in cases):
        pool = stream_pool if name.startswith("stream_") else batch_pool
        futures[name, dataset] = pool.submit(
            run_query, name, request.getfixturevalue(dataset)
        )
    yield futures
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(runs, request, name, dataset):
    rows, plan = runs[name, dataset].result()

    assert (
        assert_matches_sql(
            rows, sql.load_statement(name), request.getfixturevalue(dataset)
        )
        > 0
    )
    assert "Scan parquet" in plan
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan


@pytest.mark.parametrize("dataset", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(runs, name, dataset):
    rows, _ = runs[name, dataset].result()

    assert len(rows) == (30 if name == "warning_threshold_sweep" else 0)
