"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from platetrace import build_session
from tests import town
from tests.comparison import physical_plan


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Realistic traffic dataset with about 10,000 passages."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Dataset with about 100,000 passages, large enough to measure model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case dataset with invalid values, ties, duplicates, bursts and skew on one plate."""
    return town.write_dataset(
        tmp_path_factory.mktemp("odd"), **town.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Dataset in which every table is empty."""
    return town.write_dataset(
        tmp_path_factory.mktemp("empty"), [], locations=[], names=[]
    )


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def written_plans() -> Iterator[list[tuple[str | None, str]]]:
    """Capture each Parquet write's physical plan and its thread's ``test.case`` local property."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        test_case = writer._spark.sparkContext.getLocalProperty("test.case")
        plans.append((test_case, physical_plan(writer._df)))
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans
