"""Shared fixtures: a local SparkSession, test datasets, and toggles for the hot-key code paths."""

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import Traffic
from touchledger.operators.slicing import MIN_SLICE_ROWS_SETTING
from touchledger.schemas import INPUT_SCHEMAS
from touchledger.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark():
    # Limit JIT compilation: the suite runs thousands of tiny jobs, which finish faster that way.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": jvm_options,
    }
    # Retry a failed task once, since a cluster would retry it too.
    session = build_session("local[8,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_slices(spark):
    """Lower the skew threshold so that even groups of a few rows are split into slices."""
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "2"}):
        yield


@pytest.fixture(params=["whole", "sliced"])
def either_way(request):
    """Run a test once without and once with hot-key slicing."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in INPUT_SCHEMAS}
    )


@pytest.fixture(scope="session")
def awkward(spark, awkward_data) -> Traffic:
    return Traffic.read(spark, awkward_data)


@pytest.fixture(scope="session")
def sample(spark, sample_data) -> Traffic:
    return Traffic.read(spark, sample_data / "sf0.01")


@pytest.fixture(params=["awkward", "sample"])
def traffic(request) -> Traffic:
    """Run a test once on the edge-case dataset and once on the sample dataset."""
    return request.getfixturevalue(request.param)
