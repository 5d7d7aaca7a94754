import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_data
from tests.support import large_table_paths
from txnlake.session import DEFAULT_SETTINGS
from txnlake.sources.scratch import SHARED_FOLDER_SETTING

# Thousands of tiny jobs run faster with the JVM's optimizing compiler disabled.
FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=DEFAULT_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    """The tiny dataset plus ties, nulls and collisions, under a path with special characters."""
    data_dir = tmp_path_factory.mktemp("odd") / "tables é 1"
    odd_data.write_edge_case_tables(Path(tiny_dir), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    odd_data.write_empty_tables(Path(tiny_dir), data_dir)
    return str(data_dir)


@pytest.fixture
def at(tmp_path):
    """Return a function that resolves a name to a path in the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_any_size(request):
    """Run a test against both the small-table and the large-table code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
