import os
from collections.abc import Iterator

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tagflow.operators.series import MIN_HOT_KEY_ROWS_KEY
from tagflow.session import CHECKPOINT_DIR_KEY, configure, settings

hypothesis.settings.register_profile("repeatable", deadline=None, derandomize=True)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # This fixture reruns for each test directory that imports it, but all share one SparkSession.
    checkpoint_dir = tmp_path_factory.getbasetemp() / "shared"
    checkpoint_dir.mkdir(exist_ok=True)
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(CHECKPOINT_DIR_KEY, str(checkpoint_dir))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def slice_small_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold so that skewed keys are split even in tiny test tables."""
    with settings(spark, {MIN_HOT_KEY_ROWS_KEY: "1"}):
        yield
