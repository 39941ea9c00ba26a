import os

import pytest
from pyspark.sql import SparkSession

from searchtrail.cli import SESSION_SETTINGS
from searchtrail.operators.chunks import CHUNK_LINES
from tests.messy_logs import generate_messy_tables
from tests.support import write_data_dir


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose expressions that leak the session time zone into wall-clock times.
    # Failed tasks are retried once, to mimic a cluster.
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def stretched_dir(tmp_path_factory):
    """Messy logs with sparse line numbers, so that most blocks cross a chunk boundary."""
    tables = generate_messy_tables(seed=2)
    stride = CHUNK_LINES // 3
    tables["log_lines"] = [
        (source, line_no * stride, *rest)
        for source, line_no, *rest in tables["log_lines"]
    ]
    return write_data_dir(tmp_path_factory.mktemp("stretched"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"), watch_list=[("LAW_1",)])
