import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables, write_empty_tables
from tillworks.session import build_session, configured
from tillworks.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to catch expressions that convert timezone-naive timestamps to instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Map each dataset name to the directory containing its input tables."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(root / "sf0.001"),
        "medium": str(root / "sf0.01"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(configured(spark, {key: value}))


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions, as they would on a large table."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
