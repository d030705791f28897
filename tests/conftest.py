import os
from pathlib import Path

import pytest

from lotmill import Warehouse, build_session
from lotmill.limits import BROADCAST_MAX_BYTES_KEY, TASK_MAX_ROWS_KEY
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many short queries, which don't benefit from the JVM's optimising compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a large, fractional-hour UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    yield session
    session.stop()


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return a directory of the small tables with edge-case rows added, each split across several files."""
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    """Return a directory containing empty tables and the saved model."""
    return write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse(spark, output_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session options for the duration of a test."""
    original_values = {}

    def set_option(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure):
    """Lower the broadcast and per-task row limits so small tables exercise the large-table code paths."""
    configure(BROADCAST_MAX_BYTES_KEY, 2000)
    configure(TASK_MAX_ROWS_KEY, 3)
