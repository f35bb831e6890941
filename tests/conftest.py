import os

import pytest

from ridemill.scratch import release_scratch
from ridemill.session import build_session
from tests.awkward_tables import (
    write_edge_case_tables,
    write_empty_tables,
    write_split_tables,
)
from tests.builders import session_settings


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="split",
        help="tables for the named queries: split, awkward, empty, or a folder under TEST_DATA_DIR such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Tests run many tiny jobs, so favor startup time over throughput.
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseSerialGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:ActiveProcessorCount=4"
            ),
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch(session)


@pytest.fixture
def as_if_large(spark):
    """Simulate query planning for large inputs by disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of tables with enough trips to train the models."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of the smallest tables, extended with synthetic edge-case and boundary rows."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(get_data_dir("sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def data_dir(request, awkward_dir, tmp_path_factory):
    """Return the input directory for named query tests. Defaults to the edge-case tables split into many files."""
    table_set = request.config.getoption("--tables", "split")
    if table_set == "awkward":
        return awkward_dir
    if write_tables := {"split": write_split_tables, "empty": write_empty_tables}.get(
        table_set
    ):
        output_dir = tmp_path_factory.mktemp(table_set)
        write_tables(awkward_dir, output_dir)
        return str(output_dir)
    return get_data_dir(table_set)


def pytest_collection_modifyitems(config, items):
    """Run only the tests that use `data_dir` when `--tables` has a non-default value."""
    if config.getoption("--tables", "split") != "split":
        config.hook.pytest_deselected(
            items=[item for item in items if "data_dir" not in item.fixturenames]
        )
        items[:] = [item for item in items if "data_dir" in item.fixturenames]
