import os
from pathlib import Path

import pytest

from dealmill.session import build_session
from tests.builders import write_tables
from tests.odd_tables import build_edge_case_tables

# Disable the optimizing JIT compiler, which only slows down the many short jobs that tests run.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={temp_dir / 'derby.log'}",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that appends rows to the source tables as new files and returns the source directory."""
    return lambda **tables: write_tables(tmp_path / "source", **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
