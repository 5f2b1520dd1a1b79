import os
from pathlib import Path

import pytest

from sensorlake import build_session
from sensorlake.sources.datasets import SCHEMAS
from tests.support import awkward
from tests.support.tables import LogSourceFixture, write_tables

# A zone with a half-hour UTC offset and daylight saving time, to catch results that depend on the time zone.
SESSION_TIME_ZONE = "Australia/Adelaide"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            # Keep small inputs in multiple partitions so that tests exercise partition boundaries.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": SESSION_TIME_ZONE,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def log(tmp_path) -> LogSourceFixture:
    return LogSourceFixture(tmp_path)
