import os
import tempfile

import pytest

from shoreline.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small odd-row copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shoreline-tests-")
    session = build_session(master="local[4]", app_name="shoreline-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shoreline-case-")
