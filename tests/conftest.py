import os
import tempfile

import pytest

from tillroll.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillroll-tests-")
    s = build_session(
        master="local[4]", app_name="tillroll-tests", shuffle_partitions=4,
        extra={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.tillroll.work.dir": os.path.join(scratch, "work"),
            "spark.driver.memory": "4g",
        })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")
