import os
import tempfile

import pytest

from riskframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="riskframe-tests-")
    session = build_session("local[8]", shuffle_partitions=8, app_name="riskframe-tests",
                            extra={"spark.driver.memory": "4g", "spark.checkpoint.dir": folder})
    session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
