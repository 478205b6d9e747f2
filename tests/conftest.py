import os
import tempfile

import pytest

from fleetlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app="fleetlake-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
