import os
import tempfile

import pytest

from emberpanel.session import STAGE_DIR_CONF, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="emberpanel-tests", cores=8, partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # A fresh stage folder per test session, so stages from other code are never reused.
    session.conf.set(STAGE_DIR_CONF, tempfile.mkdtemp(prefix="emberpanel-test-stages-"))
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="emberpanel-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
