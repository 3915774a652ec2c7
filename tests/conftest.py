import os
import tempfile

import pytest

from derrick.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, extra={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="derrick-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="derrick-test-")
