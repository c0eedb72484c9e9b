import os

import pytest

from riskloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "riskloom-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
