import os
import tempfile

import pytest

from graphloom.session import build_session


def _data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="graphloom-test-")
    session = build_session("local[4]", "graphloom-tests", shuffle_partitions=4,
                            checkpoint_dir=ckpt)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def edges_df(spark, pairs):
    """An edge bag from a list of (src, dst) pairs."""
    return spark.createDataFrame(list(pairs), "src bigint, dst bigint")
