import os

import pytest

from feedmill.session import BLOCK_ROWS_KEY, DEFAULT_BLOCK_ROWS, session_settings
from tests.hostile_tables import write_tables
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def small_data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(params=[DEFAULT_BLOCK_ROWS, 8], ids=["whole-groups", "split-groups"])
def any_block_size(request, spark):
    """Run a test twice: with the default block size, and with one small enough to split groups across tasks."""
    with session_settings(spark, {BLOCK_ROWS_KEY: str(request.param)}):
        yield request.param


@pytest.fixture
def tiny_blocks(spark):
    with session_settings(spark, {BLOCK_ROWS_KEY: "8"}):
        yield


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory, small_data_dir):
    return write_tables(tmp_path_factory.mktemp("hostile"), like=small_data_dir)
