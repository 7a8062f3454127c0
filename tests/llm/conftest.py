import os

import pytest


@pytest.fixture(scope="session")
def data_dir_of():
    """The folder of tables of a given name."""
    return lambda name: os.path.join(os.environ["TEST_DATA_DIR"], name)
