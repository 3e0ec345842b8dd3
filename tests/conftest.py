import os

import pytest


@pytest.fixture(scope="session")
def spark():
    from tipoff.session import local_session

    return local_session(cores=4, shuffle_partitions=4, app="tipoff-tests")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
