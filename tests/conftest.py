import os
import tempfile

import pytest

from ludotheque.session import local_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="ludotheque-test-ckpt-")
    yield local_session("ludotheque-tests", cores="*", shuffle_partitions=8, checkpoint=ckpt)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
