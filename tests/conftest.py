import tempfile

import pytest

from ledgerline.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="ledgerline-tests", cores="8", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-tests-"))
    yield session


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
